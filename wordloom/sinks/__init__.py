"""Writers: ranked text reports, counts folders and typed counts tables."""
