"""End-to-end jobs and table-level queries."""
