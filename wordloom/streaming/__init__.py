"""Incremental ingestion and running counts with Structured Streaming."""
