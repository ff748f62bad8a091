"""Readers: Parquet tables, folders of text files, rule lists and written reports."""
