"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with its own general interface: near-duplicate
detection, benchmark decontamination, WARC archives, statistical outliers,
toxicity and quality scores, URL filters, SentencePiece pieces, token counts and
secret scans.  ``queries`` applies them to a folder of Parquet tables.
"""
