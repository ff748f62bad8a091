"""Readers for the library's Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WORKS_SCHEMA = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author_key", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("entry", T.StringType()),
    ]
)

STORED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("counted_at", T.TimestampType()),
    ]
)

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("scope", T.StringType()),
        T.StructField("scope_value", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("case_sensitive", T.BooleanType()),
        T.StructField("stop_list", T.StringType()),
        T.StructField("pattern_list", T.StringType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("sep", T.StringType()),
        T.StructField("compression", T.StringType()),
    ]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "works": WORKS_SCHEMA,
    "lexicon_entries": LEXICON_SCHEMA,
    "stored_counts": STORED_COUNTS_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Where a row is stored; copies of a row differ in it.
ROW_ADDRESS = "row_address"


def read_table(spark: SparkSession, tables_dir: str, name: str, with_address: bool = False) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables.

    Known tables are read with their declared column order; Parquet keeps the
    types, so only the column list is pinned here (a column missing from the
    files is an error rather than a silent null).  ``with_address`` adds a hash of
    the file and place of every row as ``row_address``.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        address = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW_ADDRESS)
        df = df.select(*[f.name for f in schema.fields], *([address] if with_address else []))
    return df
