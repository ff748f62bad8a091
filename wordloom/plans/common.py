"""Shared building blocks of the table-level queries.

Each query reads the tables it needs from a folder of Parquet tables, so its work
grows with the data.  The corpus is always the *current* corpus (latest version
of each path, each line once) unless a query says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.paths import file_name
from wordloom.operators.corpus import current_corpus_lines, distinct_line_ids
from wordloom.operators.tokens import kept_words
from wordloom.settings import DEFAULT_MIN_LENGTH, DEFAULT_STOP_LIST, CleaningSettings
from wordloom.sources.lexicon import stop_words, strict_patterns
from wordloom.sources.tables import ROW_ADDRESS, read_table


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon_entries")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus: (path, byte_offset, file_modified_at, line_id, text).

    The text stays where it is read if the scan keeps all cores busy.  A smaller table is
    shuffled, which deals its text out to all of them.
    """
    lines = corpus_lines(spark, tables_dir)
    if lines.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return current_corpus_lines(lines)
    return current_corpus_lines(read_table(spark, tables_dir, "corpus_lines", with_address=True), ROW_ADDRESS)


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ingested row once per line id (all versions, re-deliveries included)."""
    return distinct_line_ids(corpus_lines(spark, tables_dir))


def default_settings(spark: SparkSession, tables_dir: str, stop_list: str = DEFAULT_STOP_LIST,
                     case_sensitive: bool = False, min_length: int = DEFAULT_MIN_LENGTH,
                     pattern_list: str | None = None, builtin_punctuation: bool = True) -> CleaningSettings:
    """Cleaning settings with the named stop list (and pattern list) from the lexicon.

    With ``pattern_list`` and ``builtin_punctuation=False`` the list's patterns do
    all the blanking, as rule files do; otherwise the built-in ASCII punctuation
    and digit removal runs after them.
    """
    lex = lexicon(spark, tables_dir)
    stops = tuple(stop_words(lex, stop_list)) if stop_list else ()
    patterns = tuple(strict_patterns(spark, lex, pattern_list)) if pattern_list else ()
    return CleaningSettings(
        case_sensitive=case_sensitive,
        stop_words=stops,
        patterns=patterns,
        strip_punctuation=builtin_punctuation,
        strip_digits=builtin_punctuation,
        min_length=min_length,
    )


def with_work(lines: DataFrame) -> DataFrame:
    """Add ``work``: the file name of the path (paths sharing it form one work)."""
    return lines.withColumn("work", file_name("path"))


def current_words(spark: SparkSession, tables_dir: str, keys: Sequence[str] = (),
                  settings: CleaningSettings | None = None) -> DataFrame:
    """Kept words of the current corpus as ``(*keys, word)``.

    ``keys`` may name ``path``, ``work`` (file name) or other line columns.
    """
    settings = settings or default_settings(spark, tables_dir)
    lines = current_lines(spark, tables_dir)
    if "work" in keys:
        lines = with_work(lines)
    return kept_words(lines, keys, "text", settings)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
