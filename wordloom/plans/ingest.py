"""Table-level queries about what was ingested: versions, profiles, the
catalogue, file names and rule lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.functions.paths import derive_doc_id as doc_id_of
from wordloom.functions.paths import file_name
from wordloom.operators import corpus as K
from wordloom.plans.common import corpus_lines, current_lines, lexicon
from wordloom.sources import lexicon as L
from wordloom.sources.tables import read_table


def current_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, file_modified_at, line_id, text)``: the latest version
    of each path, each line once (latest ingested, then highest line id)."""
    return current_lines(spark, tables_dir)


def file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version with line and row counts, delivery times and ``is_current``."""
    return K.file_versions(corpus_lines(spark, tables_dir))


def input_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blanks, nulls, CRLF endings, BOM, longest line and bytes per file version."""
    return K.input_file_profile(corpus_lines(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """File versions first ingested more than ``threshold_hours`` after modification."""
    return K.late_file_report(corpus_lines(spark, tables_dir), threshold_hours)


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue against ingested files: missing, unregistered, double registrations."""
    return K.catalog_reconciliation(read_table(spark, tables_dir, "works"), corpus_lines(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names and document ids shared by distinct paths."""
    return K.name_collisions(corpus_lines(spark, tables_dir))


def derive_doc_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, doc_id)`` for each distinct file name of the ingested paths."""
    names = corpus_lines(spark, tables_dir).select(file_name("path").alias("file_name")).distinct()
    return names.select("file_name", doc_id_of("file_name").alias("doc_id"))


def load_lexicon(spark: SparkSession, tables_dir: str, list_names=None) -> DataFrame:
    """``(list_name, kind, entry)``: distinct non-blank entries of every (or the named) list."""
    return L.load_lexicon(lexicon(spark, tables_dir), list_names)
