"""The current corpus and profiles of what was ingested.

Ingested lines can repeat: a file may be re-delivered (same path, version and
byte offset, new line id), edited (a later ``file_modified_at``) or retried
(whole rows repeated, line id included).  The *current corpus* keeps, for each
path, only the lines of its latest version, each byte offset once.

Scale notes: which rows lose is decided from keys and times alone.  Outdated
versions are found from the distinct (path, version) pairs, repeated lines from
(path, version, byte offset) — a fine-grained key, so one huge file spreads over
all tasks.  Both are small next to the lines and are removed with anti joins on
tables of known size, so the text of the lines isn't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.paths import derive_doc_id, file_name
from wordloom.operators.joins import with_known_size

LINE_KEY = ["path", "file_modified_at", "byte_offset"]


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per path with its latest ``file_modified_at``."""
    return lines.groupBy("path").agg(F.max("file_modified_at").alias("file_modified_at"))


def stale_versions(lines: DataFrame) -> DataFrame:
    """``(path, file_modified_at)`` of every version older than its path's latest.

    Built from the distinct (path, version) pairs only; a path has few versions,
    so the per-path window never meets a large group.
    """
    versions = lines.select("path", "file_modified_at").distinct()
    latest = F.max("file_modified_at").over(Window.partitionBy("path"))
    return (
        versions.withColumn("_latest", latest)
        .where(F.col("file_modified_at") < F.col("_latest"))
        .select("path", "file_modified_at")
    )


def latest_version_lines(lines: DataFrame) -> DataFrame:
    """Rows of each path's latest version (copies and re-deliveries still included).

    Only outdated versions have to be removed, and they are few next to the
    lines, so Spark ships them into an anti join and the text is not shuffled
    here; only if they outgrow the broadcast threshold does it plan a shuffle join.
    """
    stale = with_known_size(stale_versions(lines))
    return lines.join(stale, ["path", "file_modified_at"], "left_anti")


def one_per_line(lines: DataFrame, key=LINE_KEY) -> DataFrame:
    """Keep one row per line key: the latest ``ingested_at``, then the highest ``line_id``."""
    w = Window.partitionBy(*key).orderBy(F.desc("ingested_at"), F.desc("line_id"))
    return lines.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def repeated_rows(lines: DataFrame, row: str) -> DataFrame:
    """``(line_id, row)`` of the rows that :func:`one_per_line` leaves out.

    ``row`` tells copies with the same ``line_id`` apart.  Only keys and times are
    shuffled; paths, the longest of them, travel as two hashes.
    """
    path = [F.xxhash64("path").alias("_path"), F.xxhash64(F.lit("path"), "path").alias("_path_again")]
    keys = lines.select(*path, "file_modified_at", "byte_offset", "ingested_at", "line_id", row)
    w = Window.partitionBy("_path", "_path_again", "file_modified_at", "byte_offset").orderBy(
        F.desc("ingested_at"), F.desc("line_id"), F.asc(row))
    return keys.withColumn("_pick", F.row_number().over(w)).where("_pick > 1").select("line_id", row)


def current_corpus_lines(lines: DataFrame, row: str | None = None) -> DataFrame:
    """The lines of each path's latest version, one row per (path, byte_offset).

    Columns: path, byte_offset, file_modified_at, line_id, text (null kept).  With
    ``row``, a column that differs between copies of a row, the text is not shuffled,
    unless so many lines repeat that their keys are too large to ship to every task.
    """
    latest = latest_version_lines(lines)
    cur = latest.join(with_known_size(repeated_rows(latest, row)), ["line_id", row], "left_anti") if row else one_per_line(latest)
    return cur.select("path", "byte_offset", "file_modified_at", "line_id", "text")


def distinct_line_ids(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: rows with the same id are copies of each other."""
    return lines.dropDuplicates(["line_id"])


def file_versions(lines: DataFrame) -> DataFrame:
    """Every delivered (path, file_modified_at) with its size and delivery times.

    ``n_lines`` counts distinct byte offsets, ``n_rows`` distinct line ids
    (re-deliveries count, retried copies do not) and ``is_current`` marks the
    latest version of the path.
    """
    versions = lines.groupBy("path", "file_modified_at").agg(
        F.count_distinct("byte_offset").alias("n_lines"),
        F.count_distinct("line_id").alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    latest = latest_versions(lines).withColumnRenamed("file_modified_at", "_latest")
    return versions.join(latest, "path").select(
        "path",
        "file_modified_at",
        "n_lines",
        "n_rows",
        "first_ingested_at",
        "last_ingested_at",
        (F.col("file_modified_at") == F.col("_latest")).alias("is_current"),
    )


def input_file_profile(lines: DataFrame) -> DataFrame:
    """Profile of each delivered file version, one line per byte offset.

    Counts lines, null lines, empty lines (empty or only a CR), CRLF lines,
    whether the first line starts with a byte-order mark, the longest line in
    code points and the file size in UTF-8 bytes (each line plus its LF).
    """
    per_line = one_per_line(lines)
    return per_line.groupBy("path", "file_modified_at").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("text").isNull()).alias("n_null"),
        F.count_if(F.col("text").isin("", "\r")).alias("n_empty"),
        F.count_if(F.col("text").endswith("\r")).alias("n_crlf"),
        F.coalesce(
            F.max(F.when(F.col("byte_offset") == 0, F.col("text").startswith("\ufeff"))), F.lit(False)
        ).alias("has_bom"),
        F.coalesce(F.max(F.length("text")), F.lit(0)).cast("bigint").alias("max_chars"),
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("n_bytes"),
    )


def late_file_report(lines: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """File versions first ingested more than ``threshold_hours`` after they were modified."""
    firsts = lines.groupBy("path", "file_modified_at").agg(F.min("ingested_at").alias("first_ingested_at"))
    delay_us = F.unix_micros("first_ingested_at") - F.unix_micros("file_modified_at")
    return (
        firsts.withColumn("delay_hours", delay_us / F.lit(3_600_000_000.0))
        .where(delay_us > F.lit(int(threshold_hours * 3_600_000_000)))
        .select("path", "file_modified_at", "first_ingested_at", "delay_hours")
    )


def catalog_reconciliation(works: DataFrame, lines: DataFrame) -> DataFrame:
    """Match the catalogue against ingested files, one row per path seen in either.

    ``status`` is the first that applies: missing_file, unregistered,
    duplicate_registration, else ok.
    """
    reg = works.groupBy("path").agg(
        F.count("*").alias("n_registrations"), F.count_distinct("work_id").alias("n_work_ids")
    )
    seen = lines.select("path").distinct().withColumn("has_lines", F.lit(True))
    both = reg.join(seen, "path", "full_outer").select(
        "path",
        F.coalesce("n_registrations", F.lit(0)).cast("bigint").alias("n_registrations"),
        F.coalesce("n_work_ids", F.lit(0)).cast("bigint").alias("n_work_ids"),
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
    )
    status = (
        F.when((F.col("n_registrations") > 0) & ~F.col("has_lines"), "missing_file")
        .when(F.col("n_registrations") == 0, "unregistered")
        .when(F.col("n_registrations") > 1, "duplicate_registration")
        .otherwise("ok")
    )
    return both.withColumn("status", status)


def name_collisions(lines: DataFrame) -> DataFrame:
    """File names and derived document ids shared by two or more distinct paths."""
    paths = lines.select("path").distinct()
    named = paths.select(
        "path", file_name("path").alias("file_name")
    ).select("path", "file_name", derive_doc_id("file_name").alias("doc_id"))
    keyed = named.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.lit("file_name").alias("kind"), F.col("file_name").alias("value")),
                F.struct(F.lit("doc_id").alias("kind"), F.col("doc_id").alias("value")),
            )
        ).alias("k"),
    ).select("k.kind", "k.value", "path")
    grouped = keyed.groupBy("kind", "value").agg(
        F.count("*").alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return grouped.where("n_paths >= 2")


def latest_catalogue_entry(works: DataFrame) -> DataFrame:
    """Per path, its works row with the latest ``registered_at``, then highest ``work_id``."""
    w = Window.partitionBy("path").orderBy(F.desc("registered_at"), F.desc("work_id"))
    return works.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
