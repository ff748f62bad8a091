"""Keeping a current-corpus table up to date, batch by batch.

Ingested lines are applied in batches of whole UTC days of ``ingested_at``, in
order, to a target that starts empty.  A batch replaces a path's lines when it
holds a version of the path at least as new as the target's; older versions
change nothing.

A batch writes only the files (paths) that it changes, as a new part of ``<target>/files``, and
then adds their names to ``<target>/changes``; a file's lines are those of the part that
changed it last.  So the work of a batch follows its own size and not that of the target, and
:func:`read_snapshot` gives the target as it stood after the last whole batch.

After a batch is written, a marker ``<target>/batches/day=<last day>`` records its first day and
number of rows; a restart skips recorded batches, and a batch that has gained rows since is
applied again.  Applying a batch a second time (after a failure between the write and its
marker) gives the same target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.corpus import one_per_line
from wordloom.operators.joins import with_known_size
from wordloom.plans.common import utc_day
from wordloom.settings import scratch_dir
from wordloom.streaming.lines import LINE_COLUMNS, LINES_SCHEMA

SNAPSHOT_COLUMNS = ["path", "byte_offset", "file_modified_at", "line_id", "text"]
_CHANGES_SCHEMA = "path string, file_modified_at timestamp, step long, part string"
_DAY_US = 86_400_000_000


def day_batches(lines: DataFrame, days_per_batch: int = 1) -> list[tuple[int, int, int]]:
    """``(first_day, last_day, rows)`` of each batch, in order; days count from 1970-01-01."""
    days = sorted(
        (r.d, r.n) for r in lines.groupBy(F.unix_date(utc_day("ingested_at")).alias("d")).agg(F.count("*").alias("n")).collect()
        if r.d is not None
    )  # one row per ingestion day: a small, bounded list
    step = max(1, int(days_per_batch))
    parts = [days[i:i + step] for i in range(0, len(days), step)]
    return [(part[0][0], part[-1][0], sum(n for _, n in part)) for part in parts]


def _stored(spark: SparkSession, path: str, schema: str, text: bool = False) -> DataFrame:
    """A table of the target; empty before the first batch."""
    reader = spark.read.schema(schema)
    try:
        return reader.text(path) if text else reader.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def applied_batches(spark: SparkSession, target_dir: str) -> set[tuple[int, str]]:
    """Last day and ``first day:rows`` of the batches already applied to the target."""
    marks = _stored(spark, f"{target_dir.rstrip('/')}/batches", "value string, day int", text=True)
    return {(r.day, r.value) for r in marks.select("day", "value").distinct().collect()}


def _changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a file by a batch; ``last`` marks the one that holds its lines now."""
    latest = F.max("step").over(Window.partitionBy("path"))
    return _stored(spark, f"{root}/changes", _CHANGES_SCHEMA).withColumn("last", F.col("step") == latest)


def read_snapshot(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target after the last whole batch: ``(path, byte_offset, file_modified_at, line_id, text)``.

    Lines that a later batch replaced are few next to the others and are left out by an anti
    join, so the text isn't shuffled.
    """
    root = target_dir.rstrip("/")
    changes = _changes(spark, root)
    whole = [r.part for r in changes.select("part").distinct().collect()]  # one per batch
    replaced = with_known_size(changes.where(~F.col("last")).select("path", "part"))
    files = _stored(spark, f"{root}/files", LINES_SCHEMA + ", part string").where(F.col("part").isin(whole))
    return files.join(replaced, ["path", "part"], "left_anti").select(*SNAPSHOT_COLUMNS)


def _apply_batch(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Write the files of which ``batch`` holds a version at least as new as the target's."""
    changes = _changes(spark, root)
    step = (changes.agg(F.max("step")).first()[0] or 0) + 1
    stored = changes.where("last").select("path", F.col("file_modified_at").alias("stored"), F.col("part").alias("held"))
    newest = batch.groupBy("path").agg(F.max("file_modified_at").alias("file_modified_at"))
    changed = with_known_size(newest.join(stored, "path", "left").where("stored is null or file_modified_at >= stored")
                              .select("path", "file_modified_at", F.when(F.col("file_modified_at") == F.col("stored"), F.col("held")).alias("part")))
    lines = batch.join(changed, ["path", "file_modified_at"], "left_semi").select(*LINE_COLUMNS)
    # a version delivered again or in pieces keeps the lines it already has
    parts = [r.part for r in changed.where("part is not null").select("part").distinct().collect()]
    if parts:
        files = _stored(spark, f"{root}/files", LINES_SCHEMA + ", part string").where(F.col("part").isin(parts))
        lines = lines.union(files.join(changed, ["path", "file_modified_at", "part"], "left_semi").select(*LINE_COLUMNS))
    part = uuid.uuid4().hex
    one_per_line(lines).write.parquet(f"{root}/files/part={part}")
    (changed.select("path", "file_modified_at", F.lit(step).cast("long").alias("step"), F.lit(part).alias("part"))
     .coalesce(1).write.mode("append").parquet(f"{root}/changes"))
    changed.unpersist()


def _dealt_by_day(lines: DataFrame, batches: list[tuple[int, int, int]]) -> DataFrame:
    """The lines of ``batches``, stored once in a folder per day.

    The input holds days in any order, so every batch would otherwise scan all of it.
    Ranges over day and line id split large days between tasks and give small ones few files.
    """
    spark = lines.sparkSession
    folder = scratch_dir(spark, "lines-by-day")
    # a plain range on the column, so the scan skips row groups before and after the batches
    start, end = (F.timestamp_micros(F.lit(day * _DAY_US)) for day in (batches[0][0], batches[-1][1] + 1))
    (lines.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
     .select(*LINE_COLUMNS, F.unix_date(utc_day("ingested_at")).alias("day"))
     .repartitionByRange("day", "line_id").write.partitionBy("day").parquet(folder))
    return spark.read.schema(LINES_SCHEMA + ", day int").parquet(folder)


def apply_in_day_batches(spark: SparkSession, lines: DataFrame, target_dir: str,
                         days_per_batch: int = 1, stop_after: int | None = None) -> DataFrame:
    """Apply ``lines`` to the target under ``target_dir`` and return the target.

    ``stop_after`` applies at most that many new batches (a controlled stop).
    """
    root = target_dir.rstrip("/")
    done = applied_batches(spark, root)
    pending = [b for b in day_batches(lines, days_per_batch) if (b[1], f"{b[0]}:{b[2]}") not in done][:stop_after]
    by_day = _dealt_by_day(lines, pending) if pending else None
    for first, last, rows in pending:
        _apply_batch(spark, root, by_day.where(F.col("day").between(first, last)).select(*LINE_COLUMNS))
        spark.createDataFrame([(f"{first}:{rows}",)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{root}/batches/day={last}"
        )
    return read_snapshot(spark, root)
