"""Incremental processing of arriving lines with Structured Streaming.

Lines arrive as files (Parquet with the ``corpus_lines`` schema) in a folder.
Four continuous jobs are provided:

- :func:`start_line_ingest`: append each well-formed line id once to a lines
  table and quarantine malformed rows.  Copies are removed by Spark's
  streaming de-duplication (state kept in the checkpoint), and every
  micro-batch is written to its own ``batch_id=<n>`` folder with overwrite, so
  a replayed batch after a failure rewrites the same files (exactly once).
- :func:`start_running_counts`: running corpus and per-work word counts of the
  corpus seen so far, where a newer version of a file replaces the older one
  (its counts are retracted), plus the current top-k report.  State tables are
  partitioned by a hash bucket of the work and a micro-batch rewrites only the
  buckets it touches; applying a batch is idempotent, so restarts and replays
  give the same tables.
- :func:`start_windowed_counts`: kept-word counts per UTC day of ingestion,
  emitted in update mode as rows arrive and kept as an upsert log.

For large state use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions.paths import file_name
from wordloom.operators.corpus import one_per_line
from wordloom.operators.counts import term_counts_by
from wordloom.operators.ranking import top_k
from wordloom.operators.tokens import kept_words
from wordloom.settings import CleaningSettings
from wordloom.sinks.reports import write_ranked
from wordloom.sources.tables import CORPUS_LINES_SCHEMA

LINE_COLUMNS = ["line_id", "path", "file_modified_at", "byte_offset", "text", "ingested_at"]


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving line files as a stream, read with the declared line schema."""
    reader = spark.readStream.schema(CORPUS_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir).select(*LINE_COLUMNS)


def unique_lines(stream: DataFrame, late_tolerance: str | None = None) -> DataFrame:
    """Each line id once.

    Without ``late_tolerance`` every line id ever seen is remembered in the
    state store, so a copy arriving at any time is dropped.  With a tolerance
    such as ``"2 days"`` the state is bounded by a watermark on ``ingested_at``:
    copies are dropped while they arrive within the tolerance of the newest
    ingestion time seen, and older state is evicted.
    """
    if late_tolerance is None:
        return stream.dropDuplicates(["line_id"])
    return stream.withWatermark("ingested_at", late_tolerance).dropDuplicatesWithinWatermark(["line_id"])


def is_malformed() -> F.Column:
    """A negative byte offset, or a file modified after the line was ingested."""
    return (F.col("byte_offset") < 0) | (F.col("file_modified_at") > F.col("ingested_at"))


# --------------------------------------------------------------------------
# Line ingest


def start_line_ingest(stream: DataFrame, lines_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, late_tolerance: str | None = None) -> StreamingQuery:
    """Append each line id once to ``lines_dir``; malformed rows go to ``quarantine_dir``."""
    unique = unique_lines(stream, late_tolerance)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(~is_malformed())
        bad = batch.where(is_malformed())
        good.write.mode("overwrite").parquet(f"{lines_dir}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The lines table written by :func:`start_line_ingest`."""
    schema = T.StructType(list(CORPUS_LINES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(lines_dir).select(*LINE_COLUMNS)


# --------------------------------------------------------------------------
# Running counts with version replacement


def apply_line_batch(prev_lines: DataFrame | None, prev_counts: DataFrame | None, batch: DataFrame,
                     settings: CleaningSettings | None) -> tuple[DataFrame, DataFrame | None]:
    """New (current lines, per-path counts) after applying a batch of lines.

    For each path in the batch whose latest version in the batch is at least the
    stored one, the path's current lines become one row per byte offset of that
    version (stored lines of the same version plus the batch's, latest ingested
    then highest line id); its counts are recounted (unless ``settings`` is
    None, when only lines are kept).  Other paths are untouched.
    """
    b_latest = batch.groupBy("path").agg(F.max("file_modified_at").alias("_v"))
    if prev_lines is None:
        affected = b_latest
    else:
        stored = prev_lines.select("path", F.col("file_modified_at").alias("_stored")).distinct()
        affected = (
            b_latest.join(stored, "path", "left")
            .where(F.col("_stored").isNull() | (F.col("_v") >= F.col("_stored")))
            .select("path", "_v")
        )
    versions = affected.withColumnRenamed("path", "_p")
    same_version = (F.col("path") == F.col("_p")) & (F.col("file_modified_at") == F.col("_v"))
    candidates = batch.join(versions, same_version, "left_semi").select(*LINE_COLUMNS)
    kept_lines = kept_counts = None
    if prev_lines is not None:
        from_state = prev_lines.join(versions, same_version, "left_semi").select(*LINE_COLUMNS)
        candidates = candidates.unionByName(from_state)
        kept_lines = prev_lines.join(affected, "path", "left_anti")
        if prev_counts is not None:
            kept_counts = prev_counts.join(affected, "path", "left_anti")
    new_lines = one_per_line(candidates.select(*LINE_COLUMNS))
    lines = new_lines if kept_lines is None else kept_lines.unionByName(new_lines)
    if settings is None:
        return lines, None
    new_counts = term_counts_by(kept_words(new_lines, ["path"], "text", settings), ["path"])
    counts = new_counts if kept_counts is None else kept_counts.unionByName(new_counts)
    return lines, counts


DEFAULT_BUCKETS = 64


def state_bucket(n_buckets: int) -> F.Column:
    """State bucket of a line or count row: a hash of its work (file name), so a
    work's paths share a bucket and per-work counts stay within one bucket."""
    return F.pmod(F.xxhash64(file_name("path")), F.lit(int(n_buckets))).cast("int")


def read_buckets(spark: SparkSession, path: str, buckets: list[int], schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema + ", bucket int").parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return df.where(F.col("bucket").isin(buckets)).drop("bucket")


def replace_buckets(df: DataFrame, path: str) -> None:
    """Rewrite only the buckets present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


LINES_SCHEMA = "line_id bigint, path string, file_modified_at timestamp, byte_offset bigint, text string, " \
                "ingested_at timestamp"
_PATH_COUNTS_SCHEMA = "path string, word string, cnt bigint"
_WORK_COUNTS_SCHEMA = "work string, word string, cnt bigint"
_WORDS_SCHEMA = "word string, cnt bigint"


def start_running_counts(stream: DataFrame, settings: CleaningSettings, state_dir: str, checkpoint_dir: str,
                         report_dir: str | None = None, k: int = 100, n_buckets: int = DEFAULT_BUCKETS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep corpus counts, per-work counts and (optionally) the top-k report current.

    State lives under ``state_dir`` in tables partitioned by a hash bucket of
    the work: ``lines``, ``path_counts``, ``work_counts`` and ``bucket_words``
    (per-bucket word sums).  A micro-batch reads and rewrites only the buckets
    of the works it touches; corpus counts are the sum of ``bucket_words``.
    Applying a batch twice gives the same state, so a batch replayed after a
    failure leaves the tables as a single application would.
    """
    spark = stream.sparkSession
    root = state_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LINE_COLUMNS).withColumn("bucket", state_bucket(n_buckets)).persist()
        buckets = sorted(r.bucket for r in batch.select("bucket").distinct().collect())  # at most n_buckets
        if not buckets:
            batch.unpersist()
            return
        prev_lines = read_buckets(spark, f"{root}/lines", buckets, LINES_SCHEMA)
        prev_counts = read_buckets(spark, f"{root}/path_counts", buckets, _PATH_COUNTS_SCHEMA)
        if prev_counts is not None:
            prev_counts = prev_counts.where(F.col("word").isNotNull())
        lines, counts = apply_line_batch(prev_lines, prev_counts, batch.drop("bucket"), settings)
        # cut the lineage to the files about to be replaced
        lines = lines.withColumn("bucket", state_bucket(n_buckets)).checkpoint(eager=True)
        counts = counts.withColumn("bucket", state_bucket(n_buckets)).checkpoint(eager=True)
        # one empty row per touched bucket, so that a bucket whose counts all
        # vanished is still rewritten
        marks = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        empty_paths = marks.select(F.lit(None).cast("string").alias("path"),
                                   F.lit(None).cast("string").alias("word"),
                                   F.lit(0).cast("bigint").alias("cnt"), "bucket")
        works = counts.groupBy("bucket", file_name("path").alias("work"), "word").agg(
            F.sum("cnt").cast("bigint").alias("cnt")
        )
        words = counts.groupBy("bucket", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        replace_buckets(lines, f"{root}/lines")
        replace_buckets(counts.select("path", "word", "cnt", "bucket").unionByName(empty_paths),
                         f"{root}/path_counts")
        replace_buckets(works.unionByName(empty_paths.withColumnRenamed("path", "work")), f"{root}/work_counts")
        replace_buckets(words.unionByName(empty_paths.drop("path")), f"{root}/bucket_words")
        batch.unpersist()
        if report_dir:
            write_ranked(top_k(read_running_table(spark, root, "corpus_counts"), k), report_dir)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_running_table(spark: SparkSession, state_dir: str, name: str, k: int = 100) -> DataFrame:
    """A running table: ``corpus_counts``, ``work_counts``, ``path_counts``,
    ``lines`` or ``top_terms`` (the current top-k)."""
    root = state_dir.rstrip("/")
    if name == "lines":
        return spark.read.schema(LINES_SCHEMA + ", bucket int").parquet(f"{root}/lines").drop("bucket")
    if name == "path_counts":
        df = spark.read.schema(_PATH_COUNTS_SCHEMA + ", bucket int").parquet(f"{root}/path_counts")
        return df.where(F.col("word").isNotNull() & (F.col("cnt") > 0)).drop("bucket")
    if name == "work_counts":
        df = spark.read.schema(_WORK_COUNTS_SCHEMA + ", bucket int").parquet(f"{root}/work_counts")
        return df.where(F.col("word").isNotNull() & (F.col("cnt") > 0)).drop("bucket")
    if name == "corpus_counts":
        df = spark.read.schema(_WORDS_SCHEMA + ", bucket int").parquet(f"{root}/bucket_words")
        return (
            df.where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"))
            .where(F.col("cnt") > 0)
        )
    if name == "top_terms":
        return top_k(read_running_table(spark, root, "corpus_counts"), k)
    raise ValueError(f"unknown running table {name!r}")


# --------------------------------------------------------------------------
# Counts per day of ingestion


def start_windowed_counts(stream: DataFrame, settings: CleaningSettings, updates_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, late_tolerance: str | None = None) -> StreamingQuery:
    """Kept-word counts per UTC day of ``ingested_at``, one row per (day, word).

    Copies of a line id are removed with streaming de-duplication; counts are
    a streaming aggregation emitted in update mode, each micro-batch's updates
    written to ``batch_id=<n>`` (replays overwrite the same folder).  By
    default rows are never dropped as late: a day's count keeps updating
    whenever its rows come; ``late_tolerance`` bounds the de-duplication state
    instead (see :func:`unique_lines`).
    """
    unique = unique_lines(stream, late_tolerance)
    day_start = F.timestamp_micros(
        F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)) * F.lit(86_400_000_000)
    )
    words = kept_words(unique.withColumn("window_start", day_start), ["window_start"], "text", settings)
    counts = words.groupBy("window_start", "word").agg(F.count("*").alias("cnt"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_windowed_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current per-day counts: the latest update of each (window_start, word)."""
    log = spark.read.schema("window_start timestamp, word string, cnt long, batch_id long").parquet(updates_dir)
    latest = log.groupBy("window_start", "word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
    return latest.select("window_start", "word", F.col("cnt").cast("bigint").alias("cnt"))
