"""What each day changed in the corpus word counts, what each file version changed, and what arrives in bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import bursts
from wordloom.operators.history import count_changes, line_lifetimes
from wordloom.operators.joins import with_known_size
from wordloom.operators.tokens import kept_words
from wordloom.operators.versions import line_changes, numbered_versions
from wordloom.plans.common import corpus_lines, default_settings, unique_lines, utc_day
from wordloom.settings import scratch_dir
from wordloom.sinks.publishing import new_folder, publish, published

_NEVER = 2**31 - 1


def _day_number(timestamp: str | Column) -> Column:
    return F.unix_date(utc_day(timestamp))


def log_day_changes(spark: SparkSession, tables_dir: str, log_dir: str, day: dt.date | None = None) -> None:
    """Add the changes of ``day``, or of all days so far, to the log in ``log_dir``.

    Only files with lines that arrived on that day can change a count, so of the lines only
    theirs are read, and no earlier entry of the log is touched.  A day that is run again
    replaces what the log said about it.
    """
    lines = corpus_lines(spark, tables_dir)
    if day is not None:
        number = (day - dt.date(1970, 1, 1)).days
        lines = lines.where(_day_number("ingested_at") <= number)
        touched = lines.where(_day_number("ingested_at") == number).select("path").distinct()
        lines = lines.join(with_known_size(touched), "path", "left_semi").select(*lines.columns)
    dated = line_lifetimes(lines, _day_number, _NEVER)
    words = kept_words(dated, ["since", "until"], "text", default_settings(spark, tables_dir))
    changes = count_changes(words).where(F.col("at") < _NEVER)
    if day is not None:
        changes = changes.where(F.col("at") == number)
    folder = new_folder(log_dir)
    changes.select(F.date_from_unix_date("at").alias("day"), "word", "change").write.parquet(folder)
    publish(spark, log_dir, folder, day.isoformat() if day else None)


def read_count_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """``(day, word, change)`` from the log; for each day the latest run counts."""
    runs = published(spark, log_dir).select("folder", "number", F.to_date("note").alias("ran")).orderBy("number").collect()
    # a run over all days replaces the log before it
    whole = max((k for k, r in enumerate(runs) if r["ran"] is None), default=0)
    latest = {r["ran"]: r["folder"] for r in runs[whole:]}
    changes = spark.createDataFrame([], "day date, word string, change long")
    single = [day for day in latest if day is not None]
    if None in latest:
        changes = spark.read.schema(changes.schema).parquet(latest[None]).where(~F.col("day").isin(single) if single else F.lit(True))
    if single:
        changes = changes.union(spark.read.schema(changes.schema).parquet(*(latest[day] for day in single)))
    return changes


def count_changes_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Log what every day so far changed in the corpus word counts, and read the log back.

    ``change`` is the number of a word's occurrences at the end of the day minus that at the
    end of the day before.  The changes up to a day add up to the counts of that day.
    """
    log_dir = log_dir or scratch_dir(spark, "count-changes")
    log_day_changes(spark, tables_dir, log_dir)
    return read_count_changes(spark, log_dir)


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, first_day, last_day, cnt, weight)``: periods in which a word arrives far more often than usual.

    Days are UTC days of ingestion, and every delivered line counts on the day it arrives.
    """
    lines = unique_lines(spark, tables_dir).withColumn("day", utc_day("ingested_at"))
    words = kept_words(lines, ["day"], "text", default_settings(spark, tables_dir))
    return bursts.word_bursts(words.groupBy("day", "word").agg(F.count("*").alias("cnt")).checkpoint())


def version_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, file_modified_at, change, line_no, text)``: lines that each new version of a file removed or added.

    Line numbers of removed lines are those in the version before.
    """
    folder = scratch_dir(spark, "versions")
    numbered_versions(corpus_lines(spark, tables_dir)).write.parquet(folder)
    return line_changes(spark.read.parquet(folder))
