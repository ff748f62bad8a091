"""The corpus's vocabulary: spelling variants, and how many words arrived when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators import spelling
from wordloom.operators.tokens import kept_words
from wordloom.plans.common import corpus_lines, default_settings, utc_day
from wordloom.plans.counting import term_counts
from wordloom.settings import scratch_dir

SKETCH_BITS = 15  # 2**15 registers: a standard error of 0.6 % in at most 32 KB a day


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each kept word of the current corpus, the more frequent word it most likely stands for.

    Finds words whose counts are split between spellings; see
    :func:`wordloom.operators.spelling.spelling_variants` for columns and rules.
    """
    return spelling.spelling_variants(term_counts(spark, tables_dir).checkpoint())


def store_day_vocabulary(spark: SparkSession, tables_dir: str, store_dir: str, day: dt.date | None = None) -> None:
    """Add a sketch of the words that arrived on ``day``, or on every day so far, to ``store_dir``.

    Only that day's lines are read.  A sketch forgets repeated words, so lines needn't be
    unique, and a day can be added again when more of its lines are there.
    """
    lines = corpus_lines(spark, tables_dir)
    if day is not None:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        lines = lines.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(days=1))))
    words = kept_words(lines.withColumn("day", utc_day("ingested_at")), ["day"], "text", default_settings(spark, tables_dir))
    words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch")).write.mode("append").parquet(store_dir)


def distinct_words_by_range(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(first_day, last_day, n_words_estimate)`` for every two stored days, without reading texts.

    Each first day's estimates come from one pass over the later days' sketches.
    """
    sketches = spark.read.parquet(store_dir).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
    days = [row["day"] for row in sketches.select("day").orderBy("day").collect()]
    starts = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d <= F.col("day"))
    ranges = sketches.select(F.explode(starts).alias("first_day"), F.col("day").alias("last_day"), "sketch")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("n_words_estimate"))


def vocabulary_by_day_range(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimate how many distinct words arrived between any two days, both included."""
    store_dir = store_dir or scratch_dir(spark, "day-vocabulary")
    store_day_vocabulary(spark, tables_dir, store_dir)
    return distinct_words_by_range(spark, store_dir)
