"""Table-level estimate queries: fast answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import counts as C
from wordloom.operators import estimates as E
from wordloom.operators.tokens import kept_words
from wordloom.plans.common import current_lines, current_words, default_settings


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """``n_words_estimate``: distinct kept words of the current corpus (HyperLogLog++)."""
    return E.approx_distinct(current_words(spark, tables_dir), rsd=rsd)


def approx_distinct_words_by_work(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``(work, n_words_estimate)`` for every work with at least one kept token."""
    return E.approx_distinct(current_words(spark, tables_dir, ["work"]), ["work"], rsd=rsd)


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100, capacity: int = 4096) -> DataFrame:
    """``(word, cnt_estimate)``: the k words with the largest summary counts.

    Estimates under-count by at most T / (capacity + 1) for T kept tokens.
    """
    summary = E.heavy_hitters(current_words(spark, tables_dir), capacity)
    return summary.orderBy(F.col("cnt_estimate").desc(), F.col("word").asc()).limit(int(k))


def sampled_term_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """``(word, cnt_estimate)``: counts over a seeded sample of lines, scaled by 1/fraction."""
    settings = default_settings(spark, tables_dir)
    lines = E.hash_sample(current_lines(spark, tables_dir), ["path", "byte_offset"], fraction, seed)
    counts = C.term_counts(kept_words(lines, (), "text", settings))
    return counts.select("word", (F.col("cnt") / F.lit(float(fraction))).alias("cnt_estimate"))


def approx_work_length_quantiles(spark: SparkSession, tables_dir: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """``(q, n_tokens)``: approximate quantiles of kept tokens per work."""
    per_work = current_words(spark, tables_dir, ["work"]).groupBy("work").agg(F.count("*").alias("n_tokens"))
    return E.approx_quantiles(per_work, "n_tokens", qs)
