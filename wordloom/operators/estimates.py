"""Bounded-memory estimates of counts.

- distinct words: HyperLogLog++ (``approx_count_distinct``), order independent;
- frequent words: a Misra–Gries summary per task, merged by summing.  With
  ``capacity`` counters a summary under-counts any word by at most
  (tokens seen) / (capacity + 1); summaries of different tasks merge by adding
  counts, so the merged error stays below T / (capacity + 1) for T tokens in
  all.  Each task keeps at most ``capacity`` counters and the shuffle carries at
  most ``capacity`` rows per task, whatever the vocabulary size; words tied at the
  cut keep a count of 0 while there is room, so equally frequent words aren't lost;
- sampled counts: lines kept by a hash of their key and a seed, so the sample
  does not depend on partitioning and is the same for the same seed;
- quantiles: ``percentile_approx`` (Greenwald–Khanna) over one value per work.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_SPACE = float(2**53)


def approx_distinct(words: DataFrame, keys: Sequence[str] = (), rsd: float = 0.005,
                    word: str = "word") -> DataFrame:
    """Estimated number of distinct words (per group when ``keys`` are given)."""
    est = F.approx_count_distinct(word, rsd=rsd).cast("double").alias("n_words_estimate")
    return words.groupBy(*keys).agg(est) if keys else words.agg(est)


def _misra_gries(capacity: int):
    def summarize(batches):
        import pandas as pd

        counters: dict[str, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for w, c in pdf["word"].value_counts(sort=False).items():
                counters[w] = counters.get(w, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                above = {w: c - cut for w, c in counters.items() if c > cut}
                tied = (w for w, c in counters.items() if c == cut)
                counters = above | dict.fromkeys(islice(tied, capacity - len(above)), 0)
        yield pd.DataFrame(
            {
                "word": pd.Series(list(counters.keys()), dtype="object"),
                "cnt": pd.Series(list(counters.values()), dtype="int64"),
            }
        )

    return summarize


def heavy_hitters(words: DataFrame, capacity: int = 4096, word: str = "word") -> DataFrame:
    """``(word, cnt_estimate)``: merged Misra–Gries summaries of the word column.

    Every estimate is at most the true count and at least the true count minus
    T / (capacity + 1).
    """
    summaries = words.select(F.col(word).alias("word")).mapInPandas(
        _misra_gries(int(capacity)), "word string, cnt long"
    )
    return summaries.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt_estimate"))


def hash_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    64-bit hash of its key and the seed."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction!r}")
    h = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(int(seed))), F.lit(2**53))
    return df.where(h.cast("double") / F.lit(_HASH_SPACE) < F.lit(float(fraction)))


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, <column>)``: approximate quantiles; each value is one of the inputs and
    its rank error is at most 1/accuracy of the number of values."""
    arr = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return arr.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias(column)
    )
