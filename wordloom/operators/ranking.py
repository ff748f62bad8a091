"""Ranking counts: top-k lists, per-group top-k and the full frequency order.

Ties are always broken by ascending word in code-point order (Spark compares
strings by their UTF-8 bytes, which is the same order), so ranks are
deterministic and never shared.

- ``top_k`` is planned as ``TakeOrderedAndProject``: each task keeps its own k
  best rows and only those reach the final task.
- ``top_k_by`` is a ``row_number`` window with a ``rank <= k`` filter, which
  Catalyst turns into a ``WindowGroupLimit`` on both sides of the shuffle, so a
  group with a huge vocabulary sends at most k rows per task.
- ``sort_by_frequency`` numbers the whole vocabulary without a single-partition
  window: a range-partitioned sort, a per-partition row count, and offsets from
  that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    """Count descending, then word ascending."""
    return [F.col(cnt).desc(), F.col(word).asc()]


def _check_k(k) -> int:
    if k is None or int(k) < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return int(k)


def top_k(counts: DataFrame, k: int = 100, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """The first k rows by count descending then word, with ``rank`` from 1."""
    k = _check_k(k)
    order = frequency_order(cnt, word)
    best = counts.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", word, cnt)


def top_k_by(counts: DataFrame, keys: Sequence[str], k: int = 100, cnt: str = "cnt",
             word: str = "word") -> DataFrame:
    """The first k words of each group, ranked within the group from 1."""
    k = _check_k(k)
    w = Window.partitionBy(*keys).orderBy(*frequency_order(cnt, word))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", word, cnt)


def cap_total_rows(ranked: DataFrame, max_rows: int | None, keys: Sequence[str],
                   cnt: str = "cnt", word: str = "word") -> DataFrame:
    """Keep the first ``max_rows`` rows over all groups by count descending, then
    group key and word ascending.  Ranks are not renumbered; ``None`` keeps all."""
    if max_rows is None:
        return ranked
    if int(max_rows) < 0:
        raise ValueError(f"max_rows must not be negative, got {max_rows!r}")
    order = [F.col(cnt).desc()] + [F.col(k).asc() for k in keys] + [F.col(word).asc()]
    return ranked.orderBy(*order).limit(int(max_rows))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by ``order``; each row gets its
    partition index and its position within the partition.  The sorted result
    is checkpointed to the shared checkpoint folder so that both uses below see
    exactly the same partitions; the per-partition row counts (one row per
    partition) give each partition's offset.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    # one row per partition: a bounded table, safe to broadcast
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + local + 1).cast("bigint")
    )
    return numbered.drop("_part", "_mid", "_off")


def sort_by_frequency(counts: DataFrame, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """The whole vocabulary with its position by count descending, then word."""
    return global_row_number(counts, frequency_order(cnt, word)).select("rank", word, cnt)
