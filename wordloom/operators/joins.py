"""Letting Spark choose joins from sizes it knows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_known_size(df: DataFrame) -> DataFrame:
    """``df`` computed and kept, so that its size in bytes is known exactly.

    Spark then ships it to every task when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join,
    whose skewed partitions it splits.  For small results of large aggregates.
    """
    df = df.persist()
    df.count()
    return df
