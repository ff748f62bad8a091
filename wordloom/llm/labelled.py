"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to one of ``folds`` equal parts, by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, label)`` of at most ``limit`` labelled documents outside the held-out fold.

    Ids are taken in the order of their hash, so the sample is the same on every run.
    Rows without an id or label don't count; of contradicting labels the larger holds, and of
    several texts with one id the first in code-point order.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1) & ~in_fold(id_col, folds, held_out))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
