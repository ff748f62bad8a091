"""Preparing documents for training, stage by stage.

``run`` takes a folder of Parquet tables through all stages: toxic documents go, one
document of each group of near copies stays, documents with benchmark items go, secrets
are masked, and what is left is encoded.  Each stage is a function of
``(spark, docs, sf_dir)`` and all but the last return the columns they get.  A stage's
result is written as Parquet below the checkpoint folder and read again by the next one,
so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontamination, near_duplicates, pieces, secret_scan, toxicity
from wordloom.llm.columns import unused
from wordloom.llm.lineage import shared_folder, stored
from wordloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model, spark) < toxicity.THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Rows that repeat an id count as one document if their texts are equal too, else as
    several; of equal ones one stays.  Rows without an id and documents without words all stay.
    """
    key, again = unused(docs, "row_key"), unused(docs, "repeated_id")
    repeated = stored(docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias(again)).count().where("count > 1").select(again))
    # above all ids in use, so that a document with an id of its own stays first
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    keyed = (docs.join(repeated, F.col("doc_id") == F.col(again), "left")
             .withColumn(key, F.when(F.col(again).isNotNull(), own).otherwise(F.col("doc_id").cast("long"))))
    extra = near_duplicates.near_duplicates(keyed, id_col=key).where(~F.col("kept")).select(key).distinct()
    kept = keyed.join(extra, key, "left_anti").select(*docs.columns, key, again)
    once = kept.where(F.col(again).isNotNull()).dropDuplicates([key])
    return kept.where(F.col(again).isNull()).union(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that contain a benchmark item.

    Each row is judged by its own text, also if its id is missing or repeated; null texts stay.
    """
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    leaks = decontamination.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), id_col=key).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    spans = unused(docs, "spans")
    found = docs.withColumn(spans, secret_scan.all_spans(F.col("text"), secret_scan.random_limits(docs)))
    masked = found.withColumn("text", secret_scan.mask_secrets(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the byte span behind each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", pieces.encode_pieces("text", model).alias("pieces")).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the last one's result."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
