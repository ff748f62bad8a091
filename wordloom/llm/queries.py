"""The operators applied to a folder of Parquet tables.

Each query takes ``(spark, tables_dir)``, reads its whole table and returns one row
per document or page.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import collocations, decontamination, language, merkle, outliers, pieces, quality, secret_scan, token_counts, toxicity, url_trust, warc
from wordloom.llm.lineage import shared_folder
from wordloom.llm.near_duplicates import near_duplicates
from wordloom.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All pages written as WARC archives and read back, without their payloads.

    The archives go to ``folder``, or to a new one below the checkpoint folder.
    """
    folder = folder or f"{shared_folder(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder, compression="gzip")
    return (warc.read_archives(spark, folder, with_payload=False).where("problem is null")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    return pieces.piece_digests(read_table(spark, tables_dir, "documents"),
                                _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     _tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether they are usual for its language and source."""
    return outliers.robust_outliers(read_table(spark, tables_dir, "documents")).drop("distance")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document: counts and a digest of known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secret_scan.KNOWN]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


#: Rules of the URL filter: host, path and verdict.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return url_trust.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against rows of which a third were altered.

    Per document its leaf, the subroot of its language, the root, a digest of its path,
    the root that follows from the row as it is now, and whether both roots are equal.
    The altered rows have small letters in place of A to Z.
    """
    documents = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)

    def leaf(text: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    original = leaf(F.col("text"))
    rows = documents.select("doc_id", "lang", original.alias("leaf"), F.when(altered, leaf(small)).alias("altered"))
    found = merkle.merkle_paths(rows, F.col("lang"), "doc_id")
    beside = F.concat_ws("", F.transform("path", lambda p: F.concat(p["left"], p["right"])))
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    return language.language_report(read_table(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most strongly tied phrases of two or three words in each language."""
    found = collocations.collocations(read_table(spark, tables_dir, "documents"), F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("grp", "lang")
