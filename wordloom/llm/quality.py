"""Document quality from boosted trees over text statistics."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.boosting import BoostedTrees, Calibration
from wordloom.llm.labelled import in_fold, labelled_sample
from wordloom.llm.toxicity import fit_calibrated

#: Fitting reads at most this many labelled documents.
SAMPLE_ROWS = 10_000
#: Texts with at least this score are predicted to be good.
THRESHOLD = 0.7

_SENTENCE_END = re.compile(r"[.!?](?=\s|$)")
STATISTICS = ("log_words", "word_length", "long_words", "distinct_words", "top_word", "repeats_before",
              "symbols", "bars", "digits", "capitals", "marks", "line_words", "repeated_lines", "sentence_words")
_LETTERS = str.maketrans("", "", "#*$%&|<>")


def statistics(text: str) -> list[float]:
    """The document statistics that quality is judged by; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    raw = text.encode()
    digits = size - len(text.translate(_DIGITS)) if any(d in raw for d in b"0123456789") else 0
    return [
        math.log1p(n), sum(map(len, words)) / n, sum(len(w) > 12 for w in words) / n, len(counts) / n,
        max(counts.values()) / n, sum(map(str.__eq__, words, words[1:])) / n, (size - len(text.translate(_LETTERS))) / n,
        text.count("|") / n, digits / size, sum(map(str.istitle, words)) / n,
        (text.count(",") + text.count(".")) / n, n / len(lines), 1 - len(set(lines)) / len(lines),
        n / (1 + len(_SENTENCE_END.findall(text))),
    ]


_DIGITS = str.maketrans("", "", "0123456789")


@dataclass(frozen=True)
class QualityModel:
    """Scores between 0 and 1, higher for texts like those labelled good."""

    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: Iterable[str]) -> np.ndarray:
        rows = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return self.calibration(self.trees.margin(rows))


def fit_quality(rows: list[list[float]], labels: list[int], parts: int = 4) -> QualityModel:
    """Fit on :func:`statistics`, calibrated on margins from trees that haven't seen the text."""
    x = np.array(rows).reshape(-1, len(STATISTICS))
    return QualityModel(*fit_calibrated(x, np.array(labels, float), np.arange(len(x)) % parts))


def train_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  limit: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``limit`` labelled documents outside the held-out fold.

    Texts are read in Spark's tasks; only their statistics come back.
    """
    def measure(column: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in column], pa.list_(pa.float64()))

    sample = labelled_sample(documents, labels, "quality", folds, held_out, limit)
    measured = sample.select("id", F.arrow_udf(measure, "array<double>")("text").alias("row"), "label").collect()
    measured.sort(key=lambda r: r["id"])
    return fit_quality([r["row"] for r in measured], [r["label"] for r in measured])


def quality_score(text: str | Column, model: QualityModel, spark: SparkSession) -> Column:
    """The model's score of every whole text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(shared.value.score(t.as_py() or "" for t in column), pa.float64())

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)


def quality_report(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    Labels of the held-out fold are never used, so they can judge the scores.  Repeated rows
    and null ids each get a row of their own; a null text is scored like an empty one.
    """
    model = train_quality(documents, labels, folds, held_out)
    return documents.select(
        "doc_id", F.coalesce(in_fold("doc_id", folds, held_out), F.lit(False)).alias("held_out"),
        quality_score("text", model, documents.sparkSession).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
