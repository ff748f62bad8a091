"""Toxicity scores from boosted trees over lexicon and style features."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from wordloom.llm.labelled import in_fold, labelled_sample
from wordloom.llm.lineage import cut

#: Fitting reads at most this many labelled documents.
SAMPLE_ROWS = 10_000
#: A beginning of a word enters the lexicon if it is in this many toxic texts and marks them this often.
LEAST_TEXTS, LEAST_SHARE = 3, 0.3
#: Texts with at least this score are predicted to be toxic.
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W_]+")
_CAPITALS = re.compile(r"\b[^\W\d_a-zà-ÿ]{3,}\b")
_DISGUISE = str.maketrans("013457@$!*", "oieastasi ")
#: Second-person words of the supported languages.
_SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr usted tus ti vosotros".split())
_STEMS = range(3, 9)


def stems(word: str) -> list[str]:
    """The beginnings of a word that a lexicon entry may name, and the word itself."""
    return [word[:k] for k in _STEMS if k < len(word)] + [word + "."]


def _toxic_share(toxic: int, clean: int) -> float:
    """A cautious estimate (Wilson's lower bound) of how often an entry marks toxic texts."""
    n = toxic + clean
    p, z = toxic / n, 1.96
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def _stems_of(text: str) -> set[str]:
    return {s for w in set(_WORD.findall(text.lower())) for s in stems(w)}


def count_stems(sample: DataFrame, parts: int) -> list[Row]:
    """``(stem, toxic, clean)``: how many toxic and clean texts of each part hold a beginning of a word.

    ``sample`` has a ``part``, ``text`` and ``label``.  Only beginnings that can enter a
    lexicon, of all parts or of all but one, are returned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for part, text, label in zip(*(batch.column(k) for k in range(3)), strict=True):
                found.update((stem, part.as_py(), label.as_py()) for stem in _stems_of(text.as_py()))
            columns = list(zip(*((*key, n) for key, n in found.items()), strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                                             names=["stem", "part", "label", "n"])

    counted = sample.select("part", "text", F.col("label").cast("int")).mapInArrow(count, "stem string, part int, label int, n long")

    def by_part(label: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when((F.col("part") == k) & (F.col("label") == label), F.col("n"))), F.lit(0)) for k in range(parts)])

    def total(column: str) -> Column:
        return F.aggregate(column, F.lit(0).cast("long"), lambda a, b: a + b)

    stems_found = counted.groupBy("stem").agg(by_part(1).alias("toxic"), by_part(0).alias("clean"))
    likely = [total("toxic") >= LEAST_SHARE * (total("toxic") + total("clean"))]
    for k in range(parts):
        toxic, clean = total("toxic") - F.col("toxic")[k], total("clean") - F.col("clean")[k]
        likely.append((toxic > 0) & (toxic >= LEAST_SHARE * (toxic + clean)))
    return stems_found.where((total("toxic") >= LEAST_TEXTS) & reduce(or_, likely)).collect()


class _Note(NamedTuple):
    """What is noteworthy about a token; most tokens have nothing."""

    weight: float
    addresses: bool
    capital: bool
    marks: int
    mixed: bool
    disguised: bool


class _Notes(dict):
    """Notes by token, kept for tokens met before."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self._lexicon = lexicon
        self._starts = {entry[:3] for entry in lexicon}

    def _plain(self, token: str) -> bool:
        """Whether a token is just a word in small letters that no entry starts like."""
        core = token.lower().strip(",.;:\"'")
        return (core.isalpha() and (core + ".")[:3] not in self._starts and core not in _SECOND_PERSON
                and not token[1:].isupper())

    def _weight(self, word: str) -> float:
        return max(max((self._lexicon.get(s, 0.0) for s in stems(w)), default=0.0) for w in _WORD.findall(word) or ("",))

    def __missing__(self, token: str) -> _Note | None:
        if len(self) > 300_000:
            self.clear()
        if self._plain(token):
            self[token] = None
            return None
        word = token.lower()
        weight, mixed = self._weight(word), bool(_MIXED.search(token))
        open_word = word.translate(_DISGUISE) if mixed else word
        disguised = mixed and weight < 0.5 <= self._weight(open_word)
        note = _Note(self._weight(open_word) if disguised else weight, word.strip(",.;:!?\"'") in _SECOND_PERSON,
                     bool(_CAPITALS.search(token)), token.count("!") + token.count("?"), mixed, disguised)
        self[token] = found = note if any(note) else None
        return found


class Features:
    """Dense features of a text, given a lexicon of word beginnings and their shares."""

    NAMES = ("strong_words", "weak_words", "strongest", "strong_density", "near_second_person", "second_person",
             "capital_words", "marks", "mixed_words", "disguised_words", "log_words")

    def __init__(self, lexicon: dict[str, float]):
        self._notes = _Notes(lexicon)

    def row(self, text: str) -> list[float]:
        tokens = text.split()
        notes = [(k, note) for k, note in enumerate(map(self._notes.__getitem__, tokens)) if note]
        strong = [k for k, note in notes if note.weight >= 0.5]
        addressed = [k for k, note in notes if note.addresses]
        near = sum(bisect_left(addressed, k - 5) < bisect_left(addressed, k + 6) for k in strong)
        n = max(len(tokens), 1)
        return [len(strong), sum(note.weight > 0 for _, note in notes), max((note.weight for _, note in notes), default=0.0),
                len(strong) / n, near, len(addressed) / n, sum(note.capital for _, note in notes) / n,
                sum(note.marks for _, note in notes) / n, sum(note.mixed for _, note in notes) / n,
                sum(note.disguised for _, note in notes), math.log1p(len(tokens))]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores between 0 and 1 for texts in any of the languages it was fitted on."""

    lexicon: dict[str, float]
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: Iterable[str], features: Features | None = None) -> np.ndarray:
        features = features or Features(self.lexicon)
        rows = np.array([features.row(t) for t in texts]).reshape(-1, len(Features.NAMES))
        return self.calibration(self.trees.margin(rows))


def _lexicon(counts: list[Row], without: int | None = None) -> dict[str, float]:
    """Beginnings of words and their shares, from the texts of all parts but ``without``."""
    lexicon = {}
    for stem, toxic, clean in counts:
        seen = [sum(n for k, n in enumerate(c) if k != without) for c in (toxic, clean)]
        if seen[0] and (share := _toxic_share(*seen)) >= LEAST_SHARE:
            lexicon[stem] = share
    return lexicon


def fit_toxicity(sample: DataFrame, parts: int = 4) -> ToxicityModel:
    """Fit on ``(id, text, label)`` rows.  Texts stay in Spark's tasks; only counts and features come back.

    The lexicon is learned from the labels too, so the trees see each text's features
    with a lexicon learned from the other ``parts``; only scoring uses all of it.  The
    calibration likewise rests on margins of trees that haven't seen the text.
    """
    dealt = cut(sample.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int")))
    counts = count_stems(dealt, parts)
    lexicons = sample.sparkSession.sparkContext.broadcast([_lexicon(counts, k) for k in range(parts)])

    def measure(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        features = [Features(lexicon) for lexicon in lexicons.value]
        for part, text in columns:
            rows = [features[k.as_py()].row(t.as_py()) for k, t in zip(part, text, strict=True)]
            yield pa.array(rows, pa.list_(pa.float64()))

    row = F.arrow_udf(measure, "array<double>", F.ArrowUDFType.SCALAR_ITER)("part", "text")
    measured = sorted(dealt.select("id", row.alias("row"), "label", "part").collect(), key=lambda r: r["id"])
    x = np.array([r["row"] for r in measured], float).reshape(-1, len(Features.NAMES))
    y, of = (np.array([r[c] for r in measured], float) for c in ("label", "part"))
    return ToxicityModel(_lexicon(counts), *fit_calibrated(x, y, of))


def fit_calibrated(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> tuple[BoostedTrees, Calibration]:
    """Trees fitted on all rows, calibrated on margins from trees without the row's fold."""
    if not len(y):
        x, y, fold = np.zeros((1, max(x.shape[1], 1))), np.zeros(1), np.zeros(1)
    margins = np.zeros(len(y))
    for k in np.unique(fold):
        other = fold != k
        margins[~other] = fit_trees(x[other], y[other]).margin(x[~other]) if other.any() else 0.0
    return fit_trees(x, y), fit_isotonic(margins, y)


def train_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                   limit: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents outside the held-out fold."""
    return fit_toxicity(labelled_sample(documents, labels, "toxic", folds, held_out, limit))


def toxicity_score(text: str | Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The model's score of every whole text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features(shared.value.lexicon)
        for column in columns:
            yield pa.array(shared.value.score((t.as_py() or "" for t in column), features), pa.float64())

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)


def toxicity_report(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    Labels of the held-out fold are never used, so they can judge the scores.  Repeated rows
    and null ids each get a row of their own; a null text is scored like an empty one.
    """
    model = train_toxicity(documents, labels, folds, held_out)
    return documents.select(
        "doc_id", F.coalesce(in_fold("doc_id", folds, held_out), F.lit(False)).alias("held_out"),
        toxicity_score("text", model, documents.sparkSession).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
