"""Rejecting documents whose statistics lie far from their language and source.

Centres and covariances are minimum-covariance-determinant estimates: they rest on
the half of a group's documents that lie closest together, so junk doesn't shift what
counts as usual.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import SPACES, count_of, let, windows, words
from wordloom.llm.lineage import cut, stored

SYMBOLS = "#*$%&|<>"
#: Transformed statistics, each with the spread below which differences don't matter.
FLOORS = {"length": 0.10, "symbols": 0.45, "dup_lines": 0.75, "repeats": 0.75, "size": 1.2}
#: 0.9999 quantile of chi-squared with five degrees of freedom.
CUTOFF = 25.7


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of a text: words, their characters, symbols, repeated lines and words in
    three-word runs that occur twice or more.  All 0 for a null text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.char_length(F.translate(line, SPACES, "")) > 0)
    return {
        "n_words": F.size(words(whole)).cast("long"),
        "word_chars": F.char_length(F.translate(whole, SPACES, "")).cast("long"),
        "n_symbols": count_of(whole, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda v: F.size(v) - F.size(F.array_distinct(v))).cast("long"),
        "n_repeat_words": let(words(whole), _repeat_words).cast("long"),
    }


def _repeat_words(tokens: Column) -> Column:
    hashes = windows(tokens, 3, lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))


def _covered(hashes: Column) -> Column:
    """Words under windows whose hash occurs again: equal hashes are neighbours once sorted."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(rows: Column) -> Column:
        same = F.filter(F.transform(rows, lambda r, k: F.when(
            (r["h"] == F.get(rows, k - 1)["h"]) | (r["h"] == F.get(rows, k + 1)["h"]), r["i"])), lambda i: i.isNotNull())
        return let(F.sort_array(same), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return let(ordered, again)


def _vector() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))

    def per_cent(part: str, whole: str) -> Column:
        return F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n).alias("length"), per_cent("n_symbols", "word_chars").alias("symbols"),
            F.log1p("n_dup_lines").alias("dup_lines"), per_cent("n_repeat_words", "n_words").alias("repeats"), F.log(n).alias("size")]


def robust_outliers(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    groups: tuple[str, ...] = ("lang", "source"), borrowed: float = 100.0, share: float = 0.5,
                    steps: int = 3, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics of every document, whether simple limits fail it, and whether it is kept.

    A document fails the limits with fewer than 50 words or when more than half of its
    words repeat; it is kept if it passes and its squared Mahalanobis distance from its
    group is at most ``cutoff``.  Every group's estimate is a weighted mean of its own and
    that of the group around it (the language, then all documents), which counts like
    ``borrowed`` documents: the smaller a group, the less its own documents decide.
    Nulls form groups of their own.  Returns one row per input row:
    ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance)``.
    """
    names = [F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for g in groups]
    keys = F.array(*(F.concat_ws("\x1f", F.lit(str(k)), *names[:k]) for k in range(len(groups) + 1)))
    counts = documents.select(F.col(id_col), keys.alias("keys"), *(c.alias(name) for name, c in text_statistics(F.col(text_col)).items()))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = cut(counts.withColumn("base_failed", failed).select("*", *_vector()))
    moments = _estimate(rows.where("not base_failed"), share, steps)
    shape = _pulled(rows.select("keys").distinct(), moments, len(groups), borrowed)
    judged = _with_distance(rows.withColumn("key", F.element_at("keys", -1)), shape, ["key"]).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def _estimate(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """``key``, the number ``n`` of documents, their means and covariances, for every key.

    There are two starts: distances from the medians, as they are and in units of the
    quartiles.  Each step keeps the ``share`` of documents that lie closest and estimates
    anew from them; the start that ends with the least determinant counts.  Tables with a
    row per key are stored, so that Spark ships them to the documents and a key with very
    many documents stays spread over all tasks.
    """
    names, by = list(FLOORS), ["key", "start"]
    spread = rows.select(F.explode("keys").alias("key"), *names)
    quartiles = spread.groupBy("key").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names))
    widths = {n: (F.get(n, F.lit(2)) - F.get(n, F.lit(0))) / 1.349 for n in names}
    shape = stored(quartiles.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        *by, *(F.get(n, F.lit(1)).alias(f"m_{n}") for n in names),
        *_cholesky(lambda i, j: F.col("start") * F.pow(widths[names[i]], 2) if i == j else F.lit(0.0))))
    spread = spread.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for _ in range(steps):
        near = _with_distance(spread, shape, by)
        limit = stored(near.groupBy(by).agg(F.percentile_approx("distance", share, 1000).alias("limit")))
        core = near.join(limit, by).where("distance <= limit")
        shape = stored(_moments(core, by, _widening(share)))
    determinant = sum((F.log(f"l_{i}_{i}") for i in range(1, len(names))), F.log("l_0_0"))
    best = shape.groupBy("key").agg(F.min_by(F.struct(*(c for c in shape.columns if c not in by)), determinant).alias("best"))
    return best.join(stored(rows.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n"))), "key").select(
        "key", "n", "best.*")


def _pulled(groups: DataFrame, moments: DataFrame, finest: int, borrowed: float) -> DataFrame:
    """The means and Cholesky factor of every finest group, pulled towards those around it."""
    names = [c for c in moments.columns if c.startswith(("m_", "c_"))]
    moments = stored(moments)
    pulled = groups.withColumn("key", F.get("keys", F.lit(0))).join(moments, "key", "left").select("keys", *names)
    for level in range(1, finest + 1):
        own = moments.select("key", F.col("n").alias("own_n"), *(F.col(c).alias(f"own_{c}") for c in names))
        weight = F.col("own_n") / (F.col("own_n") + borrowed)
        pulled = pulled.withColumn("key", F.get("keys", F.lit(level))).join(own, "key", "left").select("keys", *(
            F.coalesce(weight * F.col(f"own_{c}") + (1 - weight) * F.col(c), F.col(c)).alias(c) for c in names))
    order = list(FLOORS)
    return stored(pulled.select(F.element_at("keys", -1).alias("key"), *(f"m_{n}" for n in order),
                                *_cholesky(lambda i, j: F.col(f"c_{order[i]}_{order[j]}"))))


def _widening(share: float) -> float:
    """What covariances of the closest ``share`` of normal rows are multiplied with.

    They leave out the tails: the factor is the share over the chi-squared distribution
    with two more degrees of freedom at the distance that holds the share.
    """
    def below(x: float, more: float = 0.0) -> float:
        return math.erf(math.sqrt(x / 2)) - math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3 + more * x * x / 15)

    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return share / below(high, 1.0)


def _moments(rows: DataFrame, by: list[str], factor: float) -> DataFrame:
    names = list(FLOORS)
    pairs = [(a, b) for k, a in enumerate(names) for b in names[:k + 1]]
    sums = rows.groupBy(by).agg(*(F.avg(n).alias(f"m_{n}") for n in names),
                                *((factor * F.covar_pop(a, b)).alias(f"c_{a}_{b}") for a, b in pairs))
    return sums.select("*", *_cholesky(lambda i, j: F.col(f"c_{names[i]}_{names[j]}")))


def _cholesky(covariance) -> list[Column]:
    """Columns ``l_i_j`` of the lower factor; the floors keep the covariance invertible."""
    factor: dict[tuple[int, int], Column] = {}
    for i, floor in enumerate(FLOORS.values()):
        for j in range(i + 1):
            value = covariance(i, j) + (floor**2 if i == j else 0.0)
            for k in range(j):
                value = value - factor[i, k] * factor[j, k]
            factor[i, j] = F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / factor[j, j]
    return [c.alias(f"l_{i}_{j}") for (i, j), c in factor.items()]


def _with_distance(rows: DataFrame, shape: DataFrame, by: list[str]) -> DataFrame:
    """Add the squared Mahalanobis ``distance``, by forward substitution."""
    joined = rows.join(shape, by, "left")
    for i, name in enumerate(FLOORS):
        value = F.col(name) - F.col(f"m_{name}")
        for j in range(i):
            value = value - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        joined = joined.withColumn(f"y_{i}", value / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"y_{i}") ** 2 for i in range(1, len(FLOORS))), F.col("y_0") ** 2)
    return joined.select(*rows.columns, total.alias("distance"))
