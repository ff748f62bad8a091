"""Words that differ in one or two letters.

Words of up to ``SHORT`` letters meet under what is left of them without one or two
letters.  Longer ones, for which that would be too many keys, are cut into three pieces: two
changes leave one of them whole, moved by two places at most.  Either way a word has a
bounded number of keys, whatever its length, and the real distance decides inside the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 20
LONG_WORD = 6  # from this length on, a word may differ in two letters


def _each(numbers: Column, key: Callable[[Column], Column]) -> Column:
    return F.transform(numbers, key)


def _without_one(word: Column) -> Column:
    """``word`` without its first letter, without its second, and so on."""
    return _each(F.sequence(F.lit(1), F.length(word)), lambda k: F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word))))


def _shortened(word: Column) -> Column:
    """``word`` without up to one letter, or up to two if it is a long word."""
    once = _without_one(word)
    twice = F.when(F.length(word) >= LONG_WORD, F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _piece(word: Column, length: Column, piece: int, shift: int = 0) -> Column:
    """Piece 0, 1 or 2 of a word of ``length`` letters, read from ``word`` ``shift`` places further on."""
    start, end = F.floor(length * piece / 3).cast("int"), F.floor(length * (piece + 1) / 3).cast("int")
    begin = start + 1 + shift
    text = F.when((begin >= 1) & (end + shift <= F.length(word)), F.substring(word, begin, end - start))
    return F.when(text.isNotNull(), F.xxhash64(length, F.lit(piece), text))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``(word, cnt, likely_word, likely_cnt, distance)`` from ``(word, cnt)``, one row per distinct word.

    ``likely_word`` is the more frequent word at the smallest distance, then the most
    frequent, then the first in code-point order.  Words of up to five letters have to be one
    letter apart.  Words without such a partner are left out.
    """
    word, length = F.col("word"), F.length("word")
    short, long = counts.where(length <= SHORT), counts.where(length > SHORT - 2)
    left = short.select("word", "cnt", F.explode(_each(_shortened(word), lambda s: F.xxhash64(s))).alias("key"))
    own = long.select("word", "cnt", F.explode(F.array(*[_piece(word, length, p) for p in range(3)])).alias("key"))
    tried = F.array_distinct(F.array_compact(F.array(*[
        _piece(word, length + longer, p, shift) for longer in range(-2, 3) for p in range(3) for shift in range(-2, 3)])))
    asked = long.select("word", "cnt", F.explode(tried).alias("key"))

    def partners(rare: DataFrame, frequent: DataFrame) -> DataFrame:
        other = frequent.select("key", F.col("word").alias("likely_word"), F.col("cnt").alias("likely_cnt"))
        allowed = F.when(F.length("word") >= LONG_WORD, 2).otherwise(1)
        near = F.levenshtein("word", "likely_word", 2)
        return rare.join(other, (rare["key"] == other["key"]) & (F.col("cnt") < F.col("likely_cnt")) & near.between(1, allowed)).select(
            "word", "cnt", F.struct(near.alias("distance"), (-F.col("likely_cnt")).alias("order"), "likely_word").alias("partner"))

    found = partners(left, left).union(partners(asked, own))
    return found.groupBy("word", "cnt").agg(F.min("partner").alias("best")).select(
        "word", "cnt", "best.likely_word", (-F.col("best.order")).alias("likely_cnt"), "best.distance")
