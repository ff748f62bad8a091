"""Periods in which a word is far more frequent than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose days are solved together.
_TOGETHER = 500


def burst_states(counts: np.ndarray, totals: np.ndarray, entry: float) -> tuple[np.ndarray, np.ndarray]:
    """``(bursting, gains)`` per word and day: the cheapest states and what bursting saves on each day.

    ``counts`` has a row per word, ``totals`` all words of each day.  On a bursting day a word
    is twice as likely as over all days; beginning to burst costs ``entry``.  Of equally cheap
    states those with the fewest bursting days are taken.
    """
    share = counts.sum(axis=1, keepdims=True) / totals.sum()
    usual = np.minimum(share, 0.49)
    gains = counts * math.log(2) + (totals - counts) * (np.log1p(-2 * usual) - np.log1p(-usual))
    gains[share[:, 0] >= 0.5] = -np.inf
    words, days = counts.shape
    calm, burst = np.zeros((words, 2)), np.full((words, 2), np.inf)
    left, stayed = np.zeros((days, words), bool), np.zeros((days, words), bool)

    def cheaper(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a[:, 0] < b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] < b[:, 1]))

    for day in range(days):
        entered = calm + (entry, 0)
        left[day], stayed[day] = cheaper(burst, calm), cheaper(burst, entered)
        calm, burst = (np.where(left[day][:, None], burst, calm),
                       np.where(stayed[day][:, None], burst, entered) + np.column_stack([-gains[:, day], np.ones(words)]))
    bursting = np.zeros((words, days), bool)
    state = cheaper(burst, calm)
    for day in range(days - 1, -1, -1):
        bursting[:, day] = state
        state = np.where(state, stayed[day], left[day])
    return bursting, gains


def word_bursts(daily: DataFrame) -> DataFrame:
    """``(word, first_day, last_day, cnt, weight)``: every unbroken run of bursting days.

    ``daily`` has ``(day, word, cnt)``.  ``weight`` is what the run saves over calm days,
    without the cost of its beginning, the logarithm of the number of days.  Words of half of
    all occurrences or more never burst.  The totals of all days are held by every task, and a
    word's days are one row.
    """
    totals = daily.groupBy("day").agg(F.sum("cnt").alias("n")).orderBy("day").collect()
    days = [r["day"] for r in totals]
    sizes = np.array([r["n"] for r in totals], float)
    entry = math.log(max(len(days), 1))
    # a word saves at most log 2 per occurrence, so rarer ones can't pay for a beginning
    rows = (daily.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.collect_list("day").alias("days"), F.collect_list("cnt").alias("counts"))
            .where(F.col("cnt") * math.log(2) > entry).select("word", "days", "counts"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {day: k for k, day in enumerate(days)}
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                part = batch.slice(start, _TOGETHER).to_pydict()
                counts = np.zeros((len(part["word"]), len(days)))
                for row, (at, n) in enumerate(zip(part["days"], part["counts"], strict=True)):
                    counts[row, [place[day] for day in at]] = n
                bursting, gains = burst_states(counts, sizes, entry)
                edges = np.diff(np.pad(bursting, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                found = [(part["word"][w], days[a], days[b - 1], int(counts[w, a:b].sum()), float(gains[w, a:b].sum()))
                         for (w, a), (_, b) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1), strict=True)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                types = (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["word", "first_day", "last_day", "cnt", "weight"])

    return rows.mapInArrow(solve, "word string, first_day date, last_day date, cnt long, weight double")
