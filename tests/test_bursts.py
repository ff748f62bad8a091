"""Bursts of words against all possible states, and planted ones."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from wordloom.operators.bursts import burst_states, word_bursts


def cost(states, counts, totals, share, entry):
    total, before = 0.0, False
    for bursting, r, d in zip(states, counts, totals, strict=True):
        p = 2 * share if bursting else share
        total += -r * math.log(p) - (d - r) * math.log(1 - p) + (entry if bursting and not before else 0)
        before = bursting
    return total


def test_states_are_the_cheapest_of_all():
    chance = random.Random(1)
    for _ in range(60):
        totals = [chance.randint(20, 60) for _ in range(7)]
        counts = [min(d // 3, chance.choice([0, 0, 1, 2, 9])) for d in totals]
        counts[0] += not sum(counts)
        share, entry = sum(counts) / sum(totals), math.log(7)
        found, gains = burst_states(np.array([counts], float), np.array(totals, float), entry)
        best = min(cost(s, counts, totals, share, entry) for s in itertools.product((False, True), repeat=7))
        assert math.isclose(cost(found[0], counts, totals, share, entry), best)
        for day in range(7):
            single = [k == day for k in range(7)]
            saved = cost([False] * 7, counts, totals, share, 0) - cost(single, counts, totals, share, 0)
            assert math.isclose(saved, gains[0, day], abs_tol=1e-9)


def test_planted_bursts_are_found_and_even_words_have_none(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=2 * k) for k in range(30)]
    rows = [(d, "even", 20) for d in days] + [(d, "rest", 900) for d in days] + [(days[0], "once", 1)]
    rows += [(d, "storm", 40 if 10 <= k <= 12 or k == 20 else 1) for k, d in enumerate(days)]
    found = sorted(map(tuple, word_bursts(spark.createDataFrame(rows, "day date, word string, cnt long")).collect()))
    assert [r[:4] for r in found] == [("storm", days[10], days[12], 120), ("storm", days[20], days[20], 40)]
    assert all(r[4] > math.log(30) for r in found)
    assert word_bursts(spark.createDataFrame([], "day date, word string, cnt long")).count() == 0
