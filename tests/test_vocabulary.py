"""Spelling variants against all pairs, and stored day sketches against exact numbers."""

from __future__ import annotations

import random

from wordloom.operators.spelling import spelling_variants
from wordloom.operators.tokens import kept_words
from wordloom.plans import vocabulary
from wordloom.plans.common import corpus_lines, default_settings, utc_day


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_partners(counts):
    for word, cnt in counts.items():
        near = [(distance(word, other), -n, other) for other, n in counts.items() if n > cnt and abs(len(word) - len(other)) < 3]
        if near := [c for c in near if c[0] <= (2 if len(word) >= 6 else 1)]:
            d, n, other = min(near)
            yield word, cnt, other, -n, d


def changed(chance, word):
    letters = list(word)
    for _ in range(chance.randint(1, 3)):
        place = chance.randrange(len(letters) + 1)
        letters[place:place + chance.randint(0, 1)] = chance.choice(["", "e", "é", "𝛼", "x"])
    return "".join(letters)


def test_spelling_variants_equal_all_pairs(spark):
    chance, words = random.Random(2), set()
    for length in [1, 2, 3, 4, 5, 6, 7, 12, 17, 18, 19, 20, 21, 22, 23, 40] * 2:
        stem = "".join(chance.choice("abcdé") for _ in range(length))
        words |= {stem} | {changed(chance, stem) for _ in range(8)}
    counts = {w: chance.randint(1, 9) for w in sorted(words) if w} | {"z" * 3000: 1, "z" * 3001: 5}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, cnt long"))
    counts_without_giants = {w: n for w, n in counts.items() if len(w) < 3000}
    assert sorted(map(tuple, found.collect())) == sorted([*best_partners(counts_without_giants), ("z" * 3000, 1, "z" * 3001, 5, 1)])


def test_word_numbers_of_day_ranges_are_close(spark, medium_dir):
    got = {(r[0], r[1]): r[2] for r in vocabulary.vocabulary_by_day_range(spark, medium_dir).collect()}
    words = kept_words(corpus_lines(spark, medium_dir).withColumn("day", utc_day("ingested_at")), ["day"], "text",
                       default_settings(spark, medium_dir)).distinct().toPandas()
    by_day = words.groupby("day")["word"].agg(set).sort_index()
    wanted = {}
    for k, first in enumerate(by_day.index):
        seen = set()
        for last in by_day.index[k:]:
            seen |= by_day[last]
            wanted[first, last] = len(seen)
    assert got.keys() == wanted.keys()
    assert max(abs(got[r] / n - 1) for r, n in wanted.items()) < 0.03


def test_a_day_can_be_added_to_stored_ones(spark, small_dir, scratch):
    days = sorted(r[0] for r in corpus_lines(spark, small_dir).select(utc_day("ingested_at")).distinct().collect())[:3]
    for day in [*days, days[1]]:
        vocabulary.store_day_vocabulary(spark, small_dir, f"{scratch}/days", day)
    some = {(r[0], r[1]): r[2] for r in vocabulary.distinct_words_by_range(spark, f"{scratch}/days").collect()}
    every = {(r[0], r[1]): r[2] for r in vocabulary.vocabulary_by_day_range(spark, small_dir).collect()}
    assert some == {pair: n for pair, n in every.items() if pair[1] <= days[-1]}
