"""Estimate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordloom.plans import counting, estimates


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    counts = {r.word: r.cnt for r in counting.term_counts(spark, folder).collect()}
    by_work = {
        r.work: r.n_words for r in counting.vocabulary_size_by_work(spark, folder).collect()
    }
    tokens = {r.work: r.n_tokens for r in counting.vocabulary_size_by_work(spark, folder).collect()}
    return counts, by_work, tokens


def test_vocabulary_size_within_2_percent(spark, folder, exact):
    est = estimates.approx_vocabulary_size(spark, folder).collect()[0].n_words_estimate
    assert abs(est - len(exact[0])) <= 0.02 * len(exact[0])


def test_distinct_words_by_work_within_5_percent(spark, folder, exact):
    got = {r.work: r.n_words_estimate for r in estimates.approx_distinct_words_by_work(spark, folder).collect()}
    assert set(got) == set(exact[1])
    for work, n in exact[1].items():
        assert abs(got[work] - n) <= 0.05 * n, work


def test_approx_top_terms_bounds(spark, folder, exact):
    counts = exact[0]
    total = sum(counts.values())
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    c = ordered[99][1]
    got = {r.word: r.cnt_estimate for r in estimates.approx_top_terms(spark, folder).collect()}
    assert len(got) == 100
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * total
    for w, n in counts.items():
        if n > c + 0.002 * total:
            assert w in got
        if n < c - 0.002 * total:
            assert w not in got


def test_sample_is_deterministic_and_scaled(spark, folder, exact):
    a = estimates.sampled_term_counts(spark, folder, 0.1, 7)
    b = estimates.sampled_term_counts(spark, folder, 0.1, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    total_est = a.agg(F.sum("cnt_estimate")).collect()[0][0]
    total = sum(exact[0].values())
    assert 0.7 * total < total_est < 1.3 * total


def test_work_length_quantiles(spark, folder, exact):
    values = sorted(exact[2].values())
    n = len(values)
    rows = estimates.approx_work_length_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n_tokens in values
        smaller = sum(1 for v in values if v < r.n_tokens)
        not_larger = sum(1 for v in values if v <= r.n_tokens)
        assert smaller <= r.q * n + 0.01 * n
        assert not_larger >= r.q * n - 0.01 * n


def test_sampled_counts_accuracy_on_frequent_words(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {r.word: r.cnt for r in counting.term_counts(spark, folder).where("cnt >= 20000").collect()}
    sampled = {r.word: r.cnt_estimate for r in estimates.sampled_term_counts(spark, folder, 0.1, 42).collect()}
    for word, n in exact.items():
        assert word in sampled
        assert abs(sampled[word] - n) <= 0.1 * n, (word, n, sampled[word])
