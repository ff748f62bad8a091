"""The word-count run: argument checks before reading, the four outputs, reruns."""

from __future__ import annotations

import os

import pytest

from wordloom.plans import counting, jobs, quality
from wordloom.sources.lexicon import InvalidPatternError, MissingListError


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rejects_bad_arguments_and_lists(spark, folder, tmp_path):
    with pytest.raises(ValueError):
        jobs.word_count_run(spark, folder, str(tmp_path), k=0)
    with pytest.raises(ValueError):
        jobs.word_count_run(spark, folder, str(tmp_path), min_length=0)
    with pytest.raises(MissingListError):
        jobs.word_count_run(spark, folder, str(tmp_path), stop_list="no_such_list")
    with pytest.raises(InvalidPatternError):
        jobs.word_count_run(spark, folder, str(tmp_path), pattern_list="custom")
    assert not os.listdir(tmp_path)


def test_outputs_and_rerun(spark, folder, tmp_path):
    out = str(tmp_path / "run")
    first = sorted(tuple(r) for r in jobs.word_count_run(spark, folder, out).collect())
    again = sorted(tuple(r) for r in jobs.word_count_run(spark, folder, out).collect())
    assert first == again == sorted(tuple(r) for r in counting.corpus_top_terms(spark, folder).collect())
    assert sorted(os.listdir(out)) == ["corpus_counts", "corpus_report", "work_counts", "work_reports"]
    report = [f for f in os.listdir(f"{out}/corpus_report") if f.startswith("part-")]
    assert len(report) == 1
    lines = open(f"{out}/corpus_report/{report[0]}", encoding="utf-8").read().split("\n")
    assert lines[-1] == "" and lines[0].startswith("1: ")
    counts = spark.read.text(f"{out}/corpus_counts")
    assert counts.count() == counting.term_counts(spark, folder).count()
    works = {d.split("=", 1)[1] for d in os.listdir(f"{out}/work_reports") if d.startswith("work=")}
    assert len(works) == counting.term_counts_by_work(spark, folder).select("work").distinct().count()


def test_consistency_check_passes(spark, folder):
    rows = quality.counts_consistency_check(spark, folder).collect()
    assert [r.check for r in rows] == ["counts_sum_vs_total", "work_counts_vs_counts", "ranks_vs_vocabulary"]
    assert all(r.passed for r in rows)


def test_quarantine_tables_written(spark, folder, tmp_path):
    quality.lexicon_validation(spark, folder, str(tmp_path / "lex"))
    flagged = spark.read.parquet(str(tmp_path / "lex"))
    assert flagged.count() > 0 and flagged.where("reason IS NULL").count() == 0
    bad = flagged.where("reason = 'invalid_pattern'").collect()
    assert bad and all(r.entry and r.detail for r in bad)


def test_token_total_is_a_side_metric_of_the_counting_job(spark, folder, tmp_path):
    metrics = {}
    counts = jobs.corpus_counts_job(spark, folder, str(tmp_path / "counts"), metrics)
    total = counting.token_total(spark, folder).collect()[0].n_tokens
    assert metrics["n_tokens"] == total == counts.agg({"cnt": "sum"}).collect()[0][0]


def test_both_top_terms_writes_both_reports(spark, folder, tmp_path):
    out = str(tmp_path / "both")
    rows = counting.both_top_terms(spark, folder, out_dir=out).collect()
    corpus = [f for f in os.listdir(f"{out}/corpus_report") if f.startswith("part-")]
    assert len(corpus) == 1
    lines = open(f"{out}/corpus_report/{corpus[0]}", encoding="utf-8").read().splitlines()
    assert len(lines) == sum(1 for r in rows if r.scope == "corpus")
    works = {d.split("=", 1)[1] for d in os.listdir(f"{out}/work_reports") if d.startswith("work=")}
    assert len(works) == len({r.work for r in rows if r.scope == "work"})


def test_work_ranking_job_with_overall_cap(spark, data_root, tmp_path):
    from tests.rows import diff, duckdb_rows, normalized, spark_rows
    from wordloom.plans import sql_checks

    tables = os.path.join(data_root, "sf0.01")
    got = spark_rows(jobs.work_ranking_job(spark, tables, out_dir=str(tmp_path / "reports"), max_rows=4000))
    want = duckdb_rows(tables, sql_checks.CAP_TOTAL_ROWS)
    assert normalized(got) == normalized(want), diff(got, want)
