"""Streaming jobs reach the batch answers, also when lines arrive in several
files and the job is stopped and restarted in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import diff, duckdb_rows, normalized, spark_rows
from wordloom.plans import counting
from wordloom.plans import sql_checks as SQL
from wordloom.plans.common import default_settings
from wordloom.streaming import lines as S
from wordloom.streaming import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def staged(spark, folder, tmp_path_factory):
    """The lines split into four files by ingestion time, plus the rule table."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    q = lines.select(F.percentile_approx(F.unix_micros("ingested_at"), [0.25, 0.5, 0.75]).alias("q")).collect()[0].q
    bounds = [None, *q, None]
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.unix_micros("ingested_at") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.unix_micros("ingested_at") <= bounds[i + 1])
        lines.where(cond).coalesce(1).write.parquet(f"{root}/stage{i}")
        part = [f for f in os.listdir(f"{root}/stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{root}/stage{i}/{part}", f"{root}/corpus_lines_{i}.parquet")
    spark.read.parquet(f"{folder}/lexicon_entries.parquet").write.parquet(f"{root}/lexicon_entries.parquet")
    return root


def test_running_counts_survive_restart(spark, folder, staged, tmp_path):
    settings = default_settings(spark, folder)
    out = str(tmp_path)
    for resumed in (False, True):  # stop after two files, then resume from the checkpoint
        stream = S.line_stream(spark, staged, "corpus_lines_*.parquet", max_files_per_trigger=1)
        q = S.start_running_counts(stream, settings, f"{out}/state", f"{out}/ck", f"{out}/report",
                                   trigger={"processingTime": "1 second"})
        if resumed:
            q.processAllAvailable()
        else:
            _process_two(q)
        q.stop()
    got = spark_rows(S.read_running_table(spark, f"{out}/state", "corpus_counts"))
    want = spark_rows(counting.term_counts(spark, folder))
    assert normalized(got) == normalized(want), diff(got, want)
    works = spark_rows(S.read_running_table(spark, f"{out}/state", "work_counts"))
    assert normalized(works) == normalized(spark_rows(counting.term_counts_by_work(spark, folder)))
    top = spark_rows(S.read_running_table(spark, f"{out}/state", "top_terms").select("rank", "word", "cnt"))
    assert normalized(top) == normalized(spark_rows(counting.corpus_top_terms(spark, folder)))
    report = spark.read.text(f"{out}/report").collect()
    assert len(report) == len(top)


def _process_two(q):
    import time

    deadline = time.time() + 120
    while time.time() < deadline:
        progress = q.recentProgress
        if sum(1 for p in progress if p["numInputRows"] > 0) >= 2:
            return
        time.sleep(0.5)


def test_line_ingest_once_per_line_id(spark, folder, staged, tmp_path):
    got = Q.streaming_line_ingest(spark, staged, str(tmp_path))
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    want = lines.dropDuplicates(["line_id"]).where(~S.is_malformed())
    assert got.count() == got.select("line_id").distinct().count()
    assert normalized(spark_rows(got)) == normalized(spark_rows(want.select(*S.LINE_COLUMNS)))


def test_windowed_counts_match_sql(spark, folder, staged, tmp_path):
    got = spark_rows(Q.windowed_term_counts(spark, staged, str(tmp_path)))
    want = duckdb_rows(folder, SQL.WINDOWED_TERM_COUNTS)
    assert normalized(got) == normalized(want), diff(got, want)


def test_snapshot_upsert_resumes_and_matches(spark, folder, tmp_path):
    from wordloom.streaming.snapshot import apply_in_day_batches

    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    target = str(tmp_path / "target")
    apply_in_day_batches(spark, lines, target, days_per_batch=7, stop_after=3)
    got = spark_rows(apply_in_day_batches(spark, lines, target, days_per_batch=7))
    again = spark_rows(apply_in_day_batches(spark, lines, target, days_per_batch=7))
    want = duckdb_rows(folder, SQL.CURRENT_CORPUS_LINES)
    assert normalized(got) == normalized(want), diff(got, want)
    assert normalized(again) == normalized(got)


def test_snapshot_batch_writes_only_the_files_it_changes(spark, tmp_path):
    from datetime import datetime, timedelta

    from wordloom.streaming.snapshot import apply_in_day_batches

    start = datetime(2026, 3, 2)
    # made-up lines: a new file of ten lines each day, and an edit of the first file on the last day
    rows = [(day * 100 + k, f"/p{day % 5}", start + timedelta(days=day), k, f"day {day}", start + timedelta(days=day, hours=1))
            for day in range(6) for k in range(10)]
    lines = spark.createDataFrame(rows, "line_id long, path string, file_modified_at timestamp, byte_offset long, text string, ingested_at timestamp")
    target = apply_in_day_batches(spark, lines, str(tmp_path / "target"))
    assert sorted({(r.path, r.text) for r in target.collect()}) == [("/p0", "day 5")] + [(f"/p{d}", f"day {d}") for d in range(1, 5)]
    assert target.count() == 50
    assert spark.read.parquet(str(tmp_path / "target" / "files")).count() == 60


def test_bounded_dedupe_matches_when_copies_arrive_in_time(spark, folder, staged, tmp_path):
    stream = S.line_stream(spark, staged, "corpus_lines_*.parquet")
    q = S.start_line_ingest(stream, f"{tmp_path}/lines", f"{tmp_path}/bad", f"{tmp_path}/ck", late_tolerance="400 days")
    q.awaitTermination()
    got = S.read_ingested_lines(spark, f"{tmp_path}/lines")
    assert got.count() == got.select("line_id").distinct().count()
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    assert got.count() == lines.dropDuplicates(["line_id"]).where(~S.is_malformed()).count()
