"""Inputs that single-file test tables don't show: tables stored as folders, late
rows, ties, marks at the start of files, dropped words and plain text files.

All texts and counts here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordloom.operators.counts import term_counts
from wordloom.operators.estimates import heavy_hitters
from wordloom.operators.ranking import sort_by_frequency
from wordloom.plans import counting, ingest, jobs
from wordloom.plans.quality import ConsistencyError, check_counts
from wordloom.sinks.reports import write_counts
from wordloom.sources.tables import read_table
from wordloom.streaming import queries as streaming
from wordloom.streaming.snapshot import apply_in_day_batches


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables with ``corpus_lines`` stored as a folder of part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    read_table(spark, small_dir, "corpus_lines").repartition(3).write.parquet(f"{root}/corpus_lines.parquet")
    os.symlink(f"{small_dir}/lexicon_entries.parquet", f"{root}/lexicon_entries.parquet")
    return root


@pytest.mark.parametrize("stream, batch", [
    (streaming.streaming_term_counts, counting.term_counts),
    (streaming.streaming_work_term_counts, counting.term_counts_by_work),
    (streaming.streaming_top_terms, counting.corpus_top_terms),
])
def test_streams_read_a_folder_of_part_files(spark, folder_tables, small_dir, stream, batch):
    assert rows(stream(spark, folder_tables)) == rows(batch(spark, small_dir))


def test_line_and_window_streams_read_a_folder(spark, folder_tables, small_dir):
    for query in (streaming.streaming_line_ingest, streaming.windowed_term_counts):
        assert rows(query(spark, folder_tables)) == rows(query(spark, small_dir))


def test_snapshot_applies_a_day_again_when_rows_arrive_later(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "corpus_lines")
    morning = lines.where(F.hour("ingested_at") < 12)
    apply_in_day_batches(spark, morning, f"{scratch}/target", 30)
    target = apply_in_day_batches(spark, lines, f"{scratch}/target", 30)
    expected = ingest.current_corpus_lines(spark, small_dir)
    assert rows(target.select(*expected.columns)) == rows(expected)


def test_equally_frequent_words_are_not_lost(spark):
    words = spark.range(20_000, numPartitions=1).select(F.concat(F.lit("w"), "id").alias("word"))
    assert heavy_hitters(words, capacity=500).count() == 500


def test_consistency_check_notices_a_dropped_word(spark):
    words = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "work string, word string")
    counts, by_work = term_counts(words), words.groupBy("work", "word").agg(F.count("*").alias("cnt"))
    assert {r.passed for r in check_counts(3, counts, by_work, sort_by_frequency(counts)).collect()} == {True}
    with pytest.raises(ConsistencyError):
        check_counts(3, counts, by_work, sort_by_frequency(counts.where("word != 'y'")))
    with pytest.raises(ConsistencyError):
        check_counts(3, counts, by_work.where("work = 'a'"), sort_by_frequency(counts))


def test_corpus_top_terms_shuffles_no_text_to_count_words(spark, small_dir):
    from wordloom.plans.terms import corpus_top_terms

    plan = corpus_top_terms(read_table(spark, small_dir, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_run_over_text_and_rule_files(spark, scratch, compression):
    os.makedirs(f"{scratch}/in/more")
    for name, text in (("in/one.txt", "﻿The cat, the CAT!\nact 1 dog"), ("in/more/two.txt", "dog dog bird\r\n"),
                       ("stop.txt", "the\n\n"), ("marks.txt", "[,!]\r\n^act [0-9]+")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    args = [f"{scratch}/in"] * 2, f"{scratch}/stop.txt", f"{scratch}/marks.txt"
    found = jobs.text_files_run(spark, *args, out_dir=f"{scratch}/out", compression=compression, max_rows=3)
    assert rows(found) == sorted([
        ("corpus", None, 1, "dog", 3), ("corpus", None, 2, "cat", 2), ("corpus", None, 3, "bird", 1),
        ("work", "one.txt", 1, "cat", 2), ("work", "two.txt", 1, "dog", 2), ("work", "one.txt", 2, "dog", 1)], key=repr)
    with pytest.raises(ValueError):
        jobs.text_files_run(spark, *args, max_rows=0)
