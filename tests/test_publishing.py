"""Outputs that are published together, and the log of count changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.rows import diff, duckdb_rows, normalized, spark_rows
from wordloom.plans import changes, counting, jobs
from wordloom.plans import sql_checks as S
from wordloom.sinks import reports
from wordloom.sinks.publishing import NothingPublishedError


@pytest.fixture()
def library(tmp_path):
    files = {"texts/a.txt": "\ufeffThe Sea, the sea!\r\nsea 12 ships\r\n", "texts/deep/b-1.txt": "ship [aside] ships\n", "stop_x.txt": "the\n",
             "stop_y.txt": "ship\nthe", "marks.txt": "\\[[^\\]]*\\]\n([a-z\nx*\n", "more.txt": "[0-9,!]\n\\[[^\\]]*\\]"}
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path)


def release(spark, folder, **options):
    rules = [[f"{folder}/stop_x.txt", f"{folder}/stop_y.txt"], [f"{folder}/marks.txt", f"{folder}/more.txt"]]
    return jobs.library_release(spark, f"{folder}/texts", *rules, f"{folder}/out", **options)


@pytest.mark.parametrize("codec", reports.SUPPORTED_CODECS)
def test_a_release_applies_all_rule_files(spark, library, codec):
    rows = sorted(map(tuple, release(spark, library, compression=codec).collect()), key=str)
    assert rows == sorted([("corpus", None, 1, "sea", 3), ("corpus", None, 2, "ships", 2), ("work", "a.txt", 1, "sea", 3),
                           ("work", "a.txt", 2, "ships", 1), ("work", "b-1.txt", 1, "ships", 1)], key=str)
    run = os.listdir(f"{library}/out/runs")[0]
    found = spark.read.parquet(f"{library}/out/runs/{run}/unusable_patterns").collect()
    assert [(r.list_name, r.entry) for r in found] == [("marks", "([a-z"), ("marks", "x*")]


def test_a_run_that_stops_halfway_leaves_the_published_release(spark, library, monkeypatch):
    with pytest.raises(NothingPublishedError):
        jobs.read_release(spark, f"{library}/out")
    before = sorted(map(tuple, release(spark, library).collect()), key=str)
    with open(f"{library}/texts/a.txt", "a") as file:
        file.write("storm storm storm storm")

    def stop(*_, **__):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.W, "write_ranked_by", stop)
        with pytest.raises(OSError):
            release(spark, library)
    assert sorted(map(tuple, jobs.read_release(spark, f"{library}/out").collect()), key=str) == before
    assert release(spark, library).where("rank = 1 and scope = 'corpus'").first().word == "storm"


def test_missing_rule_files_stop_a_release_before_texts_are_read(spark, library):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.library_release(spark, f"{library}/no-such-texts", [f"{library}/none.txt"], [], f"{library}/out")
    assert not os.path.exists(f"{library}/out")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_changes_equal_sql_and_add_up_to_the_counts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    log = changes.count_changes_job(spark, tables)
    got, want = spark_rows(log), duckdb_rows(tables, S.COUNT_CHANGES)
    assert normalized(got) == normalized(want), diff(got, want)
    total = log.groupBy("word").agg({"change": "sum"}).where("`sum(change)` != 0")
    assert normalized(spark_rows(total)) == normalized(spark_rows(counting.term_counts(spark, tables)))


def test_days_are_added_one_by_one_and_stand_in_the_log_once(spark, tmp_path, small_dir):
    at = [dt.datetime(2026, 3, d, 12) for d in range(1, 5)]
    rows = [(1, "/a", at[0], 0, "old sea", at[0]), (2, "/a", at[0], 8, "sea", at[0]), (3, "/b", at[0], 0, "sea", at[1]),
            (4, "/a", at[0], 0, "old sea", at[1]), (5, "/a", at[2], 0, "new sea", at[2]), (6, "/a", at[0], 16, "late", at[3])]
    columns = "line_id long, path string, file_modified_at timestamp, byte_offset long, text string, ingested_at timestamp"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    os.symlink(f"{small_dir}/lexicon_entries.parquet", tmp_path / "lexicon_entries.parquet")
    for day in (1, 2, 3, 2, 4):
        changes.log_day_changes(spark, str(tmp_path), f"{tmp_path}/log", dt.date(2026, 3, day))
    found = sorted(map(tuple, changes.read_count_changes(spark, f"{tmp_path}/log").collect()))
    assert [(d.day, w, n) for d, w, n in found] == [(1, "old", 1), (1, "sea", 2), (2, "sea", 1), (3, "new", 1), (3, "old", -1), (3, "sea", -1)]
    changes.log_day_changes(spark, str(tmp_path), f"{tmp_path}/log")
    assert sorted(map(tuple, changes.read_count_changes(spark, f"{tmp_path}/log").collect())) == found


def test_each_folder_holds_its_report_alone(spark, tmp_path):
    ranked = spark.range(300).selectExpr("concat('w', id) work", "1L rank", "'sea' word", "id cnt")
    reports.write_ranked_by(ranked, "work", str(tmp_path / "out"))
    held = {name: os.listdir(tmp_path / "out" / name) for name in os.listdir(tmp_path / "out") if name[0] not in "._"}
    assert held == {f"work=w{i}": ["part-0.txt"] for i in range(300)}


def test_a_failed_write_leaves_no_report(spark, tmp_path):
    ranked = spark.range(50).selectExpr("concat('w', id) work", "1L rank", "if(id = 49, raise_error('stopped'), 'sea') word", "id cnt")
    with pytest.raises(Exception, match="stopped"):
        reports.write_ranked_by(ranked, "work", str(tmp_path / "out"))
    assert not [name for name in os.listdir(tmp_path / "out") if name[0] not in "._"]


@pytest.mark.parametrize("entry_point", ["run", "release"])
def test_many_small_files_take_few_tasks(spark, tmp_path, monkeypatch, entry_point):
    (tmp_path / "texts").mkdir()
    for number in range(600):
        (tmp_path / f"texts/{number}.txt").write_text("sea ship sea")
    tasks, kept_words = [], jobs.kept_words

    def count_tasks(lines, *settings):
        tasks.append(lines.rdd.getNumPartitions())
        return kept_words(lines, *settings)

    monkeypatch.setattr(jobs, "kept_words", count_tasks)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    if entry_point == "run":
        rows = jobs.text_files_run(spark, f"{tmp_path}/texts", None, None, f"{tmp_path}/out")
    else:
        rows = jobs.library_release(spark, f"{tmp_path}/texts", [], [], f"{tmp_path}/out")
    assert tasks[0] <= max(6, spark.sparkContext.defaultParallelism + 1)
    assert rows.count() == 2 + 600 * 2 and spark.conf.get("spark.sql.files.openCostInBytes") == before
