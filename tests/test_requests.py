"""Report requests against a brute-force version written with pandas and Python's
``re`` (the pattern lists used by valid requests are plain enough that Python and
Java regular expressions agree on them)."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Row

from wordloom.plans.requests import _with_asked_scopes, report_request_reports, served_report_requests
from wordloom.sources.tables import CORPUS_LINES_SCHEMA, WORKS_SCHEMA

SCOPES = {"corpus", "collection", "work", "lang"}


def _brute_force(folder: str) -> dict[int, list[tuple[int, str, int]]]:
    lines = pd.read_parquet(f"{folder}/corpus_lines.parquet")
    latest = lines.groupby("path")["file_modified_at"].transform("max")
    cur = lines[lines.file_modified_at == latest].sort_values(["ingested_at", "line_id"])
    cur = cur.drop_duplicates(["path", "file_modified_at", "byte_offset"], keep="last")
    works = pd.read_parquet(f"{folder}/works.parquet").sort_values(["registered_at", "work_id"])
    works = works.drop_duplicates(["path"], keep="last")
    lang = {p: (v.lower() if isinstance(v, str) else None) for p, v in zip(works.path, works.lang)}
    lex = pd.read_parquet(f"{folder}/lexicon_entries.parquet").sort_values("line_no")
    reqs = pd.read_parquet(f"{folder}/report_requests.parquet").drop_duplicates(["request_id"])
    out = {}
    for r in reqs.itertuples():
        k = 100 if pd.isna(r.k) else int(r.k)
        min_len = 3 if pd.isna(r.min_length) else int(r.min_length)
        plist = "punct" if r.pattern_list is None else r.pattern_list
        stops = lex[(lex.list_name == r.stop_list) & (lex.kind == "stop_word")]
        pats = lex[(lex.list_name == plist) & (lex.kind == "pattern")]
        pat_entries = [e for e in pats.entry if e.strip(" \t")]
        try:
            compiled = [re.compile(p) for p in pat_entries]
        except re.error:
            continue
        if (r.scope not in SCOPES or (r.scope != "corpus" and r.scope_value is None) or k < 1 or min_len < 1
                or stops.empty or pats.empty or (r.compression not in (None, "gzip"))):
            continue
        stop_set = {e for e in stops.entry if e.strip(" \t")}
        if r.scope == "corpus":
            scope = cur
        elif r.scope == "collection":
            scope = cur[cur.path.map(lambda p: p.rsplit("/", 2)[-2] if p.count("/") >= 1 else "") == r.scope_value]
        elif r.scope == "work":
            scope = cur[cur.path == r.scope_value]
        else:
            scope = cur[cur.path.map(lambda p: lang.get(p)) == r.scope_value]
        counts = Counter()
        for text in scope.text:
            if text is None:
                continue
            t = text if r.case_sensitive else text.lower()
            for p in compiled:
                t = p.sub(" ", t)
            for w in re.split(r"[ \t\n\r\f]+", t):
                if len(w) >= min_len and w not in stop_set:
                    counts[w] += 1
        limit = k if pd.isna(r.max_rows) else min(k, int(r.max_rows))
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:limit]
        out[int(r.request_id)] = [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_served_requests_match_brute_force(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    got = served_report_requests(spark, folder, out_dir=str(tmp_path / "reports"),
                                 quarantine_dir=str(tmp_path / "quarantine"))
    by_request: dict[int, list] = {}
    for row in got.collect():
        by_request.setdefault(row.request_id, []).append((row.rank, row.word, row.cnt))
    want = _brute_force(folder)
    assert {k: v for k, v in want.items() if v} == {k: sorted(v) for k, v in by_request.items()}
    written = {d for d in os.listdir(tmp_path / "reports" / "compression=none")} | {
        d for d in os.listdir(tmp_path / "reports" / "compression=gzip")
    }
    assert {f"request_id={k}" for k, v in want.items() if v} <= written
    assert (tmp_path / "quarantine").exists()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_files_hold_every_ranked_row_with_its_separator(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    seps = dict(pd.read_parquet(f"{tables}/report_requests.parquet")[["request_id", "sep"]].itertuples(index=False))
    texts: dict[int, str] = {}
    for row in served_report_requests(spark, tables).orderBy("request_id", "rank").collect():
        texts[row.request_id] = texts.get(row.request_id, "") + f"{row.rank}: {row.word}{seps[row.request_id]}{row.cnt}\n"
    expected = {(i, n, line) for i, text in texts.items() for n, line in enumerate(text[:-1].split("\n"), 1)}
    found = [tuple(r) for r in report_request_reports(spark, tables).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_paths_that_the_same_scopes_ask_for_are_counted_together(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    paths = [f"/lib/{folder}/{i}.txt" for folder in ("odes", "tales") for i in range(20)]
    langs = {p: ("DE", "fr", None)[i % 3] for i, p in enumerate(paths)}
    lines = [(i, p, day, 0, f"made up {i}", day) for i, p in enumerate(paths)]
    works = [(i, p, "", "", "", lang, "", day) for i, (p, lang) in enumerate(langs.items()) if p != paths[0]]
    spark.createDataFrame(lines, CORPUS_LINES_SCHEMA).write.parquet(str(tmp_path / "corpus_lines.parquet"))
    spark.createDataFrame(works, WORKS_SCHEMA).write.parquet(str(tmp_path / "works.parquet"))
    asked = [Row(scope="corpus", scope_value=None), Row(scope="lang", scope_value="de"),
             Row(scope="collection", scope_value="odes"), Row(scope="work", scope_value=paths[1])]
    found = {r.text: (r.collection, r.work, r.lang) for r in _with_asked_scopes(spark, str(tmp_path), asked).collect()}
    assert found == {f"made up {i}": ("odes" if "odes" in p else None, p if i == 1 else None, "de" if i and langs[p] == "DE" else None)
                     for i, p in enumerate(paths)}
