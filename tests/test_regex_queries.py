"""Queries driven by regular expressions, against brute-force versions written
with pandas and Python's ``regex`` module on the sf0.01 tables."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
import regex

from wordloom.plans import counting

PUNCT_DIGITS = regex.compile(r"[!-/:-@\[-`{-~0-9]")
SPLIT = regex.compile(r"[ \t\n\r\f]+")


@pytest.fixture(scope="module")
def tables(data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = pd.read_parquet(f"{folder}/corpus_lines.parquet")
    lex = pd.read_parquet(f"{folder}/lexicon_entries.parquet").sort_values("line_no")
    return folder, lines, lex


def _stops(lex, name="stop_en"):
    rows = lex[(lex.list_name == name) & (lex.kind == "stop_word")]
    return {e for e in rows.entry if e.strip(" \t")}


def _current(lines):
    latest = lines.groupby("path")["file_modified_at"].transform("max")
    cur = lines[lines.file_modified_at == latest].sort_values(["ingested_at", "line_id"])
    return cur.drop_duplicates(["path", "file_modified_at", "byte_offset"], keep="last")


def test_boundary_mode_matches_brute_force(spark, tables):
    folder, lines, lex = tables
    stops = sorted(_stops(lex), key=lambda w: (-len(w), w))
    pattern = regex.compile(
        r"(?<![\p{L}\p{Nd}_])(?:" + "|".join(regex.escape(w) for w in stops) + r")(?![\p{L}\p{Nd}_])"
    )
    want = []
    for row in lines.drop_duplicates(["line_id"]).itertuples():
        if row.text is None:
            continue
        body = pattern.sub(" ", PUNCT_DIGITS.sub(" ", row.text.lower()))
        kept = [w for w in SPLIT.split(body) if len(w) >= 3]
        want += [(row.line_id, i + 1, w) for i, w in enumerate(kept)]
    got = [tuple(r) for r in counting.remove_stop_words_boundary_lines(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_custom_patterns_top_terms_match_brute_force(spark, tables):
    folder, lines, lex = tables
    pats = lex[(lex.list_name == "custom") & (lex.kind == "pattern")]
    usable = []
    for e in dict.fromkeys(pats.entry):
        if not e.strip(" \t"):
            continue
        try:
            compiled = regex.compile(e, flags=regex.V0)
        except regex.error:
            continue
        if compiled.search("") is None:
            usable.append(compiled)
    stops = _stops(lex)
    counts = Counter()
    for text in _current(lines).text:
        if text is None:
            continue
        t = text.lower()
        for p in usable:
            t = p.sub(" ", t)
        t = PUNCT_DIGITS.sub(" ", t)
        counts.update(w for w in SPLIT.split(t) if len(w) >= 3 and w not in stops)
    want = [(i + 1, w, c) for i, (w, c) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100])]
    got = [tuple(r) for r in counting.custom_pattern_top_terms(spark, folder).orderBy("rank").collect()]
    assert got == want
