"""Cleaning and tokenizing rules on hand-made strings, a hand-made folder of
text files, and the shape of the physical plans."""

from __future__ import annotations

import gzip
import os
import random

import pytest
import regex
from pyspark.sql import functions as F

from wordloom.functions.paths import derive_doc_id, file_name, folder_name
from wordloom.functions.text import clean_text, compile_patterns, strip_digits, strip_patterns, strip_punctuation
from wordloom.operators.tokens import boundary_stop_pattern, kept_words, remove_stop_words_boundary, tokenize
from wordloom.settings import CleaningSettings
from wordloom.sinks.reports import write_ranked, write_ranked_by

STOP = ("the", "and")
DEFAULT = CleaningSettings(stop_words=STOP)


def _words(spark, text, settings=DEFAULT):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [r.word for r in kept_words(df, ["doc_id"], "text", settings).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The King's men--'tis so!", ["king", "men", "tis"]),
        ("well-known ox cat", ["well", "known", "cat"]),
        ("abc123def 1609", ["abc", "def"]),
        ("the_end the1", ["end"]),
        ("the\u2014end", ["the\u2014end"]),
        ("theatre other", ["theatre", "other"]),
        ("caf\u00e9 CAF\u00c9", ["caf\u00e9", "caf\u00e9"]),
        ("aaa\u000bbbb\tccc", ["aaa\u000bbbb", "ccc"]),
        ("\U0001F600\U0001F601", []),
        ("", []),
        (None, []),
    ],
)
def test_kept_words_edge_strings(spark, text, expected):
    assert _words(spark, text) == expected


def test_case_sensitive_keeps_capitals_and_stop_words_as_written(spark):
    settings = CleaningSettings(stop_words=STOP, case_sensitive=True)
    assert _words(spark, "The King's men--'tis so!", settings) == ["The", "King", "men", "tis"]


def test_boundary_mode_removes_glued_stop_words(spark):
    df = spark.createDataFrame([(1, "the\u2014end theatre the cat")], "id long, text string")
    got = [r.word for r in remove_stop_words_boundary(df, ["id"], ["the"], 3).orderBy("pos").collect()]
    assert got == ["\u2014end", "theatre", "cat"]


def test_boundary_mode_with_nested_and_odd_entries_equals_trying_all_longest_first(spark):
    rng = random.Random(5)
    stops = {"".join(rng.choice("ab.\u00e9\U0001F600 ") for _ in range(rng.randint(1, 5))) for _ in range(300)} | {"a.*b", "a|b", "(b)", "\\Ea"}
    texts = ["".join(rng.choice("ab.\u00e9\U0001F600  |(*)\\E") for _ in range(40)) for _ in range(500)]
    longest_first = "|".join(regex.escape(w) for w in sorted(stops, key=lambda w: (-len(w), w)))
    want = [regex.sub(rf"(?<![\p{{L}}\p{{Nd}}_])(?:{longest_first})(?![\p{{L}}\p{{Nd}}_])", "#", t) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = df.select("id", F.regexp_replace("text", boundary_stop_pattern(sorted(stops)), "#")).orderBy("id").collect()
    assert [r[1] for r in found] == want


def test_tokenize_positions_skip_empty_pieces(spark):
    df = spark.createDataFrame([(1, "  A,b  c\r\nd"), (2, None), (3, " \t ")], "id long, text string")
    got = [(r.id, r.pos, r.word) for r in tokenize(df, ["id"]).orderBy("id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "d")]


def test_strip_functions_keep_length_and_runs(spark):
    df = spark.createDataFrame([("a!b--c 12x3",)], "t string")
    row = df.select(strip_punctuation("t").alias("p"), strip_digits("t").alias("d")).collect()[0]
    assert row.p == "a b  c 12x3"
    assert row.d == "a!b--c  x "


def test_fused_patterns_equal_one_by_one(spark):
    patterns = ["\\!", "\\-", "a", "[0-9]+", "\\.", "x y", "\\s+"]
    assert compile_patterns(patterns)[0] == ("translate", "!-a")
    df = spark.createDataFrame([("a!b-c 12.x y\tz",)], "t string")
    fused = df.select(strip_patterns("t", patterns)).collect()[0][0]
    one_by_one = F.col("t")
    for p in patterns:
        one_by_one = F.regexp_replace(one_by_one, p, " ")
    assert fused == df.select(one_by_one).collect()[0][0]


def test_clean_text_order_patterns_before_punctuation(spark):
    settings = CleaningSettings(patterns=("\\[[^\\]]*\\]",))
    df = spark.createDataFrame([("Exit [aside] 3 Lords.",)], "t string")
    assert df.select(clean_text("t", settings)).collect()[0][0] == "exit     lords "


def test_path_functions(spark):
    df = spark.createDataFrame([("/data/lib/comedies/ab-cd-12.txt",), ("x-1.txt.gz",), ("/noext",)], "p string")
    rows = df.select(
        file_name("p").alias("f"), folder_name("p").alias("c"), derive_doc_id(file_name("p")).alias("d")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("ab-cd-12.txt", "comedies", "abcd12"), ("x-1.txt.gz", "", "x1.txt"), ("noext", "", "noext")
    ]


@pytest.fixture()
def tale_folder(tmp_path):
    root = tmp_path / "tales"
    root.mkdir()
    (root / "tale-one-1.txt").write_bytes(b"Apple apple, APPLE pear.\nThe pear and plum\n")
    (root / "tale-two-2.txt").write_bytes(b"plum plum fig\n\nfig kiwi 42 ox\n")
    (root / "tale-three-3.txt").write_bytes(b"the and 12 ox\n")
    return str(root)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_top_k_operators_and_no_python(spark, data_root):
    from wordloom.plans import counting

    folder = os.path.join(data_root, "sf0.001")
    corpus = _plan(counting.corpus_top_terms(spark, folder))
    assert "TakeOrderedAndProject" in corpus
    per_work = _plan(counting.work_top_terms(spark, folder))
    assert "WindowGroupLimit" in per_work
    for plan in (corpus, per_work):
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_token_only_fusion_splits_like_the_full_cleaning(spark):
    from wordloom.functions.text import token_separators_to_space, token_steps

    patterns = ["\\!", "\\,", "\\'", "\\[[^\\]]*\\]", "\\.", "[0-9]+"]
    assert token_steps(patterns)[-1] == ("translate", ".0123456789")
    settings = CleaningSettings(patterns=tuple(patterns), strip_punctuation=False, strip_digits=False)
    texts = ["A1b22c, [x y] d.e!", "it's 007\tok\r", "[unclosed 12 ab", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fused = F.filter(F.split(token_separators_to_space("t", settings), " "), lambda x: x != F.lit(""))
    full = F.filter(F.split(clean_text("t", settings), "[ \\t\\n\\r\\f]+"), lambda x: x != F.lit(""))
    rows = df.select(fused.alias("a"), full.alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_anchors_match_at_the_very_end_of_a_line(spark):
    rows = spark.createDataFrame([("a foo\r",), ("a foo",), ("foo a",)], "text string")
    assert [r[0] for r in rows.select(strip_patterns("text", ["foo$"])).collect()] == ["a foo\r", "a  ", "foo a"]
    assert [r[0] for r in rows.select(strip_patterns("text", ["^foo"])).collect()] == ["a foo\r", "a foo", "  a"]
