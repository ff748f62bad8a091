"""The current corpus of a table that is large enough to keep all cores busy."""

from __future__ import annotations

import os
import re

import pytest

from tests.rows import diff, duckdb_rows, normalized, spark_rows
from wordloom.plans import counting
from wordloom.plans import sql_checks as S
from wordloom.plans.common import current_lines


@pytest.fixture(params=["sf0.01", "odd"])
def spread_tables(spark, data_root, tmp_path, request):
    """The same tables with the lines in many files, whole rows repeated across files."""
    source = os.path.join(data_root, request.param)
    lines = spark.read.parquet(f"{source}/corpus_lines.parquet")
    parts = 2 * spark.sparkContext.defaultParallelism
    lines.union(lines.where("line_id % 50 = 0")).repartition(parts).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    os.symlink(f"{source}/lexicon_entries.parquet", tmp_path / "lexicon_entries.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", 64 * 2**20)
    yield source, str(tmp_path)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _shuffled_columns(plan: str) -> str:
    """What the shuffles of a formatted plan take in."""
    parts = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    return " ".join(parts)


def test_lines_equal_the_definition_and_no_text_is_shuffled(spark, spread_tables, capsys):
    source, spread = spread_tables
    found = current_lines(spark, spread)
    want = duckdb_rows(source, S.CURRENT_CORPUS_LINES)
    got = spark_rows(found)
    assert normalized(got) == normalized(want), diff(got, want)
    top = counting.corpus_top_terms(spark, spread)
    top.explain("formatted")
    shuffled = _shuffled_columns(capsys.readouterr().out)
    assert "word#" in shuffled and "line_id#" in shuffled and "text#" not in shuffled
    want = duckdb_rows(source, S.CORPUS_TOP_TERMS)
    assert normalized(spark_rows(top)) == normalized(want)
