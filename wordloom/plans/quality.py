"""Checks that quarantine bad input before it is used, and the laws that tie
the counts together.

Every validation returns one row per checked item with a ``reason`` (null when
the item is fine) and writes the flagged rows to a quarantine table.  Rule lists
and report requests are configuration (bounded in size); the Java regular
expressions among them are compiled by Spark on the driver, and the findings
travel to the executors as a small broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import is_blank
from wordloom.operators import counts as C
from wordloom.operators import ranking as R
from wordloom.operators.merge import stored_counts_validation as validate_stored
from wordloom.plans.common import corpus_lines, current_words, lexicon
from wordloom.settings import scratch_dir
from wordloom.sources.lexicon import PATTERN, STOP_WORD, check_patterns
from wordloom.sources.tables import read_table


def write_quarantine(flagged: DataFrame, path: str) -> None:
    """Write the rows that carry a reason to ``path`` (replacing what was there)."""
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)


def _quarantine(spark: SparkSession, checked: DataFrame, quarantine_dir: str | None, name: str,
                columns: list[str]) -> DataFrame:
    """Compute the checked rows once (checkpointed to the shared folder), write
    the flagged ones, with all their columns, to the quarantine table and
    return ``columns`` of every checked row."""
    checked = checked.checkpoint(eager=True)
    write_quarantine(checked, quarantine_dir or scratch_dir(spark, f"quarantine-{name}"))
    return checked.select(*columns)


def _pattern_findings(spark: SparkSession, entries: DataFrame, invalid_if_empty_match: bool) -> DataFrame:
    """``(entry, bad, detail)`` for every distinct non-blank pattern entry of the
    lexicon; ``detail`` says why a bad pattern cannot be used."""
    pats = (
        entries.where((F.col("kind") == PATTERN) & F.col("entry").isNotNull() & ~is_blank("entry"))
        .select("entry")
        .collect()
    )
    checked = check_patterns(spark, sorted({r.entry for r in pats}))
    findings = []
    for p, why in checked.items():
        bad = why is not None and (invalid_if_empty_match or why.startswith("does not compile"))
        findings.append((p, bad, why if bad else None))
    return spark.createDataFrame(findings, "entry string, bad boolean, detail string")


def lexicon_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(entry_id, list_name, line_no, reason)`` for every rule-file entry.

    Reasons, first that applies: blank, duplicate (same list and entry at a
    smaller line number), unknown_kind, invalid_pattern (does not compile or
    matches the empty string), untrimmed, not_folded, odd_character (a
    character other than a letter, apostrophe or hyphen).
    """
    entries = lexicon(spark, tables_dir)
    findings = _pattern_findings(spark, entries, invalid_if_empty_match=True)
    first = Window.partitionBy("list_name", "entry").orderBy("line_no", "entry_id")
    ranked = entries.withColumn("_first", F.min("line_no").over(first))
    joined = ranked.join(F.broadcast(findings), "entry", "left")
    e = F.col("entry")
    reason = (
        F.when(is_blank(e), "blank")
        .when(F.col("line_no") > F.col("_first"), "duplicate")
        .when(~F.col("kind").isin(STOP_WORD, PATTERN), "unknown_kind")
        .when((F.col("kind") == PATTERN) & F.coalesce(F.col("bad"), F.lit(False)), "invalid_pattern")
        .when((F.col("kind") == STOP_WORD) & e.rlike(r"^\s|\s$"), "untrimmed")
        .when((F.col("kind") == STOP_WORD) & (e != F.lower(e)), "not_folded")
        .when((F.col("kind") == STOP_WORD) & e.rlike(r"[^\p{L}'-]"), "odd_character")
    )
    checked = joined.select("entry_id", "list_name", "kind", "line_no", "entry", reason.alias("reason"), "detail")
    return _quarantine(spark, checked, quarantine_dir, "lexicon", ["entry_id", "list_name", "line_no", "reason"])


def stored_counts_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(count_id, reason)``: null_count, non_positive, untrimmed_word, not_folded,
    superseded, unknown_path; null when the stored row is usable."""
    stored = read_table(spark, tables_dir, "stored_counts")
    known = corpus_lines(spark, tables_dir).select("path").unionByName(
        read_table(spark, tables_dir, "works").select("path")
    )
    checked = validate_stored(stored, known)
    return _quarantine(spark, checked, quarantine_dir, "stored-counts", ["count_id", "reason"])


VALID_SCOPES = ("corpus", "collection", "work", "lang")


def validated_requests(spark: SparkSession, requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct requests with defaults filled in and a ``reason`` (null when valid).

    Defaults: k 100, min_length 3, pattern_list 'punct'.  Reasons, first that
    applies: unknown_scope, missing_scope_value, bad_k, bad_min_length,
    unknown_stop_list, unknown_pattern_list, bad_pattern, bad_compression.
    """
    reqs = requests.dropDuplicates(["request_id"]).select(
        "*",
        F.coalesce("k", F.lit(100)).alias("_k"),
        F.coalesce("min_length", F.lit(3)).alias("_min_length"),
        F.coalesce("pattern_list", F.lit("punct")).alias("_pattern_list"),
    )
    kinds = entries.select("list_name", "kind").distinct()
    stop_lists = kinds.where(F.col("kind") == STOP_WORD).select(F.col("list_name").alias("_stop_name"))
    pattern_lists = kinds.where(F.col("kind") == PATTERN).select(F.col("list_name").alias("_pat_name"))
    findings = _pattern_findings(spark, entries, invalid_if_empty_match=False)
    bad_lists = (
        entries.where(F.col("kind") == PATTERN)
        .join(F.broadcast(findings.where("bad")), "entry")
        .select(F.col("list_name").alias("_bad_name"))
        .distinct()
    )
    # one row per rule list
    j = (
        reqs.join(F.broadcast(stop_lists), F.col("stop_list") == F.col("_stop_name"), "left")
        .join(F.broadcast(pattern_lists), F.col("_pattern_list") == F.col("_pat_name"), "left")
        .join(F.broadcast(bad_lists), F.col("_pattern_list") == F.col("_bad_name"), "left")
    )
    reason = (
        F.when(~F.col("scope").isin(*VALID_SCOPES), "unknown_scope")
        .when((F.col("scope") != "corpus") & F.col("scope_value").isNull(), "missing_scope_value")
        .when(F.col("_k") < 1, "bad_k")
        .when(F.col("_min_length") < 1, "bad_min_length")
        .when(F.col("_stop_name").isNull(), "unknown_stop_list")
        .when(F.col("_pat_name").isNull(), "unknown_pattern_list")
        .when(F.col("_bad_name").isNotNull(), "bad_pattern")
        .when(F.col("compression").isNotNull() & (F.col("compression") != "gzip"), "bad_compression")
    )
    return j.select(
        "request_id", "scope", "scope_value",
        F.col("_k").alias("k"), F.col("_min_length").alias("min_length"), "case_sensitive",
        "stop_list", F.col("_pattern_list").alias("pattern_list"), "max_rows", "sep", "compression",
        reason.alias("reason"),
    )


def report_request_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(request_id, reason)`` for each distinct report request."""
    reqs = validated_requests(spark, read_table(spark, tables_dir, "report_requests"), lexicon(spark, tables_dir))
    return _quarantine(spark, reqs, quarantine_dir, "report-requests", ["request_id", "reason"])


class ConsistencyError(AssertionError):
    """A law between totals, counts and ranks does not hold."""


def counts_consistency_check(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """Three laws over the current corpus: counts sum to the token total, per-work
    counts sum to corpus counts, and the last frequency rank equals the
    vocabulary size.  The corpus is read once.  Raises :class:`ConsistencyError`
    when one fails."""
    observation = Observation("kept_tokens")
    words = C.observe_token_total(current_words(spark, tables_dir, ["work"]), observation)
    both = words.groupingSets([["work", "word"], ["word"]], "work", "word").agg(
        F.count("*").cast("bigint").alias("cnt"), F.grouping("work").alias("over_all")).checkpoint()
    counts = both.where("over_all = 1").select("word", "cnt")
    return check_counts(int(observation.get.get("n_tokens", 0) or 0), counts,
                        both.where("over_all = 0").select("work", "word", "cnt"), R.sort_by_frequency(counts), fail)


def check_counts(total: int, counts: DataFrame, by_work: DataFrame, ranked: DataFrame, fail: bool = True) -> DataFrame:
    """The laws of :func:`counts_consistency_check` for given counts and ranks."""
    spark = counts.sparkSession
    sizes = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("s"), F.count_distinct("word").alias("n")).first()
    summed = C.rollup_counts(by_work).withColumnRenamed("cnt", "_summed")
    differing = counts.join(summed, "word", "full_outer").where(~F.col("cnt").eqNullSafe(F.col("_summed"))).count()
    last = ranked.agg(F.coalesce(F.max("rank"), F.lit(0)).alias("m")).first().m
    rows = [
        ("counts_sum_vs_total", int(sizes.s), total),
        ("work_counts_vs_counts", int(differing), 0),
        ("ranks_vs_vocabulary", int(last), int(sizes.n)),
    ]
    result = spark.createDataFrame(
        [(c, left, right, left == right) for c, left, right in rows],
        "check string, left bigint, right bigint, passed boolean",
    )
    failed = [c for c, left, right in rows if left != right]
    if fail and failed:
        raise ConsistencyError(f"consistency checks failed: {failed}")
    return result
