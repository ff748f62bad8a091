"""Serving users' report requests in one pass over the corpus.

A request names a scope (the whole corpus, a collection folder, one work path or
a catalogued language), a list length ``k``, a minimum token length, case
sensitivity, a stop list, a pattern list, an optional overall cap, a separator
and a codec.  Invalid requests are quarantined with their reason.

All valid requests are answered together instead of one job each:

1. the distinct cleaning configurations (case mode and pattern list) are
   applied to every current line in a single projection, one token array per
   configuration, so the corpus is scanned and de-duplicated once;
2. paths that the same scopes ask for form one group, so that a task keeps one
   count per word of a group and not one per word of each path;
3. each count row is keyed by every scope it belongs to (corpus, collection,
   path, language), summed per scope value, and joined once to the requests
   on (configuration, scope, value); stop words are removed
   with an anti join against the (small) stop-list table, and each request's
   counts are ranked with a per-request window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.paths import folder_name, path_digest
from wordloom.functions.text import is_blank, token_separators_to_space
from wordloom.operators.corpus import latest_catalogue_entry
from wordloom.operators.joins import with_known_size
from wordloom.plans.common import current_lines, lexicon
from wordloom.plans.quality import validated_requests, write_quarantine
from wordloom.settings import CleaningSettings, scratch_dir
from wordloom.sinks.reports import report_line
from wordloom.sources.lexicon import STOP_WORD, pattern_entries
from wordloom.sources.tables import read_table


#: Scopes that stand for a part of the corpus.
ASKED_SCOPES = ("collection", "work", "lang")


def _token_settings(case_sensitive: bool, patterns: list[str]) -> CleaningSettings:
    """Cleaning of a request: case, then the pattern list alone (no built-in
    punctuation or digit removal); the length and stop-word filters are the
    request's own and applied later."""
    return CleaningSettings(case_sensitive=case_sensitive, patterns=tuple(patterns),
                            strip_punctuation=False, strip_digits=False)


def served_report_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           quarantine_dir: str | None = None) -> DataFrame:
    """``(request_id, rank, word, cnt)`` for every valid request.

    Invalid requests go to ``quarantine_dir`` with their reason; each valid
    request's report is written under ``out_dir/compression=<codec>/request_id=<id>/``
    with its own separator and codec.
    """
    lex = lexicon(spark, tables_dir)
    checked = validated_requests(spark, read_table(spark, tables_dir, "report_requests"), lex)
    checked = checked.checkpoint(eager=True)
    write_quarantine(checked, quarantine_dir or scratch_dir(spark, "quarantine-requests"))
    valid_rows = checked.where(F.col("reason").isNull()).collect()
    if not valid_rows:
        return spark.createDataFrame([], "request_id bigint, rank bigint, word string, cnt bigint")

    ranked = rank_requests(spark, tables_dir, valid_rows, lex).checkpoint(eager=True)

    _write_reports(spark, ranked, checked.where(F.col("reason").isNull()), out_dir)
    return ranked


def _with_asked_scopes(spark: SparkSession, tables_dir: str, valid_rows: list) -> DataFrame:
    """``(collection, work, lang, text)`` of the current lines; a scope value that no request names is null."""
    asked = {scope: sorted({r.scope_value for r in valid_rows if r.scope == scope}) for scope in ASKED_SCOPES}
    langs = latest_catalogue_entry(read_table(spark, tables_dir, "works")).select(
        *path_digest("path"), F.lower("lang").alias("lang")).where(F.col("lang").isin(asked["lang"]))
    folder = folder_name("path")
    lines = current_lines(spark, tables_dir).select(
        *path_digest("path"), F.when(folder.isin(asked["collection"]), folder).alias("collection"),
        F.when(F.col("path").isin(asked["work"]), F.col("path")).alias("work"), "text")
    # one small row per catalogued path, so that the text seldom has to be shuffled
    return lines.join(with_known_size(langs), ["path_hash", "path_hash_2"], "left").select(*ASKED_SCOPES, "text")


def rank_requests(spark: SparkSession, tables_dir: str, valid_rows: list, lex: DataFrame) -> DataFrame:
    """``(request_id, rank, word, cnt)`` for validated requests (rows with the
    filled-in settings of :func:`wordloom.plans.quality.validated_requests`)."""
    # cleaning configurations: (case_sensitive, pattern_list) -> id
    configs = sorted({(bool(r.case_sensitive), r.pattern_list) for r in valid_rows})
    cfg_id = {c: i for i, c in enumerate(configs)}
    patterns = {pl: [e for _, e in pattern_entries(lex, pl)] for _, pl in configs}

    lines = _with_asked_scopes(spark, tables_dir, valid_rows)
    arrays = [
        F.struct(
            F.lit(i).alias("cfg"),
            F.split(token_separators_to_space("text", _token_settings(cs, patterns[pl])), " ").alias("toks"),
        )
        for (cs, pl), i in cfg_id.items()
    ]
    min_len = min(int(r.min_length) for r in valid_rows)
    per_cfg = lines.select(*ASKED_SCOPES, F.explode(F.array(*arrays)).alias("c")).select(
        *ASKED_SCOPES, "c.cfg", F.explode("c.toks").alias("word")
    )
    counts = (
        per_cfg.where(F.length("word") >= F.lit(min_len))
        .groupBy("cfg", *ASKED_SCOPES, "word")
        .agg(F.count("*").alias("cnt"))
    )

    req_schema = "request_id bigint, cfg int, scope string, scope_value string, k int, min_length int, " \
                 "stop_list string, max_rows int"
    reqs = spark.createDataFrame(
        [
            (r.request_id, cfg_id[(bool(r.case_sensitive), r.pattern_list)], r.scope, r.scope_value,
             int(r.k), int(r.min_length), r.stop_list, r.max_rows)
            for r in valid_rows
        ],
        req_schema,
    )
    # every count row stands in each scope it belongs to: the corpus, its
    # collection, its path and its catalogued language; counts are summed per
    # scope value so that each request then meets one row per word of its scope
    keyed = counts.select(
        "cfg", "word", "cnt",
        F.explode(
            F.array(
                F.struct(F.lit("corpus").alias("scope"), F.lit("").alias("value")),
                F.struct(F.lit("collection").alias("scope"), F.col("collection").alias("value")),
                F.struct(F.lit("work").alias("scope"), F.col("work").alias("value")),
                F.struct(F.lit("lang").alias("scope"), F.col("lang").alias("value")),
            )
        ).alias("key"),
    ).select("cfg", "word", "cnt", "key.scope", "key.value").where(F.col("value").isNotNull())
    wanted = reqs.select(
        "request_id", F.col("cfg").alias("_rcfg"), F.col("scope").alias("_rscope"),
        F.coalesce("scope_value", F.lit("")).alias("_rvalue"), "min_length", "stop_list",
    )
    # keep only scope values some request asks for, before anything is shuffled
    targets = wanted.select("_rcfg", "_rscope", "_rvalue").distinct()
    keyed = keyed.join(
        F.broadcast(targets),  # at most one row per request
        (F.col("cfg") == F.col("_rcfg")) & (F.col("scope") == F.col("_rscope"))
        & (F.col("value") == F.col("_rvalue")),
        "left_semi",
    )
    scoped = keyed.groupBy("cfg", "scope", "value", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    # requests are configuration of fixed size
    matched = scoped.join(
        F.broadcast(wanted),
        (F.col("cfg") == F.col("_rcfg")) & (F.col("scope") == F.col("_rscope"))
        & (F.col("value") == F.col("_rvalue")),
    ).select("request_id", "word", "cnt", "min_length", "stop_list")

    stops = (
        lex.where((F.col("kind") == STOP_WORD) & ~is_blank("entry"))
        .select(F.col("list_name").alias("_list"), F.col("entry").alias("_entry"))
        .distinct()
    )
    # one row per (request, word): each request matches exactly one scope value
    totals = matched.where(F.length("word") >= F.col("min_length")).join(
        stops,
        (F.col("stop_list") == F.col("_list")) & (F.col("word") == F.col("_entry")),
        "left_anti",
    ).select("request_id", "word", "cnt")
    limits = reqs.select(
        "request_id",
        F.least(F.col("k"), F.coalesce(F.col("max_rows"), F.col("k"))).alias("_limit"),
    )
    k_max = max(min(int(r.k), int(r.max_rows) if r.max_rows is not None else int(r.k)) for r in valid_rows)
    w = Window.partitionBy("request_id").orderBy(F.col("cnt").desc(), F.col("word").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= F.lit(k_max))
        .join(F.broadcast(limits), "request_id")  # one row per request
        .where(F.col("rank") <= F.col("_limit"))
        .select("request_id", "rank", "word", "cnt")
    )


def _write_reports(spark: SparkSession, ranked: DataFrame, valid: DataFrame, out_dir: str | None) -> None:
    """One report file per request, with its own separator, grouped by codec."""
    root = (out_dir or scratch_dir(spark, "request-reports")).rstrip("/")
    settings = valid.select("request_id", "sep", F.coalesce("compression", F.lit("none")).alias("codec"))
    # one row per valid request
    lines = ranked.join(F.broadcast(settings), "request_id").select(
        "request_id", "rank", "codec", report_line(sep=F.col("sep")).alias("value")
    )
    for codec in [r.codec for r in settings.select("codec").distinct().collect()]:
        (
            lines.where(F.col("codec") == codec)
            .repartition("request_id")
            .sortWithinPartitions("request_id", "rank")
            .select("request_id", "value")
            .write.mode("overwrite")
            .option("compression", codec)
            .option("lineSep", "\n")
            .partitionBy("request_id")
            .text(f"{root}/compression={codec}")
        )


def report_request_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(request_id, line_no, line)``: every served request's report file, read back.

    The files are those of :func:`served_report_requests`.  A task holds one report at a
    time, which has at most the rows its request asks for.  Only LF ends a line.
    """
    root = (out_dir or scratch_dir(spark, "request-reports")).rstrip("/")
    if served_report_requests(spark, tables_dir, root).isEmpty():
        return spark.createDataFrame([], "request_id bigint, line_no bigint, line string")
    files = spark.read.schema("value string, compression string, request_id bigint").text(root, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return files.select("request_id", F.posexplode(lines).alias("pos", "line")).select(
        "request_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
