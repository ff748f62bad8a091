"""The word-count run and its jobs, as a data team schedules them.

- :func:`corpus_counts_job`: count every kept word, write ``word<TAB>cnt`` lines;
- :func:`corpus_ranking_job`: read those counts (no recount), write the top-k report;
- :func:`work_counts_job`: count kept words per work, store a typed table;
- :func:`work_ranking_job`: rank each work's stored counts, one report per work;
- :func:`word_count_run`: all four from one read of the corpus.

Output folders are arguments; when one is omitted a fresh folder under the
session's shared checkpoint location is used.  All writes go through Spark's
commit protocol, so a failed run leaves no partial report and a rerun replaces
the previous outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import counts as C
from wordloom.operators import ranking as R
from wordloom.operators.merge import upsert_path_counts, usable_stored_counts
from wordloom.operators.tokens import kept_words
from wordloom.plans.common import current_lines, current_words, lexicon, with_work
from wordloom.settings import DEFAULT_K, CleaningSettings, scratch_dir
from wordloom.sinks import reports as W
from wordloom.sinks.publishing import current_folder, new_folder, publish
from wordloom.sources import reports as RD
from wordloom.sources.files import read_rule_list, small_files_together, text_scan, with_file_name
from wordloom.sources.lexicon import PATTERN, STOP_WORD, stop_words, strict_patterns, usable_patterns
from wordloom.sources.tables import read_table

WORK_COUNTS_SCHEMA = "work string, word string, cnt bigint"


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, purpose)


# --------------------------------------------------------------------------
# The four jobs


def corpus_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      metrics: dict | None = None) -> DataFrame:
    """Count every kept word of the current corpus and write the counts folder.

    The number of kept tokens is observed while the counts are written (no
    second pass) and stored in ``metrics["n_tokens"]`` when a dict is given.
    Returns the written folder read back as ``(word, cnt)``.
    """
    out = _out(spark, out_dir, "corpus-counts")
    observation = Observation("kept_tokens")
    words = C.observe_token_total(current_words(spark, tables_dir), observation)
    W.write_counts(C.term_counts(words), out)
    if metrics is not None:
        metrics["n_tokens"] = int(observation.get.get("n_tokens", 0) or 0)
    return RD.read_counts_folder(spark, out)


def corpus_ranking_job(spark: SparkSession, tables_dir: str, counts_dir: str | None = None,
                       out_dir: str | None = None, k: int = DEFAULT_K, sep: str = ", ",
                       compression: str | None = None) -> DataFrame:
    """Rank a counts folder written by :func:`corpus_counts_job` and write the report.

    Without ``counts_dir`` the first job runs first to produce it.  The counts
    are read with a declared schema and never recounted from text.
    """
    if counts_dir is None:
        counts_dir = _out(spark, None, "corpus-counts")
        corpus_counts_job(spark, tables_dir, counts_dir)
    ranked = R.top_k(RD.read_counts_folder(spark, counts_dir), k)
    out = _out(spark, out_dir, "corpus-report")
    W.write_ranked(ranked, out, sep, compression)
    rows, _ = RD.read_ranked_report(spark, out, sep)
    return rows.select("rank", "word", "cnt")


def work_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count kept words per work (the file name) and store a typed table.

    Returns the stored table read back as ``(work, word, cnt)``.
    """
    out = _out(spark, out_dir, "work-counts")
    counts = C.term_counts_by(current_words(spark, tables_dir, ["work"]), ["work"])
    W.write_counts_table(counts, out)
    return RD.read_counts_table(spark, out, WORK_COUNTS_SCHEMA)


def work_ranking_job(spark: SparkSession, tables_dir: str, counts_table: str | None = None,
                     out_dir: str | None = None, k: int = DEFAULT_K, max_rows: int | None = None,
                     sep: str = ", ", compression: str | None = None) -> DataFrame:
    """Rank each work's stored counts and write one report per work.

    Without ``counts_table`` the third job runs first to produce it.  Work
    names are kept as strings end to end, so ``7`` and ``007`` stay apart.
    """
    if counts_table is None:
        counts_table = _out(spark, None, "work-counts")
        work_counts_job(spark, tables_dir, counts_table)
    stored = RD.read_counts_table(spark, counts_table, WORK_COUNTS_SCHEMA)
    ranked = _rank_works(stored, k, max_rows)
    out = _out(spark, out_dir, "work-reports")
    W.write_ranked_by(ranked, "work", out, sep, compression)
    lines = RD.read_report_lines(spark, out, "work", W.check_codec(compression)).withColumnRenamed("line", "value")
    rows, _ = RD.parse_ranked_lines(lines, sep)
    return rows.select("work", "rank", "word", "cnt")


def _rank_works(stored: DataFrame, k: int, max_rows: int | None) -> DataFrame:
    """The first k words of each work, ``max_rows`` over all works.

    Stored counts hold each word of a work once, spread over all their files, so that few
    could be left out before works are brought together.  They are therefore sorted only
    after that.
    """
    return R.cap_total_rows(R.top_k_by(stored.repartition("work"), ["work"], k), max_rows, ["work"])


# --------------------------------------------------------------------------
# The whole run


def word_count_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   stop_list: str = "stop_en", pattern_list: str = "punct", case_sensitive: bool = False,
                   min_length: int = 3, k: int = DEFAULT_K, sep: str = ", ",
                   compression: str | None = None, max_rows: int | None = None) -> DataFrame:
    """Corpus counts, the corpus top-k report, per-work counts and per-work reports.

    Arguments, the rule lists and every pattern are checked before the corpus is
    read.  Lines are cleaned by the pattern list alone (lower-case first unless
    ``case_sensitive``).  The corpus is read once: per-work counts are stored,
    and corpus counts are their sum by word.  Outputs under ``out_dir``:
    ``corpus_counts/`` (word TAB cnt), ``corpus_report/`` (one file),
    ``work_counts/`` (typed table) and ``work_reports/work=<name>/``.
    Returns the corpus report rows ``(rank, word, cnt)``.
    """
    _check_arguments(k, min_length, max_rows, compression)
    settings = _rule_settings(spark, lexicon(spark, tables_dir), stop_list, pattern_list, case_sensitive, min_length)
    root = _out(spark, out_dir, "word-count-run")
    _write_run(with_work(current_lines(spark, tables_dir)), settings, root, k, sep, compression, max_rows)
    rows, _ = RD.read_ranked_report(spark, f"{root}/corpus_report", sep)
    return rows.select("rank", "word", "cnt")


def text_files_run(spark: SparkSession, paths: str | list[str], stop_file: str | None, pattern_file: str | None,
                   out_dir: str | None = None, case_sensitive: bool = False, min_length: int = 3,
                   k: int = DEFAULT_K, sep: str = ", ", compression: str | None = None,
                   max_rows: int | None = None) -> DataFrame:
    """The whole run over folders of text files and rule files.

    Every text file is a work, named after the file; files with equal names form one.
    A file given twice is read once.  Arguments, rule files and patterns are checked
    before any text is read.  ``compression`` applies to all reports, and ``max_rows``
    keeps that many rows over the lists of all works.  Outputs are those of
    :func:`word_count_run`.  Returns ``(scope, work, rank, word, cnt)`` of the reports,
    scope 'corpus' with a null work first.
    """
    _check_arguments(k, min_length, max_rows, compression)
    lists = [read_rule_list(spark, path, kind) for path, kind in ((stop_file, "stop_word"), (pattern_file, "pattern")) if path]
    names = [entries.first()["list_name"] if path else None for path, entries in zip(filter(None, (stop_file, pattern_file)), lists)]
    stop_list = names[0] if stop_file else None
    pattern_list = names[-1] if pattern_file else None
    entries = reduce(DataFrame.union, lists) if lists else None
    settings = _rule_settings(spark, entries, stop_list, pattern_list, case_sensitive, min_length)
    root = _out(spark, out_dir, "text-files-run")
    lines = with_file_name(spark, paths, restore_bom=False).withColumnRenamed("file_name", "work")
    with small_files_together(spark):
        _write_run(lines, settings, root, k, sep, compression, max_rows)
    return _read_reports(spark, root, sep, W.check_codec(compression))


def library_release(spark: SparkSession, paths: str | list[str], stop_files: list[str], pattern_files: list[str],
                    root: str, case_sensitive: bool = False, min_length: int = 3, k: int = DEFAULT_K, sep: str = ", ",
                    compression: str | None = None, max_rows: int | None = None) -> DataFrame:
    """Count and rank folders of text files under any number of rule files, and publish the outputs together.

    Words equal to an entry of any stop file are dropped.  Patterns apply in the order of
    their files and lines, each once; those that don't compile or match the empty string are
    left out and listed in ``unusable_patterns/``.  Arguments and rule files are checked
    before any text is read.  The outputs, those of :func:`text_files_run`, go into a new
    folder below ``root``.  Readers find it with :func:`read_release` once it is complete;
    until then, or if the run fails, they see the earlier release.  Returns the new one's
    reports.
    """
    _check_arguments(k, min_length, max_rows, compression)
    stops = [read_rule_list(spark, path, STOP_WORD) for path in dict.fromkeys(stop_files)]
    rules = [read_rule_list(spark, path, PATTERN) for path in dict.fromkeys(pattern_files)]
    entries = [e for listed in stops for e in stop_words(listed, listed.first()["list_name"])]
    patterns: list[str] = []
    unusable: list[tuple[str, int, str, str]] = []
    for listed in rules:
        name, report = listed.first()["list_name"], []
        patterns += usable_patterns(spark, listed, name, report)
        unusable += [(name, line_no, entry, why) for line_no, entry, why in report]
    settings = CleaningSettings(case_sensitive=case_sensitive, stop_words=tuple(dict.fromkeys(entries)), patterns=tuple(dict.fromkeys(patterns)),
                                strip_punctuation=False, strip_digits=False, min_length=min_length)
    folder = new_folder(root)
    lines = with_file_name(spark, paths, restore_bom=False).withColumnRenamed("file_name", "work")
    spark.createDataFrame(unusable, "list_name string, line_no int, entry string, reason string").write.parquet(f"{folder}/unusable_patterns")
    with small_files_together(spark):
        _write_run(lines, settings, folder, k, sep, compression, max_rows)
    publish(spark, root, folder)
    return _read_reports(spark, current_folder(spark, root), sep, W.check_codec(compression))


def read_release(spark: SparkSession, root: str, sep: str = ", ") -> DataFrame:
    """``(scope, work, rank, word, cnt)`` of the reports in the release published last."""
    return _read_reports(spark, current_folder(spark, root), sep)


def _read_reports(spark: SparkSession, root: str, sep: str, codec: str | None = None) -> DataFrame:
    corpus, _ = RD.read_ranked_report(spark, f"{root}/corpus_report", sep)
    reports = RD.read_report_lines(spark, f"{root}/work_reports", "work", codec).withColumnRenamed("line", "value")
    works, _ = RD.parse_ranked_lines(reports, sep)
    return (corpus.select(F.lit("corpus").alias("scope"), F.lit(None).cast("string").alias("work"), "rank", "word", "cnt")
            .union(works.select(F.lit("work"), "work", "rank", "word", "cnt")))


def _check_arguments(k: int, min_length: int, max_rows: int | None, compression: str | None) -> None:
    for name, value in (("k", k), ("min_length", min_length), ("max_rows", 1 if max_rows is None else max_rows)):
        if value is None or int(value) < 1:
            raise ValueError(f"{name} must be a positive integer, got {value!r}")
    W.check_codec(compression)


def _rule_settings(spark: SparkSession, entries: DataFrame | None, stop_list: str | None, pattern_list: str | None,
                   case_sensitive: bool, min_length: int) -> CleaningSettings:
    """Cleaning by rule lists alone; a missing list or an invalid pattern raises."""
    return CleaningSettings(
        case_sensitive=case_sensitive, stop_words=tuple(stop_words(entries, stop_list)) if stop_list else (),
        patterns=tuple(strict_patterns(spark, entries, pattern_list)) if pattern_list else (),
        strip_punctuation=False, strip_digits=False, min_length=min_length,
    )


def _write_run(lines: DataFrame, settings: CleaningSettings, root: str, k: int, sep: str,
               compression: str | None, max_rows: int | None) -> None:
    """Write all four outputs from one read of ``lines``, which have ``work`` and ``text``."""
    spark = lines.sparkSession
    W.write_counts_table(C.term_counts_by(kept_words(lines, ["work"], "text", settings), ["work"]), f"{root}/work_counts")
    stored = RD.read_counts_table(spark, f"{root}/work_counts", WORK_COUNTS_SCHEMA)
    W.write_counts(C.rollup_counts(stored), f"{root}/corpus_counts")
    corpus = R.top_k(RD.read_counts_folder(spark, f"{root}/corpus_counts"), k)
    W.write_ranked(corpus, f"{root}/corpus_report", sep, compression)
    ranked = _rank_works(stored, k, max_rows)
    W.write_ranked_by(ranked, "work", f"{root}/work_reports", sep, compression)


# --------------------------------------------------------------------------
# Writers as queries: the written files read back


def write_ranked(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sep: str = ", ",
                 compression: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Write the corpus top-k as one report file; return ``(line_no, line)`` read back."""
    from wordloom.plans.counting import corpus_top_terms

    out = _out(spark, out_dir, "ranked")
    W.write_ranked(corpus_top_terms(spark, tables_dir, k), out, sep, compression)
    return RD.read_report_lines(spark, out)


def write_ranked_by_work(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         sep: str = ", ", compression: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Write each work's top-k to its own file; return ``(work, line_no, line)`` read back."""
    from wordloom.plans.counting import work_top_terms

    out = _out(spark, out_dir, "ranked-by-work")
    W.write_ranked_by(work_top_terms(spark, tables_dir, k), "work", out, sep, compression)
    return RD.read_report_lines(spark, out, "work")


def write_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all corpus counts as ``word<TAB>cnt`` lines; return the lines read back."""
    out = _out(spark, out_dir, "counts-text")
    W.write_counts(C.term_counts(current_words(spark, tables_dir)), out)
    return text_scan(spark, out).withColumnRenamed("text", "line")


def counts_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save corpus counts as a typed table and read them back without recounting."""
    out = _out(spark, out_dir, "counts-table")
    W.write_counts_table(C.term_counts(current_words(spark, tables_dir)), out)
    return RD.read_counts_table(spark, out)


# --------------------------------------------------------------------------
# Merging with counts kept from earlier runs


def fresh_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, word, cnt)`` of the current corpus with default cleaning."""
    return C.term_counts_by(current_words(spark, tables_dir, ["path"]), ["path"])


def merged_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored usable counts with every recounted path replaced by its fresh counts."""
    stored = usable_stored_counts(read_table(spark, tables_dir, "stored_counts"))
    recounted = current_lines(spark, tables_dir).select("path").distinct()
    return upsert_path_counts(stored, fresh_path_counts(spark, tables_dir), recounted)


def work_counts_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge fresh per-path counts into the stored counts and write the merged table.

    The merged table is computed, written to a new folder and only then
    replaces ``target`` (a rerun with the same inputs gives the same table).
    Returns the table read back as ``(path, word, cnt)``.
    """
    out = _out(spark, target, "path-counts")
    staged = scratch_dir(spark, "path-counts-staged")
    W.write_counts_table(merged_path_counts(spark, tables_dir), staged)
    W.write_counts_table(spark.read.parquet(staged), out)
    return RD.read_counts_table(spark, out, "path string, word string, cnt bigint")


def corpus_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide counts from the merged per-path counts (words as given)."""
    return C.rollup_counts(merged_path_counts(spark, tables_dir))

