"""Table-level counting and ranking queries over the library's tables.

Every function takes ``(spark, tables_dir)`` plus keyword parameters and returns
a lazy DataFrame.  Unless stated otherwise the corpus is the current corpus and
cleaning is the default: lower-case, ASCII punctuation and digit runs to spaces,
split on space/tab/LF/CR/form feed, tokens of at least 3 code points that equal
no non-blank entry of the ``stop_en`` list.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import clean_text, fold_case, strip_digits, strip_patterns, strip_punctuation
from wordloom.operators import counts as C
from wordloom.operators import ranking as R
from wordloom.operators.corpus import latest_catalogue_entry
from wordloom.operators.tokens import (
    filter_min_length,
    kept_positioned_words,
    kept_words,
    remove_stop_words,
    remove_stop_words_boundary,
    tokenize,
)
from wordloom.plans import terms
from wordloom.plans.common import (
    current_lines,
    current_words,
    default_settings,
    lexicon,
    unique_lines,
    with_work,
)
from wordloom.settings import DEFAULT_K, CleaningSettings
from wordloom.sources.lexicon import stop_words, usable_patterns
from wordloom.sources.tables import read_table

LOG = logging.getLogger("wordloom")

# --------------------------------------------------------------------------
# Line-level text steps (one row per distinct line id)


def fold_case_lines(spark: SparkSession, tables_dir: str, case_sensitive: bool = False) -> DataFrame:
    """Each line lower-cased (Unicode) unless ``case_sensitive``; null stays null."""
    lines = unique_lines(spark, tables_dir)
    return lines.select("line_id", fold_case("text", case_sensitive).alias("text"))


def strip_punctuation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ASCII punctuation character of each line replaced by one space."""
    return unique_lines(spark, tables_dir).select("line_id", strip_punctuation("text").alias("text"))


def strip_digits_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of ASCII digits of each line replaced by one space."""
    return unique_lines(spark, tables_dir).select("line_id", strip_digits("text").alias("text"))


def strip_patterns_lines(spark: SparkSession, tables_dir: str, pattern_list: str = "custom",
                         report: list | None = None) -> DataFrame:
    """Every match of the list's usable patterns blanked out, in line order.

    Refuses to run when the list has no usable pattern.
    """
    patterns = usable_patterns(spark, lexicon(spark, tables_dir), pattern_list, report)
    if not patterns:
        raise ValueError(f"pattern list {pattern_list!r} has no usable pattern")
    return unique_lines(spark, tables_dir).select("line_id", strip_patterns("text", patterns).alias("text"))


def clean_lines(spark: SparkSession, tables_dir: str, case_sensitive: bool = False,
                pattern_list: str = "custom", report: list | None = None) -> DataFrame:
    """Full cleaning of each line: case, the list's usable patterns, punctuation, digits."""
    patterns = usable_patterns(spark, lexicon(spark, tables_dir), pattern_list, report)
    settings = CleaningSettings(case_sensitive=case_sensitive, patterns=tuple(patterns))
    return unique_lines(spark, tables_dir).select("line_id", clean_text("text", settings).alias("text"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: every token of every line, numbered from 1."""
    return tokenize(unique_lines(spark, tables_dir), ["line_id"])


def filter_min_length_lines(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Tokens of at least ``n`` code points, positions unchanged."""
    return filter_min_length(tokenize_lines(spark, tables_dir), n)


def remove_stop_words_lines(spark: SparkSession, tables_dir: str, stop_list: str = "stop_en") -> DataFrame:
    """Tokens of 3 or more code points equal to no stop word (token mode)."""
    stops = stop_words(lexicon(spark, tables_dir), stop_list)
    return remove_stop_words(filter_min_length_lines(spark, tables_dir, 3), stops)


def remove_stop_words_boundary_lines(spark: SparkSession, tables_dir: str,
                                     stop_list: str = "stop_en") -> DataFrame:
    """Boundary mode: stop words removed where they stand as whole words, then split."""
    stops = stop_words(lexicon(spark, tables_dir), stop_list)
    return remove_stop_words_boundary(unique_lines(spark, tables_dir), ["line_id"], stops, 3)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, pos, word)``: every kept token of the current corpus."""
    settings = default_settings(spark, tables_dir)
    return kept_positioned_words(current_lines(spark, tables_dir), ["path", "byte_offset"], "text", settings)


# --------------------------------------------------------------------------
# Counts


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over the current corpus."""
    return C.term_counts(current_words(spark, tables_dir))


def term_counts_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(work, word, cnt)``; a work is the file name of the path."""
    return C.term_counts_by(current_words(spark, tables_dir, ["work"]), ["work"])


def token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n_tokens``: kept tokens of the current corpus."""
    return C.token_total(current_words(spark, tables_dir))


def token_drop_reasons(spark: SparkSession, tables_dir: str, stop_list: str = "stop_en") -> DataFrame:
    """Tokens produced and removed per filter: tokens, short, stop_word, kept."""
    stops = stop_words(lexicon(spark, tables_dir), stop_list)
    toks = kept_words(current_lines(spark, tables_dir), (), "text", CleaningSettings(min_length=1))
    return C.token_drop_reasons(toks, stops, 3)


def stop_word_hits(spark: SparkSession, tables_dir: str, stop_list: str = "stop_en") -> DataFrame:
    """``(entry, hits)``: tokens of 3+ code points each stop word removed."""
    stops = stop_words(lexicon(spark, tables_dir), stop_list)
    toks = kept_words(current_lines(spark, tables_dir), (), "text", CleaningSettings(min_length=3))
    return C.stop_word_hits(toks, stops, 3)


def frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cnt, n_words)``: how many words occur exactly cnt times."""
    return C.frequency_spectrum(term_counts(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_works, cnt)``."""
    return C.document_frequency(term_counts_by_work(spark, tables_dir), "work")


def vocabulary_size_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(work, n_tokens, n_words, ratio)``."""
    return C.vocabulary_size_by(term_counts_by_work(spark, tables_dir), "work")


def term_share_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(work, word, cnt, share)``; shares of a work sum to 1."""
    return C.term_share_by(term_counts_by_work(spark, tables_dir), "work")


def distinctive_terms_by_work(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``(work, rank, word, cnt, score)``: the k highest tf-idf words of each work."""
    from pyspark.sql import Window

    scored = C.tf_idf_by(term_counts_by_work(spark, tables_dir), "work")
    w = Window.partitionBy("work").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= int(k)).select("work", "rank", "word", "cnt", "score")


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, new_words, vocabulary)`` by UTC day of ingestion, all delivered lines."""
    from wordloom.plans.common import utc_day

    settings = default_settings(spark, tables_dir)
    lines = unique_lines(spark, tables_dir).withColumn("day", utc_day("ingested_at"))
    dated = kept_words(lines, ["day"], "text", settings).distinct()
    return C.first_seen_growth(dated)


# --------------------------------------------------------------------------
# Ranking


def sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, word, cnt)`` for the whole vocabulary, no gaps or shared ranks."""
    return R.sort_by_frequency(term_counts(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(rank, word, cnt)``: the first k words by count then word."""
    return R.top_k(term_counts(spark, tables_dir), k)


def top_k_by_work(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(work, rank, word, cnt)``: the first k words of each work."""
    return R.top_k_by(term_counts_by_work(spark, tables_dir), ["work"], k)


def cap_total_rows(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, max_rows: int = 4000) -> DataFrame:
    """Per-work top-k rows capped to ``max_rows`` overall, highest counts first."""
    return R.cap_total_rows(top_k_by_work(spark, tables_dir, k), max_rows, ["work"])


def corpus_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                     stop_list: str = "stop_en") -> DataFrame:
    """``(rank, word, cnt)``: the k most frequent kept words of the current corpus."""
    settings = default_settings(spark, tables_dir, stop_list)
    return terms.corpus_top_terms(current_lines(spark, tables_dir), "text", settings, k)


def work_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(work, rank, word, cnt)``: the k most frequent kept words of each work."""
    settings = default_settings(spark, tables_dir)
    return terms.group_top_terms(with_work(current_lines(spark, tables_dir)), ["work"], "text", settings, k)


def both_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, out_dir: str | None = None,
                   sep: str = ", ") -> DataFrame:
    """``(scope, work, rank, word, cnt)``: corpus and per-work lists from one read.

    Both reports are written as the word-count run writes them:
    ``<out_dir>/corpus_report/`` (one file) and ``<out_dir>/work_reports/work=<name>/``.
    """
    from wordloom.settings import scratch_dir
    from wordloom.sinks.reports import write_ranked, write_ranked_by

    settings = default_settings(spark, tables_dir)
    both = terms.both_top_terms(with_work(current_lines(spark, tables_dir)), "work", "text", settings, k)
    root = (out_dir or scratch_dir(spark, "both-top-terms")).rstrip("/")
    write_ranked(both.where(F.col("scope") == "corpus").select("rank", "word", "cnt"), f"{root}/corpus_report", sep)
    write_ranked_by(
        both.where(F.col("scope") == "work").select("work", "rank", "word", "cnt"), "work", f"{root}/work_reports", sep
    )
    return both


def case_sensitive_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Corpus top k with case kept: 'The' and 'the' count apart."""
    settings = default_settings(spark, tables_dir, case_sensitive=True)
    return terms.corpus_top_terms(current_lines(spark, tables_dir), "text", settings, k)


def custom_pattern_top_terms(spark: SparkSession, tables_dir: str, pattern_list: str = "custom",
                             k: int = DEFAULT_K, report: list | None = None) -> DataFrame:
    """Corpus top k after also blanking out the list's usable patterns.

    Unusable patterns are reported (appended to ``report`` and logged) rather
    than silently ignored.
    """
    problems: list = [] if report is None else report
    patterns = usable_patterns(spark, lexicon(spark, tables_dir), pattern_list, problems)
    for line_no, entry, why in problems:
        LOG.warning("pattern list %r line %d: %r skipped, %s", pattern_list, line_no, entry, why)
    base = default_settings(spark, tables_dir)
    settings = CleaningSettings(stop_words=base.stop_words, patterns=tuple(patterns))
    return terms.corpus_top_terms(current_lines(spark, tables_dir), "text", settings, k)


def top_terms_by_collection(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(collection, rank, word, cnt)``: collection is the folder before the file name."""
    from wordloom.functions.paths import folder_name

    settings = default_settings(spark, tables_dir)
    lines = current_lines(spark, tables_dir).withColumn("collection", folder_name("path"))
    return terms.group_top_terms(lines, ["collection"], "text", settings, k)


LANG_STOP_LISTS = {"en": "stop_en", "fr": "stop_fr", "de": "stop_de", "es": "stop_es"}


def top_terms_by_lang(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(lang, rank, word, cnt)`` per catalogued language, each with its own stop list.

    A path's language comes from its latest catalogue row (lower-cased); paths
    without one are left out.  The per-language stop lists are small, so each
    token is tested against the set of its own language with one ``CASE``.
    """
    lex = lexicon(spark, tables_dir)
    works = read_table(spark, tables_dir, "works")
    langs = latest_catalogue_entry(works).select("path", F.lower("lang").alias("lang")).where("lang IS NOT NULL")
    # counted per path first, so that the join meets a row per word and not the text
    counts = C.term_counts_by(kept_words(current_lines(spark, tables_dir), ["path"], "text", CleaningSettings()), ["path"])
    words = counts.join(langs, "path")
    is_stop = F.lit(False)
    for lang, list_name in LANG_STOP_LISTS.items():
        stops = stop_words(lex, list_name)
        is_stop = F.when(F.col("lang") == lang, F.col("word").isin(stops)).otherwise(is_stop)
    counts = words.where(~is_stop).groupBy("lang", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return R.top_k_by(counts, ["lang"], k)


def top_terms_by_author(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(author_key, rank, word, cnt)``: the k most frequent kept words of each
    catalogued author, over the current lines of the author's paths.

    A path belongs to the author of its latest catalogue row (latest
    ``registered_at``, then highest ``work_id``); paths without a catalogue row
    are left out.  The per-path author table has one row per catalogued path
    and is joined to the counts per path, not to the text.
    """
    settings = default_settings(spark, tables_dir)
    works = read_table(spark, tables_dir, "works")
    authors = latest_catalogue_entry(works).select("path", "author_key")
    counts = C.term_counts_by(kept_words(current_lines(spark, tables_dir), ["path"], "text", settings), ["path"])
    summed = counts.join(authors, "path").groupBy("author_key", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return R.top_k_by(summed, ["author_key"], k)


def documents_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                        stop_list: str = "stop_small") -> DataFrame:
    """Corpus top k over the ``documents`` table's text column (short stop list)."""
    settings = default_settings(spark, tables_dir, stop_list)
    docs = read_table(spark, tables_dir, "documents")
    return terms.corpus_top_terms(docs, "text", settings, k)


def documents_top_terms_by_doc(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                               stop_list: str = "stop_small") -> DataFrame:
    """``(doc_id, rank, word, cnt)``: the k most frequent kept words of every row
    of the ``documents`` table (many small groups), with the short stop list."""
    settings = default_settings(spark, tables_dir, stop_list)
    docs = read_table(spark, tables_dir, "documents")
    return terms.group_top_terms(docs, ["doc_id"], "text", settings, k)


def source_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                     stop_list: str = "stop_small") -> DataFrame:
    """``(source, rank, word, cnt)`` per source of the ``documents`` table."""
    settings = default_settings(spark, tables_dir, stop_list)
    docs = read_table(spark, tables_dir, "documents")
    return terms.group_top_terms(docs, ["source"], "text", settings, k)


def zipf_exponent(spark: SparkSession, tables_dir: str, m: int = 1000) -> DataFrame:
    """``(n_points, exponent, r2)``: least-squares fit of ln(cnt) on ln(rank) over
    the top m words; exponent is minus the slope."""
    pts = top_k(spark, tables_dir, m).select(
        F.log(F.col("rank").cast("double")).alias("x"), F.log(F.col("cnt").cast("double")).alias("y")
    )
    agg = pts.agg(
        F.count("*").alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, slope * slope * F.col("vx") / F.col("vy")).otherwise(F.lit(1.0))
    return agg.select(
        F.col("n").cast("bigint").alias("n_points"),
        F.when(ok, -slope).alias("exponent"),
        F.when(ok, r2).alias("r2"),
    )


def rank_changes_vs_stored(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Today's top k against the top k implied by stored counts of earlier runs."""
    from wordloom.operators.merge import usable_stored_counts

    now = corpus_top_terms(spark, tables_dir, k).select(
        "word", F.col("rank").alias("rank_now"), F.col("cnt").alias("cnt_now")
    )
    stored = usable_stored_counts(read_table(spark, tables_dir, "stored_counts"))
    before = R.top_k(C.rollup_counts(stored), k).select(
        "word", F.col("rank").alias("rank_before"), F.col("cnt").alias("cnt_before")
    )
    both = now.join(before, "word", "full_outer")
    return both.select(
        "word", "rank_now", "cnt_now", "rank_before", "cnt_before",
        (F.col("rank_before") - F.col("rank_now")).alias("change"),
    )


def work_top_terms_skew_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(work, list_size, n_tokens, corpus_share)``: how long each work's top list is
    and which share of all kept tokens the work has, to spot works that dominate."""
    counts = C.term_counts_by(current_words(spark, tables_dir, ["work"]), ["work"])
    works = counts.groupBy("work").agg(F.least(F.count("*"), F.lit(k)).alias("list_size"),
                                       F.sum("cnt").cast("bigint").alias("n_tokens")).checkpoint()
    total = works.agg(F.sum("n_tokens").alias("n")).first().n
    return works.withColumn("corpus_share", F.col("n_tokens") / F.lit(total))
