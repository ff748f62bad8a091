"""Counting kept words and the statistics built on the counts.

Every count is a ``groupBy`` that Spark runs as a partial (map-side) aggregate,
a shuffle of one row per distinct key and partition, and a final aggregate, so a
very frequent word or a huge work never sends more than one row per task
through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wordloom.operators.tokens import min_length_filter


def term_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each word: ``(word, cnt)``."""
    return words.groupBy(word).agg(F.count("*").alias("cnt"))


def term_counts_by(words: DataFrame, keys: Sequence[str], word: str = "word") -> DataFrame:
    """Occurrences of each word within each group: ``(*keys, word, cnt)``."""
    return words.groupBy(*keys, word).agg(F.count("*").alias("cnt"))


def rollup_counts(group_counts: DataFrame, word: str = "word") -> DataFrame:
    """Corpus counts from per-group counts (sum over groups), no recount of text."""
    return group_counts.groupBy(word).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def token_total(words: DataFrame) -> DataFrame:
    """One row ``n_tokens``: the number of kept tokens (0 for none)."""
    return words.agg(F.count("*").cast("bigint").alias("n_tokens"))


def observe_token_total(words: DataFrame, observation: Observation) -> DataFrame:
    """Attach the kept-token total as a side metric of whatever consumes ``words``.

    Read it with ``observation.get["n_tokens"]`` after the consuming action; no
    second pass over the corpus is needed.
    """
    return words.observe(observation, F.count(F.lit(1)).alias("n_tokens"))


def token_drop_reasons(tokens: DataFrame, stop_words: Sequence[str], min_length: int = 3,
                       word: str = "word") -> DataFrame:
    """How many tokens there are and how many each filter removes.

    Rows: tokens, short, stop_word, kept (tokens = short + stop_word + kept).
    """
    w = F.col(word)
    is_short = ~min_length_filter(w, min_length)
    is_stop = w.isin(list(stop_words)) if stop_words else F.lit(False)
    agg = tokens.agg(
        F.count("*").alias("tokens"),
        F.count_if(is_short).alias("short"),
        F.count_if(~is_short & is_stop).alias("stop_word"),
        F.count_if(~is_short & ~is_stop).alias("kept"),
    )
    return agg.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n"))
                for s in ("tokens", "short", "stop_word", "kept")
            ])
        ).alias("r")
    ).select("r.stage", "r.n")


def stop_word_hits(tokens: DataFrame, stop_words: Sequence[str], min_length: int = 3,
                   word: str = "word") -> DataFrame:
    """How many tokens (of at least ``min_length``) each stop word removed; 0 if none.

    The hits are counted with a partial aggregate over the tokens; the small
    list of entries is joined to them on the aggregated side only.
    """
    spark = tokens.sparkSession
    entries = spark.createDataFrame([(e,) for e in sorted(set(stop_words))], "entry string")
    hits = (
        tokens.where(min_length_filter(F.col(word), min_length) & F.col(word).isin(list(stop_words)))
        .groupBy(F.col(word).alias("entry"))
        .agg(F.count("*").alias("hits"))
    )
    return entries.join(hits, "entry", "left").select(
        "entry", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """How many distinct words occur exactly ``cnt`` times: ``(cnt, n_words)``."""
    return counts.groupBy("cnt").agg(F.count("*").alias("n_words"))


def document_frequency(group_counts: DataFrame, key: str, word: str = "word") -> DataFrame:
    """For each word: the number of groups it occurs in and its total count.

    ``group_counts`` holds one row per (group, word), so counting rows counts
    groups without a distinct aggregate.
    """
    return group_counts.groupBy(word).agg(
        F.count(key).alias("n_works"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def vocabulary_size_by(group_counts: DataFrame, key: str) -> DataFrame:
    """Kept tokens, distinct words and their ratio per group."""
    return group_counts.groupBy(key).agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count("*").alias("n_words")
    ).withColumn("ratio", F.col("n_words") / F.col("n_tokens"))


def term_share_by(group_counts: DataFrame, key: str) -> DataFrame:
    """Each word's share of its group's kept tokens.

    Group totals are a small aggregate joined back on the key (adaptive
    execution broadcasts it when the number of groups is small).
    """
    totals = group_counts.groupBy(key).agg(F.sum("cnt").alias("_total"))
    return group_counts.join(totals, key).select(
        key, "word", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def tf_idf_by(group_counts: DataFrame, key: str) -> DataFrame:
    """score = cnt * ln(N / df) per group and word, N groups with kept tokens,
    df the number of groups holding the word.

    N is a single number computed first; the per-word group frequency is a
    map-side combined aggregate joined back on the word.
    """
    group_counts = group_counts.checkpoint()  # read three times below
    n_groups = group_counts.select(F.count_distinct(key).alias("n")).collect()[0].n
    dfreq = group_counts.groupBy("word").agg(F.count("*").alias("_df"))
    return group_counts.join(dfreq, "word").select(
        key, "word", "cnt", (F.col("cnt") * F.log(F.lit(float(n_groups)) / F.col("_df"))).alias("score")
    )


def first_seen_growth(dated_words: DataFrame, day: str = "day", word: str = "word") -> DataFrame:
    """New words per day and the vocabulary size so far.

    A word's first day is its earliest day; the running vocabulary is a
    cumulative sum over one row per day (a small, bounded table).
    """
    firsts = dated_words.groupBy(word).agg(F.min(day).alias(day))
    per_day = firsts.groupBy(day).agg(F.count("*").alias("new_words"))
    days = dated_words.select(day).distinct()
    filled = days.join(per_day, day, "left").select(
        day, F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")
    )
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("vocabulary", F.sum("new_words").over(w).cast("bigint"))
