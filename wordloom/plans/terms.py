"""End-to-end ranking on any DataFrame with a text column.

These are the two questions the library answers, as DataFrame functions that
work for a folder of text files as well as for any table:

- :func:`corpus_top_terms`: the k most frequent kept words of the whole input;
- :func:`group_top_terms`: the k most frequent kept words of each group
  (work, source, collection, language ...), optionally capped overall.

:func:`both_top_terms` answers both from one read: per-group counts are
computed once and summed by word for the corpus list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.counts import rollup_counts, term_counts, term_counts_by
from wordloom.operators.ranking import cap_total_rows, top_k, top_k_by
from wordloom.operators.tokens import kept_words, split_lines
from wordloom.settings import DEFAULT_K, CleaningSettings


def _lines(df: DataFrame, text: str, multiline: bool, num_partitions: int | None) -> DataFrame:
    if num_partitions:
        df = df.repartition(num_partitions)
    return split_lines(df, text, text) if multiline else df


def corpus_top_terms(df: DataFrame, text: str = "text", settings: CleaningSettings = CleaningSettings(),
                     k: int = DEFAULT_K, multiline: bool = False, num_partitions: int | None = None) -> DataFrame:
    """``(rank, word, cnt)``: the k most frequent kept words of ``df[text]``.

    ``num_partitions`` deals the rows out anew first, which pays for a single large
    file that can't be split; otherwise the text isn't shuffled.

    With ``multiline`` (and user patterns) the text is split into lines first so
    that ``^`` and ``$`` in patterns see one line at a time.
    """
    src = _lines(df.select(text), text, multiline and bool(settings.patterns), num_partitions)
    return top_k(term_counts(kept_words(src, (), text, settings)), k)


def group_top_terms(df: DataFrame, keys: Sequence[str], text: str = "text",
                    settings: CleaningSettings = CleaningSettings(), k: int = DEFAULT_K,
                    max_rows: int | None = None, multiline: bool = False,
                    num_partitions: int | None = None) -> DataFrame:
    """``(*keys, rank, word, cnt)``: the k most frequent kept words of each group."""
    src = _lines(df.select(*keys, text), text, multiline and bool(settings.patterns), num_partitions)
    counts = term_counts_by(kept_words(src, keys, text, settings), keys)
    return cap_total_rows(top_k_by(counts, keys, k), max_rows, keys)


def both_top_terms(df: DataFrame, key: str, text: str = "text",
                   settings: CleaningSettings = CleaningSettings(), k: int = DEFAULT_K) -> DataFrame:
    """``(scope, <key>, rank, word, cnt)``: the corpus list (scope 'corpus', null
    key) and every group's list (scope 'work'), from one pass over the text.

    The per-group counts are computed once and checkpointed to the shared
    checkpoint folder; the corpus counts are their sum by word, so the text is
    read and tokenized a single time.
    """
    counts = term_counts_by(kept_words(df.select(key, text), [key], text, settings), [key])
    counts = counts.checkpoint(eager=True)
    corpus = top_k(rollup_counts(counts), k).select(
        F.lit("corpus").alias("scope"), F.lit(None).cast("string").alias(key), "rank", "word", "cnt"
    )
    per_group = top_k_by(counts, [key], k).select(F.lit("work").alias("scope"), key, "rank", "word", "cnt")
    return corpus.unionByName(per_group)
