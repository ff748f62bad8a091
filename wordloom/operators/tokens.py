"""From lines to tokens.

Two shapes are produced:

- *positioned tokens* ``(…, pos, word)``: every token of a line numbered from 1,
  for callers that need to know where a word stood;
- *kept words* ``(…, word)``: only the tokens that survive the length and
  stop-word filters, the input of every count.  This path splits with a single
  character (no regular expression) and keeps all work inside whole-stage
  generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import clean_text, token_separators_to_space
from wordloom.settings import TOKEN_SPLIT_REGEX, CleaningSettings


def tokenize(lines: DataFrame, keys: Sequence[str], text: str = "text",
             settings: CleaningSettings = CleaningSettings(), cleaned: bool = False) -> DataFrame:
    """One row per token with its 1-based position among the line's tokens.

    The text is cleaned first unless ``cleaned`` (case, patterns, punctuation,
    digits), then split on runs of space, tab, LF, CR and form feed; empty pieces
    are dropped before numbering.  Null or blank lines give no rows.
    """
    body = F.col(text) if cleaned else clean_text(text, settings)
    pieces = F.filter(F.split(body, TOKEN_SPLIT_REGEX), lambda x: x != F.lit(""))
    return lines.select(*keys, F.posexplode(pieces).alias("pos", "word")).select(
        *keys, (F.col("pos") + 1).cast("bigint").alias("pos"), "word"
    )


def min_length_filter(word: Column, n: int) -> Column:
    """True for words of at least ``n`` Unicode code points."""
    return F.length(word) >= F.lit(int(n))


def stop_word_filter(word: Column, stop_words: Sequence[str]) -> Column:
    """True for words equal to no stop word (exact code points).

    The list is planned as an ``InSet`` hash lookup inside generated code.
    """
    words = [w for w in stop_words if w is not None]
    if not words:
        return F.lit(True)
    return ~word.isin(words)


def filter_min_length(tokens: DataFrame, n: int = 3, word: str = "word") -> DataFrame:
    """Drop tokens shorter than ``n`` code points (an emoji counts as one)."""
    return tokens.where(min_length_filter(F.col(word), n))


def remove_stop_words(tokens: DataFrame, stop_words: Sequence[str] | DataFrame,
                      word: str = "word") -> DataFrame:
    """Drop tokens equal to a stop word (token mode).

    ``stop_words`` is a list (inlined as a hash set) or a one-column DataFrame of
    entries; a DataFrame is joined with a left anti join so that Spark decides,
    from its measured size, whether to broadcast it.
    """
    if isinstance(stop_words, DataFrame):
        entries = stop_words.select(F.col(stop_words.columns[0]).alias("_stop")).where("_stop IS NOT NULL")
        return tokens.join(entries, F.col(word) == F.col("_stop"), "left_anti")
    return tokens.where(stop_word_filter(F.col(word), stop_words))


def boundary_stop_pattern(stop_words: Sequence[str]) -> str | None:
    """Java regex removing stop words that stand as whole words inside text.

    A match may not be preceded or followed by a Unicode letter, decimal digit
    or underscore; longer entries are tried first where matches overlap.

    The entries form a prefix tree, so a place in the text is compared with the
    entries that begin like it and not with the whole list: the time hardly
    grows with the number of entries.
    """
    words = sorted({w for w in stop_words if w})
    if not words:
        return None
    return rf"(?<![\p{{L}}\p{{Nd}}_])(?:{_prefix_tree(words)})(?![\p{{L}}\p{{Nd}}_])"


def _prefix_tree(words: Sequence[str]) -> str:
    """Java regex for any of the sorted, distinct words, the longest that fits first."""
    branches = []
    for _, group in groupby((w for w in words if w), key=lambda w: w[0]):
        same = list(group)
        shared = commonprefix([same[0], same[-1]])
        rest = _prefix_tree([w[len(shared):] for w in same]) if len(same) > 1 else ""
        branches.append(_quoted(shared) + rest)
    tree = "|".join(branches)
    if words[0] == "":
        return f"(?:{tree})?"
    return f"(?:{tree})" if len(branches) > 1 else tree


def _quoted(text: str) -> str:
    """Java regex that matches exactly ``text``."""
    return "".join("\\" + c if c.isascii() and not c.isalnum() else c for c in text)


def remove_stop_words_boundary(lines: DataFrame, keys: Sequence[str], stop_words: Sequence[str],
                               min_length: int = 3, text: str = "text",
                               settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Boundary mode: blank out stop words inside the cleaned line, then split.

    Unlike token mode this also removes a stop word glued to a character that
    cleaning keeps, so ``the—end`` gives ``—end``.  Positions number the
    remaining tokens of at least ``min_length`` code points from 1.
    """
    body = clean_text(text, settings)
    pattern = boundary_stop_pattern(stop_words)
    if pattern is not None:
        body = F.regexp_replace(body, pattern, " ")
    pieces = F.filter(
        F.split(body, TOKEN_SPLIT_REGEX), lambda x: F.length(x) >= F.lit(int(min_length))
    )
    return lines.select(*keys, F.posexplode(pieces).alias("pos", "word")).select(
        *keys, (F.col("pos") + 1).cast("bigint").alias("pos"), "word"
    )


def kept_words(lines: DataFrame, keys: Sequence[str] = (), text: str = "text",
               settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Every kept token as ``(*keys, word)``: cleaned, split, long enough, not a stop word.

    This is the hot path of every count: one ``translate`` turns each
    character that ends a token into a space, a single-character ``split``
    cuts the line and the filters run in the same generated code.
    """
    body = token_separators_to_space(text, settings)
    exploded = lines.select(*keys, F.explode(F.split(body, " ")).alias("word"))
    cond = min_length_filter(F.col("word"), settings.min_length) & stop_word_filter(
        F.col("word"), settings.stop_words
    )
    return exploded.where(cond)


def kept_positioned_words(lines: DataFrame, keys: Sequence[str], text: str = "text",
                          settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Kept tokens with their position among all tokens of the line."""
    toks = tokenize(lines, keys, text, settings)
    cond = min_length_filter(F.col("word"), settings.min_length) & stop_word_filter(
        F.col("word"), settings.stop_words
    )
    return toks.where(cond)


def neighbouring_words(lines: DataFrame, text: str = "text",
                       settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """``(first, second)`` for every two kept tokens that follow each other in a line."""
    pieces = F.filter(F.split(clean_text(text, settings), TOKEN_SPLIT_REGEX), lambda x: x != F.lit(""))
    tokens = lines.select(pieces.alias("tokens"))
    pairs = F.arrays_zip(F.col("tokens").alias("first"), F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(0))).alias("second"))
    found = tokens.select(F.inline(pairs)).where(F.col("second").isNotNull())
    for side in ("first", "second"):
        found = found.where(min_length_filter(F.col(side), settings.min_length)
                            & stop_word_filter(F.col(side), settings.stop_words))
    return found


def split_lines(docs: DataFrame, text: str = "text", out: str = "text") -> DataFrame:
    """One row per line of a multi-line text column (LF, CRLF or lone CR end a line),
    so that patterns with ``^`` and ``$`` see one line at a time."""
    others = [c for c in docs.columns if c != text]
    return docs.select(*others, F.explode(F.split(F.col(text), "\r\n|\r|\n")).alias(out))
