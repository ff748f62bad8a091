"""Column functions that clean one line of text.

All of them are Spark built-in expressions (``lower``, ``translate``,
``regexp_replace``), so they run inside whole-stage code generation on the
executors and never call Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.settings import ASCII_DIGITS, ASCII_PUNCTUATION, TOKEN_SEPARATORS, CleaningSettings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text, case_sensitive: bool = False) -> Column:
    """Unicode lower-case of the text unless ``case_sensitive``; null stays null."""
    c = _col(text)
    return c if case_sensitive else F.lower(c)


def strip_punctuation(text) -> Column:
    """Each of the 32 ASCII punctuation characters becomes one space.

    A character-for-character ``translate`` keeps the length in code points and
    needs no regular expression.
    """
    return F.translate(_col(text), ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


def strip_digits(text) -> Column:
    """Each maximal run of ASCII digits becomes a single space."""
    return F.regexp_replace(_col(text), "[0-9]+", " ")


_REGEX_META = set(".[]{}()*+?^$|\\")


def literal_character(pattern: str) -> str | None:
    """The one character a Java regular expression matches literally, if it is
    that simple: an escaped non-alphanumeric character (``\\!``) or a single
    character without regex meaning (``a``, ``-``).  None otherwise."""
    if len(pattern) == 2 and pattern[0] == "\\" and not pattern[1].isalnum() and pattern[1].isascii():
        return pattern[1]
    if len(pattern) == 1 and pattern not in _REGEX_META:
        return pattern
    return None


def compile_patterns(patterns: Iterable[str]) -> list[tuple[str, str]]:
    """Plan the blanking of a pattern list as steps ``("translate", chars)`` or
    ``("regex", pattern)`` with the same result as applying the patterns one by
    one.

    Consecutive patterns that each match one literal character (other than a
    space, which is what matches become) replace that character by a space
    wherever it stands, whatever ran before; a run of them is therefore one
    character-for-character ``translate`` instead of one regex pass each.
    """
    steps: list[tuple[str, str]] = []
    for p in patterns:
        ch = literal_character(p)
        if ch is not None and ch != " ":
            if steps and steps[-1][0] == "translate":
                if ch not in steps[-1][1]:
                    steps[-1] = ("translate", steps[-1][1] + ch)
            else:
                steps.append(("translate", ch))
        else:
            steps.append(("regex", p))
    return steps


_SIMPLE_CLASS_RUN = re.compile(r"^\[((?:[0-9A-Za-z]-[0-9A-Za-z]|[0-9A-Za-z])+)\]\+$")


def class_run_characters(pattern: str) -> str | None:
    """The characters of a pattern like ``[0-9]+`` or ``[a-cx]+`` (a run of one
    plain character class), or None for any other pattern."""
    m = _SIMPLE_CLASS_RUN.match(pattern)
    if not m:
        return None
    body, chars, i = m.group(1), [], 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            lo, hi = body[i], body[i + 2]
            if ord(lo) > ord(hi):
                return None
            chars.extend(chr(c) for c in range(ord(lo), ord(hi) + 1))
            i += 3
        else:
            chars.append(body[i])
            i += 1
    return "".join(dict.fromkeys(chars))


def token_steps(patterns: Iterable[str]) -> list[tuple[str, str]]:
    """:func:`compile_patterns` for callers that only split the result into tokens.

    A run-of-class pattern after the last other regular expression (such as the
    usual trailing ``[0-9]+``) turns each run into one space; turning each of
    its characters into a space instead splits the text at the same places, so
    it joins the character ``translate``.
    """
    steps = compile_patterns(patterns)
    out: list[tuple[str, str]] = []
    for i, (kind, arg) in enumerate(steps):
        later_regex = any(k == "regex" for k, _ in steps[i + 1:])
        chars = class_run_characters(arg) if kind == "regex" and not later_regex else None
        if chars is not None and " " not in chars:
            kind, arg = "translate", chars
        if kind == "translate" and out and out[-1][0] == "translate":
            out[-1] = ("translate", out[-1][1] + "".join(c for c in arg if c not in out[-1][1]))
        else:
            out.append((kind, arg))
    return out


def _apply_steps(c: Column, steps: list[tuple[str, str]]) -> Column:
    for kind, arg in steps:
        if kind == "translate":
            c = F.translate(c, arg, " " * len(arg))
        else:
            # (?d): a final carriage return is part of the line, so "$" doesn't match before it
            c = F.regexp_replace(c, "(?d)" + arg, " ")
    return c


def strip_patterns(text, patterns: Iterable[str]) -> Column:
    """Blank out every match of each Java regular expression, in the order given.

    Each pattern sees the result of the previous one and the whole value as its
    subject, so ``^`` and ``$`` anchor at the start and end of the line.
    Runs of single-character patterns are fused (see :func:`compile_patterns`).
    """
    return _apply_steps(_col(text), compile_patterns(patterns))


def clean_text(text, settings: CleaningSettings) -> Column:
    """Full cleaning before splitting: case, user patterns, punctuation, digits.

    The order is fixed: folding first, then the user's patterns, then
    punctuation and digits.
    """
    c = fold_case(text, settings.case_sensitive)
    c = strip_patterns(c, settings.patterns)
    if settings.strip_punctuation:
        c = strip_punctuation(c)
    if settings.strip_digits:
        c = strip_digits(c)
    return c


def token_separators_to_space(text, settings: CleaningSettings) -> Column:
    """Cleaning fused for counting: every character that ends a token becomes a space.

    For counting kept tokens the number of spaces a run turns into does not
    matter, so punctuation, digits and the separators tab, LF, CR and form feed
    are all mapped to a space by one ``translate``; the result can then be split
    on a single space without a regular expression.
    """
    drop = TOKEN_SEPARATORS[1:]
    if settings.strip_punctuation:
        drop += ASCII_PUNCTUATION
    if settings.strip_digits:
        drop += ASCII_DIGITS
    steps = token_steps(settings.patterns)
    if steps and steps[-1][0] == "translate":
        steps[-1] = ("translate", steps[-1][1] + "".join(ch for ch in drop if ch not in steps[-1][1]))
    else:
        steps.append(("translate", drop))
    return _apply_steps(fold_case(text, settings.case_sensitive), steps)


def is_blank(entry) -> Column:
    """True for an empty value or one made only of spaces and tabs."""
    return F.regexp_replace(_col(entry), "[ \t]", "") == F.lit("")
