"""Rule lists: stop words and skip patterns.

A lexicon is a DataFrame ``(list_name, kind, entry)`` where ``kind`` is
``stop_word`` or ``pattern``.  Lists are configuration, not data: the entries a
job uses are pulled to the driver (after a size check) and compiled into the
plan as literals, so every executor filters with an in-memory hash set or a
regular expression instead of a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.text import is_blank

STOP_WORD = "stop_word"
PATTERN = "pattern"

LEXICON_ROW_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("entry", T.StringType()),
    ]
)


class MissingListError(LookupError):
    """A rule list that a caller asked for does not exist."""


class InvalidPatternError(ValueError):
    """A pattern list holds an entry that is not a usable Java regular expression."""


def load_lexicon(entries: DataFrame, list_names: Sequence[str] | None = None) -> DataFrame:
    """Distinct usable entries per list: blank entries dropped, the rest kept as written.

    ``entries`` has at least ``list_name``, ``kind`` and ``entry``.  When
    ``list_names`` is given only those lists are returned, and a name with no
    rows raises :class:`MissingListError`.
    """
    df = entries.select("list_name", "kind", "entry")
    if list_names is not None:
        names = list(dict.fromkeys(list_names))
        df = df.where(F.col("list_name").isin(names))
        present = {r.list_name for r in df.select("list_name").distinct().collect()}
        missing = [n for n in names if n not in present]
        if missing:
            raise MissingListError(f"rule list(s) not found: {missing}")
    return df.where(F.col("entry").isNotNull() & ~is_blank("entry")).distinct()


def stop_words(entries: DataFrame, list_name: str) -> list[str]:
    """The non-blank stop words of a list, as written (no trimming or folding).

    Raises :class:`MissingListError` when the list has no ``stop_word`` rows.
    The list is read with one filtered scan.
    """
    df = entries.where((F.col("list_name") == list_name) & (F.col("kind") == STOP_WORD)).select("entry")
    rows = df.distinct().collect()
    if not rows:
        raise MissingListError(f"stop list {list_name!r} not found")
    return sorted(r.entry for r in rows if r.entry is not None and r.entry.strip(" \t") != "")


def pattern_entries(entries: DataFrame, list_name: str) -> list[tuple[int, str]]:
    """(line_no, entry) of a pattern list in line order, blank entries dropped,
    a repeated entry kept at its first line.  Raises when the list is missing."""
    df = entries.where((F.col("list_name") == list_name) & (F.col("kind") == PATTERN))
    rows = df.select("line_no", "entry").collect()
    if not rows:
        raise MissingListError(f"pattern list {list_name!r} not found")
    seen: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: (r.line_no, r.entry)):
        if r.entry is None or r.entry.strip(" \t") == "":
            continue
        seen.setdefault(r.entry, r.line_no)
    return sorted(((ln, e) for e, ln in seen.items()), key=lambda t: t[0])


def check_pattern(spark: SparkSession, pattern: str) -> str | None:
    """Why a Java regular expression cannot be used, or None when it can.

    The pattern is compiled by Spark itself (the same ``java.util.regex`` engine
    that later runs it) while it plans a constant expression over a one-row
    local relation, so no distributed job runs.
    """
    return check_patterns(spark, [pattern])[pattern]


# Findings depend only on the pattern text and the regex engine, so they are
# kept for the life of the process.
_PATTERN_FINDINGS: dict[str, str | None] = {}


def check_patterns(spark: SparkSession, patterns: Sequence[str]) -> dict[str, str | None]:
    """:func:`check_pattern` for many patterns, probing them together.

    All unchecked patterns are folded in one plan; only when that plan fails is
    the list split in halves to find the entries that do not compile.
    """
    distinct = [p for p in dict.fromkeys(patterns) if p not in _PATTERN_FINDINGS]
    out: dict[str, str | None] = {}

    def probe(group: list[str]) -> None:
        if not group:
            return
        try:
            # a one-row local relation: the constant expressions are folded while
            # planning and the row is produced on the driver, with no job
            row = spark.createDataFrame([(0,)], "x int").select(
                *[F.lit("").rlike(p).alias(f"m{i}") for i, p in enumerate(group)]
            ).collect()[0]
        except Exception as exc:  # Spark raises its own error class for bad regexes
            if len(group) > 1:
                mid = len(group) // 2
                probe(group[:mid])
                probe(group[mid:])
                return
            text = str(exc).strip()
            out[group[0]] = "does not compile: " + (text.splitlines()[0] if text else type(exc).__name__)
            return
        for i, p in enumerate(group):
            out[p] = "matches the empty string" if row[i] else None

    probe(distinct)
    _PATTERN_FINDINGS.update(out)
    return {p: _PATTERN_FINDINGS[p] for p in patterns}


def usable_patterns(
    spark: SparkSession, entries: DataFrame, list_name: str, report: list | None = None
) -> list[str]:
    """The usable patterns of a list in line order: not blank, compiling as Java
    regular expressions and unable to match the empty string; repeats once.

    Unusable entries are appended to ``report`` as ``(line_no, entry, reason)``
    so that callers can show them instead of dropping them silently.
    """
    listed = pattern_entries(entries, list_name)
    findings = check_patterns(spark, [e for _, e in listed])
    out = []
    for line_no, entry in listed:
        why = findings[entry]
        if why is None:
            out.append(entry)
        elif report is not None:
            report.append((line_no, entry, why))
    return out


def strict_patterns(spark: SparkSession, entries: DataFrame, list_name: str) -> list[str]:
    """All non-blank patterns of a list in line order; any entry that does not
    compile raises :class:`InvalidPatternError` (used where a bad rule must stop
    a run before the corpus is read)."""
    listed = pattern_entries(entries, list_name)
    findings = check_patterns(spark, [e for _, e in listed])
    for line_no, entry in listed:
        why = findings[entry]
        if why is not None and why.startswith("does not compile"):
            raise InvalidPatternError(f"pattern list {list_name!r} line {line_no}: {entry!r} {why}")
    return [e for _, e in listed]


def lexicon_from_lists(spark: SparkSession, lists: Iterable[tuple[str, str, Iterable[str]]]) -> DataFrame:
    """Build a lexicon DataFrame from in-memory lists ``(list_name, kind, entries)``."""
    rows = [(name, kind, e) for name, kind, es in lists for e in es]
    return spark.createDataFrame(rows, LEXICON_ROW_SCHEMA)
