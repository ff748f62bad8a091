"""What each new version of a file removed and added, line by line.

Two neighbouring versions are compared through lines that stand in both.  Lines whose text
each version holds once come first: of those, the longest series in the same order in both
stays.  It parts the versions into gaps, and the texts that both sides of a gap hold are
compared again, occurrence by occurrence, until no gap has any left.

Scale notes: texts travel as hashes.  Line numbers and all other running totals are taken in
parts of a bounded number of lines, so one huge file spreads over all tasks.  Lines that
follow each other in both versions form a run; a single task per pair of versions sees only
its runs, whose number grows with the passages that moved, not with the file.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.corpus import one_per_line
from wordloom.operators.joins import with_known_size

PAIR = ["path", "at"]
PART_BYTES = 1 << 20
PART_LINES = 1 << 16


def running_total(rows: DataFrame, group: Sequence[str], position: str, value: Column, name: str, width: int) -> DataFrame:
    """``rows`` with the sum of ``value`` over their group up to their own ``position`` as ``name``.

    Positions are unique in a group.  They are dealt into parts of ``width``, and only the
    parts' sums meet in one task.
    """
    rows = rows.withColumn("_value", value.cast("long")).withColumn("_part", F.floor(F.col(position) / width))
    key = [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*key).agg(F.sum("_value").alias("_sum")).select(
        *key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*key).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(before, key).withColumn(name, F.col("_before") + F.sum("_value").over(within))
            .drop("_value", "_part", "_before"))


def numbered_versions(lines: DataFrame) -> DataFrame:
    """``(path, version, older, newer, line_no, text)`` of all files with two versions or more.

    ``older`` and ``newer`` are the times of the versions before and after, or null.
    """
    order = Window.partitionBy("path").orderBy("file_modified_at")
    versions = lines.select("path", "file_modified_at").distinct().select(
        "path", "file_modified_at", F.lag("file_modified_at").over(order).alias("older"),
        F.lead("file_modified_at").over(order).alias("newer")).where("older is not null or newer is not null")
    kept = one_per_line(lines.join(with_known_size(versions), ["path", "file_modified_at"]))
    return running_total(kept, ["path", "file_modified_at"], "byte_offset", F.lit(1), "line_no", PART_BYTES).select(
        "path", F.col("file_modified_at").alias("version"), "older", "newer", "line_no", "text")


def heaviest_rise(starts: Sequence[int], weights: Sequence[int]) -> list[int]:
    """Places of the rising series of distinct ``starts`` with the greatest total weight."""
    tops, totals, places = [], [], []  # per total that can be reached, the lowest start that ends it
    before = [-1] * len(starts)
    for place, (start, weight) in enumerate(zip(starts, weights, strict=True)):
        at = bisect_left(tops, start)
        if at:
            weight += totals[at - 1]
            before[place] = places[at - 1]
        end = at
        while end < len(tops) and totals[end] <= weight:
            end += 1
        tops[at:end], totals[at:end], places[at:end] = [start], [weight], [place]
    series, place = [], places[-1] if places else -1
    while place >= 0:
        series.append(place)
        place = before[place]
    return series[::-1]


def _in_order(anchors: DataFrame) -> DataFrame:
    """The most ``anchors`` (``old_no`` and ``new_no`` of equal lines) that keep their order."""
    ranked = running_total(anchors, PAIR, "old_no", F.lit(1), "old_rank", PART_LINES)
    ranked = running_total(ranked, PAIR, "new_no", F.lit(1), "new_rank", PART_LINES)
    order = Window.partitionBy(*PAIR, "part").orderBy("old_rank")
    follows = F.coalesce(F.col("new_rank") == F.lag("new_rank").over(order) + 1, F.lit(False))
    ranked = (ranked.withColumn("part", F.floor(F.col("old_rank") / PART_LINES)).withColumn("first", (~follows).cast("int"))
              .withColumn("run", F.sum("first").over(order)).checkpoint())
    runs = ranked.groupBy(*PAIR, "part", "run").agg(F.min("new_rank").alias("start"), F.count("*").alias("size"))

    def choose(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.sort_values(["part", "run"])
        chosen = heaviest_rise(runs["start"].tolist(), runs["size"].tolist())
        return runs.iloc[np.array(chosen, dtype=int)][[*PAIR, "part", "run"]]

    chosen = runs.groupBy(*PAIR).applyInPandas(choose, runs.select(*PAIR, "part", "run").schema)
    return ranked.join(chosen, [*PAIR, "part", "run"], "left_semi").select(*PAIR, "old_no", "new_no")


def _anchors(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Lines that are the only one with their ``key`` in the older and in the newer version."""
    return lines.groupBy(*PAIR, *key).agg(
        F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_old"),
        F.max(F.when(F.col("is_new"), F.col("line_no"))).alias("new_no"),
        F.max(F.when(~F.col("is_new"), F.col("line_no"))).alias("old_no")).where("n_new = 1 and n_old = 1")


def line_changes(versions: DataFrame) -> DataFrame:
    """``(path, file_modified_at, change, line_no, text)`` between neighbouring :func:`numbered_versions`.

    ``versions`` is read several times and should be a stored table.  Null texts are equal.
    """
    text = [F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit("text"), "text").alias("text_b")]
    sides = versions.where("older is not null").select("path", F.col("version").alias("at"), F.lit(True).alias("is_new"), "line_no", *text).union(
        versions.where("newer is not null").select("path", F.col("newer").alias("at"), F.lit(False), "line_no", *text))
    same_text, line = ["text_a", "text_b"], [*PAIR, "is_new", "line_no"]
    unmatched, anchors, matched = sides.withColumn("gap", F.lit(0).cast("long")), _anchors(sides, same_text), None
    while True:
        pairs = _in_order(anchors)
        found = pairs.select(*PAIR, F.lit(True).alias("is_new"), F.col("new_no").alias("line_no")).union(
            pairs.select(*PAIR, F.lit(False), "old_no")).withColumn("stays", F.lit(1)).checkpoint()
        matched = found if matched is None else matched.union(found)
        marked = unmatched.join(found, line, "left").fillna(0, ["stays"])
        rest = (running_total(marked, [*PAIR, "is_new"], "line_no", F.col("stays"), "passed", PART_LINES).where("stays = 0")
                .withColumn("gap", F.col("gap") + F.col("passed")).drop("stays", "passed").checkpoint())
        shared = rest.groupBy(*PAIR, "gap", *same_text).agg(F.count_if("is_new").alias("n_new"), F.count("*").alias("n")).where("0 < n_new and n_new < n")
        unmatched = rest.join(shared, [*PAIR, "gap", *same_text], "left_semi").checkpoint()
        if unmatched.isEmpty():
            break
        numbered = running_total(unmatched, [*PAIR, "gap", *same_text, "is_new"], "line_no", F.lit(1), "occurrence", PART_LINES)
        anchors = _anchors(numbered, ["gap", *same_text, "occurrence"])
    changed = with_known_size(sides.join(matched, line, "left_anti").select(*line))
    removed = versions.withColumn("at", F.col("newer")).join(changed.where("not is_new"), [*PAIR, "line_no"])
    added = versions.withColumn("at", F.col("version")).join(changed.where("is_new"), [*PAIR, "line_no"])
    return removed.union(added).select("path", F.col("at").alias("file_modified_at"),
                                       F.when(F.col("is_new"), "added").otherwise("removed").alias("change"), "line_no", "text")
