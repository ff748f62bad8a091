"""When lines joined and left the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.corpus import LINE_KEY
from wordloom.operators.joins import with_known_size


def line_lifetimes(lines: DataFrame, period: Callable[[str | Column], Column], end: int) -> DataFrame:
    """``(text, since, until)`` of every line that was in the corpus at the end of some period.

    ``period`` numbers the period of a timestamp.  A line counts from the period in which
    it was ingested up to, but without, the one in which the same line is delivered again
    or a newer version of its file arrives; ``end`` stands for never.
    """
    newer = Window.partitionBy("path").orderBy(F.desc("file_modified_at")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = with_known_size(
        lines.groupBy("path", "file_modified_at").agg(F.min("ingested_at").alias("since"))
        .select("path", "file_modified_at", period(F.min("since").over(newer)).alias("replaced"))
        .where("replaced is not null"))
    again = F.lead("ingested_at").over(Window.partitionBy(*LINE_KEY).orderBy("ingested_at", "line_id"))
    return (lines.select(*LINE_KEY, "text", period("ingested_at").alias("since"), period(again).alias("again"))
            .join(replaced, ["path", "file_modified_at"], "left")
            .select("text", "since", F.least("again", "replaced", F.lit(end)).alias("until")).where("since < until"))


def count_changes(words: DataFrame) -> DataFrame:
    """``(word, at, change)``: by how much each word's occurrences change in each period.

    ``words`` has a row ``(word, since, until)`` for every occurrence.
    """
    spans = words.groupBy("word", "since", "until").agg(F.count("*").alias("n"))
    ends = F.array(F.struct(F.col("since").alias("at"), F.col("n").alias("n")), F.struct(F.col("until").alias("at"), (-F.col("n")).alias("n")))
    return spans.select("word", F.inline(ends)).groupBy("word", "at").agg(F.sum("n").alias("change")).where("change != 0")
