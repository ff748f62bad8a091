"""Writers for ranked reports and counts.

Report lines look like ``1: thou, 5589``: the rank, ``': '``, the word, a
separator (``', '`` by default) and the count.  Files are UTF-8 with LF line
ends, written through Spark's commit protocol, so a failed write never leaves a
half-written report and a rerun replaces the previous output.
"""

from __future__ import annotations

import gzip
import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Codecs of text files that Spark writes and reads without native libraries.
SUPPORTED_CODECS = (None, "gzip", "bzip2", "deflate", "lz4", "snappy")


def check_codec(compression: str | None) -> str:
    if compression not in SUPPORTED_CODECS:
        raise ValueError(f"unsupported compression {compression!r}; use one of {SUPPORTED_CODECS}")
    return compression or "none"


def report_line(rank="rank", word="word", cnt="cnt", sep: str | Column = ", ") -> Column:
    """``rank: word<sep>cnt`` as one string column."""
    sep_col = sep if isinstance(sep, Column) else F.lit(sep)
    return F.concat(
        F.col(rank).cast("string"), F.lit(": "), F.col(word), sep_col, F.col(cnt).cast("string")
    )


def write_ranked(ranked: DataFrame, path: str, sep: str = ", ", compression: str | None = None) -> None:
    """Write a ranked list as exactly one text file in rank order.

    A ranked list is a top-k result (at most k rows), so gathering it into one
    partition is bounded by k.
    """
    codec = check_codec(compression)
    lines = ranked.select("rank", report_line(sep=sep).alias("value"))
    (
        lines.repartition(1)
        .sortWithinPartitions("rank")
        .select("value")
        .write.mode("overwrite")
        .option("compression", codec)
        .option("lineSep", "\n")
        .text(path)
    )


def _group_folder(key: str, value: str | None) -> str:
    """The folder of a group, named as Spark names and reads partitions."""
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "")
    return f"{key}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _write_local_groups(lines: DataFrame, key: str, folder: str, zipped: bool) -> None:
    """Write the sorted ``(key, value)`` rows of each group to a file below the local ``folder``.

    Each task writes into a folder of its own.  Only those of tasks that ended well are
    emptied into ``folder``, once all of them have.
    """
    unfinished = f"{folder}/_unfinished-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = f"{unfinished}/{uuid.uuid4().hex}"
        os.makedirs(own)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for value, group in groupby(rows, itemgetter(0)):
            name = f"{own}/{_group_folder(key, value)}"
            os.makedirs(name, exist_ok=True)  # null and empty names share a folder
            with (gzip.open(f"{name}/part-0.txt.gz", "ab") if zipped else open(f"{name}/part-0.txt", "ab")) as file:
                file.write("".join(f"{line}\n" for _, line in group if line is not None).encode())
        yield pa.RecordBatch.from_pydict({"folder": [own]})

    os.makedirs(unfinished)
    try:
        for row in lines.mapInArrow(write, "folder string").collect():
            for name in os.listdir(row["folder"]):
                os.rename(f"{row['folder']}/{name}", f"{folder}/{name}")
    finally:
        shutil.rmtree(unfinished, ignore_errors=True)


def write_ranked_by(ranked: DataFrame, key: str, path: str, sep: str | Column = ", ",
                    compression: str | None = None) -> None:
    """Write each group's ranked list to its own file under ``path/<key>=<value>/``.

    Rows are hash-partitioned by the group and sorted by (group, rank) inside
    each task, so every group's file is written in rank order by one task.  A
    group holds at most k rows.

    On a file system of the machine, plain and gzip files are written by Python: Hadoop
    starts several processes there for each file, to set its permissions.
    """
    codec = check_codec(compression)
    lines = ranked.select(key, "rank", report_line(sep=sep).alias("value")).repartition(key).sortWithinPartitions(key, "rank").select(key, "value")

    def write(rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("compression", codec).option("lineSep", "\n").partitionBy(key).text(path)

    context = ranked.sparkSession.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    if target.getScheme() == "file" and compression in (None, "gzip"):
        write(lines.limit(0))  # replaces earlier reports
        _write_local_groups(lines, key, target.getPath(), compression == "gzip")
    else:
        write(lines)


def write_counts(counts: DataFrame, path: str, word: str = "word", cnt: str = "cnt") -> None:
    """Write all counts as ``word<TAB>cnt`` lines, one folder of text files."""
    line = F.concat(F.col(word), F.lit("\t"), F.col(cnt).cast("string"))
    counts.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_counts_table(counts: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Persist counts as a typed Parquet table (replacing what was there)."""
    writer = counts.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
