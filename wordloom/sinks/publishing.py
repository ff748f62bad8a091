"""Outputs that readers see all at once.

A run writes its outputs into a folder of its own.  Only when all of them are complete is
the folder entered into the list of published ones, by adding a single small file.  So
readers see the earlier outputs or the new ones and never a mix, and a run that stops
halfway changes nothing for them.  Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "number long, folder string, note string, published_at timestamp"


class NothingPublishedError(LookupError):
    """No run has published its outputs yet."""


def new_folder(root: str) -> str:
    """A folder for the outputs of one run."""
    return f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}"


def published(spark: SparkSession, root: str) -> DataFrame:
    """All published folders, with their number from 1 and the note that a run left."""
    try:
        return spark.read.schema(_LIST).parquet(f"{root.rstrip('/')}/published")
    except AnalysisException:
        return spark.createDataFrame([], _LIST)


def publish(spark: SparkSession, root: str, folder: str, note: str | None = None) -> None:
    """Make the outputs in ``folder`` the current ones.

    Runs of one root have to publish one after another; of two with the same number, the
    later time counts.
    """
    number = (published(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    entry = spark.createDataFrame([(number, folder, note)], "number long, folder string, note string")
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder published last."""
    last = published(spark, root).orderBy(F.desc("number"), F.desc("published_at"), "folder").first()
    if last is None:
        raise NothingPublishedError(f"nothing is published in {root!r}")
    return last["folder"]
