"""Table-level streaming queries: the ``corpus_lines`` table of a folder is read
as a stream (each Parquet file that lands there is new input), processed to
the end of what is available, and the resulting table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.plans.common import default_settings
from wordloom.settings import scratch_dir
from wordloom.streaming import lines as S


def _stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # the pattern fits one file, a folder of part files and files that arrive beside each other
    return S.line_stream(spark, f"{tables_dir.rstrip('/')}/corpus_lines*.parquet", max_files_per_trigger=max_files_per_trigger)


def streaming_line_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed lines, each line id once; malformed rows quarantined."""
    root = (out_dir or scratch_dir(spark, "line-ingest")).rstrip("/")
    q = S.start_line_ingest(_stream(spark, tables_dir), f"{root}/lines", f"{root}/quarantine", f"{root}/_checkpoint")
    q.awaitTermination()
    return S.read_ingested_lines(spark, f"{root}/lines")


def _running(spark: SparkSession, tables_dir: str, out_dir: str | None, report: bool) -> str:
    root = (out_dir or scratch_dir(spark, "running-counts")).rstrip("/")
    settings = default_settings(spark, tables_dir)
    q = S.start_running_counts(
        _stream(spark, tables_dir), settings, f"{root}/state", f"{root}/_checkpoint",
        report_dir=f"{root}/report" if report else None,
    )
    q.awaitTermination()
    return root


def streaming_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(word, cnt)`` of the corpus seen so far, newer file versions replacing older ones."""
    root = _running(spark, tables_dir, out_dir, report=False)
    return S.read_running_table(spark, f"{root}/state", "corpus_counts")


def streaming_work_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(work, word, cnt)`` of the corpus seen so far."""
    root = _running(spark, tables_dir, out_dir, report=False)
    return S.read_running_table(spark, f"{root}/state", "work_counts")


def streaming_top_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(rank, word, cnt)``: the top-100 report kept current while lines arrive."""
    root = _running(spark, tables_dir, out_dir, report=True)
    return S.read_running_table(spark, f"{root}/state", "top_terms").select("rank", "word", "cnt")


def windowed_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(window_start, word, cnt)``: kept-word counts per UTC day of ingestion."""
    root = (out_dir or scratch_dir(spark, "windowed-counts")).rstrip("/")
    settings = default_settings(spark, tables_dir)
    q = S.start_windowed_counts(_stream(spark, tables_dir), settings, f"{root}/updates", f"{root}/_checkpoint")
    q.awaitTermination()
    return S.read_windowed_counts(spark, f"{root}/updates")


def corpus_snapshot_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                           days_per_batch: int = 7) -> DataFrame:
    """The current-corpus table after applying all ingested lines in batches of
    whole UTC days (a week per batch by default; any batch size gives the same
    target)."""
    from wordloom.sources.tables import read_table
    from wordloom.streaming.snapshot import apply_in_day_batches

    target = (target_dir or scratch_dir(spark, "corpus-snapshot")).rstrip("/")
    return apply_in_day_batches(spark, read_table(spark, tables_dir, "corpus_lines"), target, days_per_batch)
