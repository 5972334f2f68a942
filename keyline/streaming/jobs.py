"""Streaming jobs from a landing folder to a result table, resumable from a checkpoint.

Each job watches ``source`` (text files, or Parquet files with a ``line`` column), keeps its
result below ``table`` and its progress in ``checkpoint``. With ``once`` the job processes
everything that has landed and stops (run it again later to continue); otherwise it keeps
running with the given trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyline.streaming import running
from keyline.streaming.incremental import TotalsTable


def landed_lines(spark: SparkSession, source: str, input_format: str = "text", *,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``line`` rows from the files landing in ``source``."""
    if input_format == "text":
        reader = spark.readStream.format("text")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(source).select(F.col("value").alias("line"))
    if input_format == "parquet":
        return running.read_stream(spark, source, running.LINE_SCHEMA, files_per_batch=files_per_batch)
    raise ValueError(f"unknown input format {input_format!r}")


def _aggregate(spark, updates, keys, table, checkpoint, once, interval):
    result = running.RunningAggregate(table, keys)
    query = result.start(updates, checkpoint, available_now=once,
                         processing_time=None if once else interval)
    if once:
        query.awaitTermination()
    return query


def _append(df, table, checkpoint, once, interval):
    query = running.append_to(df, table, checkpoint, available_now=once,
                              processing_time=None if once else interval)
    if once:
        query.awaitTermination()
    return query


def word_count_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Running ``word, count`` over landing text lines."""
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _aggregate(spark, running.word_counts(lines), ["word"], table, checkpoint, once, interval)


def hello_counter_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        term: str = "hello", input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Running number of landing lines that contain ``term``."""
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _aggregate(spark, running.term_counter(lines, term), [], table, checkpoint, once, interval)


def max_value_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Running largest value per key over landing ``k<TAB>v`` lines."""
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _aggregate(spark, running.max_values(lines), ["k"], table, checkpoint, once, interval)


def traffic_totals_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Running per-phone totals over landing access-log lines (late lines count too)."""
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _aggregate(spark, running.traffic_totals(lines), ["phone"], table, checkpoint, once, interval)


def hourly_totals_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Running totals and distinct phones per hour of the traffic, late lines included.

    Read the hours that are over with ``running.published_hours``.
    """
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _aggregate(spark, running.hourly_totals(lines), ["hour"], table, checkpoint, once, interval)


def distinct_lines_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Append each landing line to ``table`` the first time its exact value is seen."""
    lines = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _append(running.new_distinct_lines(lines), table, checkpoint, once, interval)


def grandparents_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
        input_format: str = "text", files_per_batch: int | None = None,
        once: bool = True, interval: str = "1 minute"):
    """Append grandchild-grandparent pairs as whitespace edge lines land."""
    a = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    b = landed_lines(spark, source, input_format, files_per_batch=files_per_batch)
    return _append(running.two_hop_pairs(a, b), table, checkpoint, once, interval)


def file_ingest_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                           once: bool = True, interval: str = "1 minute"):
    """Append each visible non-empty file landing below ``source`` to ``table`` once."""
    files = running.ingest_files(running.watch_tree(spark, source))
    return _append(files, table, checkpoint, once, interval)


def listing_ingest_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                              schema: StructType, files_per_batch: int | None = None,
                              once: bool = True, interval: str = "1 minute"):
    """Append the visible files of a landing stream of listings (``path, modified, content``
    Parquet rows, as ``load_files`` produces) to ``table``, each listed file once."""
    listings = running.read_stream(spark, source, schema, files_per_batch=files_per_batch)
    return _append(running.ingest_files(listings), table, checkpoint, once, interval)


def traffic_merge_job(spark: SparkSession, source: str, table: str) -> bool:
    """Merge a delivered batch (Parquet ``log_file, line``) into the per-phone totals table."""
    return TotalsTable(spark, table).merge(spark.read.parquet(source).select("log_file", "line"))
