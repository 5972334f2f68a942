"""Keyed running results maintained by Structured Streaming.

``RunningAggregate`` keeps an aggregate per key current while rows arrive. Spark holds the
per-key state in its state store and, in update mode, emits the keys a micro-batch changed.
Each micro-batch's changes are written as entry ``<id>`` of a commit log below
``<table>/changes`` (a new folder, committed by a marker), so a batch replayed after a failure
commits the same rows again under the same number and readers take one copy. The current
table is the newest change of every key. The checkpoint folder holds offsets and
state; a restarted query resumes from the last committed batch.

Appending jobs (new distinct lines, joined pairs, ingested files) use the file sink, whose
metadata log makes every micro-batch's files visible exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyline.operators.aggregates import HELLO_TERM, checked_sum, contains_count
from keyline.operators.parsing import (TRAFFIC_FIELDS, TRAFFIC_MIN_FIELDS, explode_tokens, parse_edges, parse_fields,
                                       parse_int_pairs, parse_traffic)
from keyline.streaming.commits import CommitLog

# State partitions per join key of the streaming path join.
STREAM_JOIN_SALTS = 8

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, *,
                files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of the files that land in the folder ``path``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class RunningAggregate:
    """An aggregate per key kept current as rows arrive, stored below ``table``."""

    def __init__(self, table: str, keys: Sequence[str]):
        self.table = table.rstrip("/")
        self.keys = list(keys)
        self.schema: T.StructType | None = None

    def _changes(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.table}/changes")

    def _snapshots(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.table}/snapshots")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        log = self._changes(batch.sparkSession)
        target = log.attempt(batch_id)
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(target)
        log.commit(target)

    def start(self, updates: DataFrame, checkpoint: str, *, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Run the streaming aggregate ``updates`` (a grouped streaming DataFrame)."""
        self.schema = updates.schema
        writer = updates.writeStream.outputMode("update").foreachBatch(self._write_batch)
        return _start(writer, checkpoint, available_now, processing_time)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current value of every key: its newest change, starting from the latest snapshot."""
        snapshot = self._snapshots(spark).latest()
        upto = snapshot[0] if snapshot else -1
        batches = self._changes(spark).committed()
        parts = []
        if snapshot:
            parts.append(spark.read.parquet(snapshot[1]).withColumn("batch", F.lit(upto).cast("long")))
        newer = [batches[n] for n in sorted(batches) if n > upto]
        if newer:
            parts.append(spark.read.parquet(*newer))
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(f"no batch has been written to {self.table} yet")
            return spark.createDataFrame([], self.schema)
        changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in changes.columns if c not in self.keys and c != "batch"]
        latest = F.max_by(F.struct(*values), F.col("batch")).alias("__v")
        grouped = changes.groupBy(*self.keys).agg(latest) if self.keys else changes.agg(latest)
        return grouped.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int:
        """Write the current values as a snapshot of all batches so far and return its batch.

        Later reads start from the newest snapshot and only scan the batches after it. The
        snapshot counts once committed, so an interrupted compaction is ignored.
        """
        upto = max(self._changes(spark).committed())
        log = self._snapshots(spark)
        target = log.attempt(upto)
        self.read(spark).write.parquet(target)
        log.commit(target)
        return int(upto)


def word_counts(lines: DataFrame) -> DataFrame:
    """Streaming word counts: ``word, count``."""
    return explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def max_values(lines: DataFrame) -> DataFrame:
    """Streaming largest value per key over ``k<TAB>v`` lines: ``k, v``."""
    return parse_int_pairs(lines).groupBy("k").agg(F.max("v").alias("v"))


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Streaming per-phone totals over access-log lines: ``phone, t1..t4``."""
    parsed = parse_traffic(lines)
    return parsed.groupBy("phone").agg(*[checked_sum(c).alias(c) for c in ("t1", "t2", "t3", "t4")])


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Streaming totals per UTC hour of the traffic: ``hour, phones, t1..t4, latest``.

    ``phones`` counts distinct phones and ``latest`` is the last event time in the hour. Lines may
    arrive in any order and however late: there is no watermark, and each line counts in the hour of
    its event time. The state holds one entry per hour and phone, to tell which phones are new.
    """
    counters = ("t1", "t2", "t3", "t4")
    timed = parse_fields(lines, {"ms": (0, "millis"), **TRAFFIC_FIELDS}, min_fields=TRAFFIC_MIN_FIELDS) \
        .withColumn("hour", F.timestamp_millis(F.col("ms") - F.pmod("ms", F.lit(3_600_000))))
    pairs = timed.select("hour", "phone")
    # Dropping repeats within each batch of rows first keeps a busy phone from filling one task.
    new_phones = pairs.mapInArrow(_distinct_in_batch, pairs.schema).dropDuplicates(["hour", "phone"])
    none = F.lit(None).cast("bigint")
    both = timed.select("hour", none.alias("new"), *counters, "ms").unionByName(
        new_phones.select("hour", F.lit(1).cast("bigint").alias("new"), *[none.alias(c) for c in counters], none.alias("ms")))
    return both.groupBy("hour").agg(F.sum("new").alias("phones"), *[checked_sum(c).alias(c) for c in counters],
                                    F.max("ms").alias("latest"))


def published_hours(hours: DataFrame) -> DataFrame:
    """The hours of ``hourly_totals`` that event time has moved past; later lines still correct them."""
    reached = hours.agg(F.timestamp_millis(F.max("latest"))).scalar()
    return hours.where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= reached).drop("latest")


def term_counter(lines: DataFrame, term: str = HELLO_TERM) -> DataFrame:
    """Streaming number of lines holding ``term``: one row, ``lines``."""
    return lines.agg(contains_count(F.col("line"), term).cast("bigint").alias("lines"))


def append_to(df: DataFrame, table: str, checkpoint: str, *, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Append the rows of a streaming DataFrame to the Parquet table ``table``."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", table)
    return _start(writer, checkpoint, available_now, processing_time)


def new_distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines never seen before in the stream (exact comparison), each once."""
    return lines.select("line").dropDuplicates(["line"])


def two_hop_pairs(lines_a: DataFrame, lines_b: DataFrame, *, salts: int = STREAM_JOIN_SALTS) -> DataFrame:
    """Grandchild-grandparent pairs from two reads of one stream of whitespace edge lines.

    A stream-stream inner join keeps every edge in state, so a path whose edges arrive in
    different micro-batches is emitted once, when its second edge arrives. Hot keys cannot be
    found ahead of a stream, so every key is salted: an edge on the child side (many children
    may share one parent) goes to one of ``salts`` state partitions by a hash of the line, and
    an edge on the parent side is kept in all of them. A founder's children are thereby spread
    over ``salts`` tasks at the cost of ``salts`` copies of the parent-side state.
    """
    a = parse_edges(lines_a, "whitespace").select(
        F.col("child").alias("grandchild"), F.col("parent").alias("mid"),
        F.pmod(F.xxhash64("child", "parent"), F.lit(salts)).cast("int").alias("salt_a"))
    b = parse_edges(lines_b, "whitespace").select(
        F.col("child").alias("mid_b"), F.col("parent").alias("grandparent"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt_b"))
    cond = (F.col("mid") == F.col("mid_b")) & (F.col("salt_a") == F.col("salt_b"))
    return a.join(b, cond, "inner").select("grandchild", "grandparent")


def watch_tree(spark: SparkSession, root: str, *, files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``path, modified, content`` for files landing anywhere below ``root``.

    ``path`` is relative to ``root``; hidden files and folders are left out by
    ``ingest_files``. Spark's file stream source records zero-length files as seen but gives
    no row for them, so empty files do not reach the stream.
    """
    from keyline.functions.text import relative_path
    from keyline.sources.text import root_path

    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = root_path(spark, root)
    return reader.load(root).select(relative_path(F.col("path"), base, encoded=False).alias("path"),
                                    F.col("modificationTime").alias("modified"), "content")


def ingest_files(files: DataFrame) -> DataFrame:
    """Visible files of a stream of ``path, modified, content``, with their length."""
    from keyline.sources.files import visible_files

    return visible_files(files)

