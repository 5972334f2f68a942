"""A per-phone totals table that merges delivered log files exactly once.

The table lives below one folder as numbered versions in a commit log: version ``n`` holds
``totals`` (one row per phone) and ``files`` (every log file merged so far), written into a new
folder and counted only once its marker exists. A merge:

1. drops the lines of log files that the current version has already merged,
2. sums the remaining lines per phone (a malformed line fails here, before anything is written),
3. adds those sums to the current totals with a full outer join on phone, and
4. writes the next version and then its marker.

Totals are stored bucketed by phone (the folder name records the bucket count). A merge
registers the previous version under a unique name in the session catalog, so Spark reads it
bucket by bucket: only the batch's sums are shuffled, never the totals, and the join output
is written into the same buckets. The catalog entries are dropped when the merge ends; the
files stay.

A merge that fails or is interrupted leaves no marker, so readers keep the previous version and
the next merge writes that version again into a new folder; nothing is overwritten or deleted. Re-delivering a merged file adds nothing. Each
version is a written table, so a long series of merges does not build up lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.aggregates import checked_sum
from keyline.operators.parsing import parse_traffic
from keyline.streaming.commits import CommitLog

COUNTERS = ("t1", "t2", "t3", "t4")

TOTALS_SCHEMA = T.StructType([T.StructField("phone", T.StringType(), True)]
                             + [T.StructField(c, T.LongType(), True) for c in COUNTERS])
FILES_SCHEMA = T.StructType([T.StructField("log_file", T.StringType(), True)])


def _table_name() -> str:
    return f"keyline_totals_{uuid.uuid4().hex}"


def checked_add(left: str, right: str) -> Column:
    """``left + right`` treating NULL as 0; a result outside 64 bits fails the job."""
    total = F.try_add(F.coalesce(F.col(left), F.lit(0).cast("bigint")),
                      F.coalesce(F.col(right), F.lit(0).cast("bigint")))
    return F.when(total.isNull(), F.raise_error(F.lit(f"total of {left} outside 64 bits")).cast("bigint")) \
        .otherwise(total)


class TotalsTable:
    """Per-phone traffic totals kept current by merging batches of delivered log lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The newest committed version, 0 when nothing was merged yet."""
        latest = self.log.latest()
        return latest[0] if latest else 0

    def _current(self) -> tuple[int, str | None]:
        latest = self.log.latest()
        return latest if latest else (0, None)

    def totals(self) -> DataFrame:
        """The current ``phone, t1..t4`` table."""
        return self._totals(self._current()[1])

    def merged_files(self) -> DataFrame:
        """The log files merged so far."""
        return self._files(self._current()[1])

    def _totals_dir(self, folder: str) -> tuple[str, int]:
        """The totals folder of a version and its bucket count."""
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("totals-b"):
                return status.getPath().toString(), int(name[len("totals-b"):])
        raise FileNotFoundError(f"no totals below {folder}")

    def _totals(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.parquet(self._totals_dir(folder)[0])

    def _files(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.parquet(f"{folder}/files")

    def merge(self, batch: DataFrame) -> bool:
        """Merge a batch of ``log_file, line`` rows; returns False when it held no new file."""
        version, folder = self._current()
        done = self._files(folder)
        new_files = batch.select("log_file").distinct().join(done, "log_file", "left_anti")
        if new_files.isEmpty():
            return False
        fresh = batch.join(new_files, "log_file", "left_semi")
        sums = parse_traffic(fresh).groupBy("phone").agg(*[checked_sum(c).alias(c) for c in COUNTERS])
        registered = []
        try:
            if folder is None:
                buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                merged = sums
            else:
                location, buckets = self._totals_dir(folder)
                old = self.spark.table(self._register(location, buckets, registered))
                merged = old.join(sums.select("phone", *[F.col(c).alias(f"__new_{c}") for c in COUNTERS]),
                                  "phone", "full_outer")
                merged = merged.select("phone", *[checked_add(c, f"__new_{c}").alias(c) for c in COUNTERS])
            target = self.log.attempt(version + 1)
            name = _table_name()
            registered.append(name)
            (merged.write.format("parquet").bucketBy(buckets, "phone")
             .option("path", f"{target}/totals-b{buckets}").saveAsTable(name))
        finally:
            for name in registered:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        done.unionByName(new_files).write.parquet(f"{target}/files")
        self.log.commit(target)
        return True

    def _register(self, location: str, buckets: int, registered: list[str]) -> str:
        name = _table_name()
        registered.append(name)
        columns = ", ".join(["phone STRING"] + [f"{c} BIGINT" for c in COUNTERS])
        quoted = location.replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                       f"CLUSTERED BY (phone) INTO {buckets} BUCKETS LOCATION '{quoted}'")
        return name
