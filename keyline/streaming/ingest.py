"""Load the files of a folder tree into a table, each visible file exactly once.

``TreeIngest.run_once`` lists the tree (metadata only), keeps the visible files whose paths
the ledger has not recorded, reads only those files' bytes, and writes them with the updated
ledger as the next numbered run of a commit log. Readers see only committed runs, so an
interrupted pass leaves nothing visible and the next pass writes the run again into a new
folder.
Unlike Spark's file stream source this also loads empty files, which file scans skip.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions.text import has_hidden_segment, relative_path
from keyline.sources.files import list_files
from keyline.sources.text import root_path
from keyline.streaming.commits import CommitLog

LEDGER_SCHEMA = T.StructType([T.StructField("path", T.StringType(), False)])
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

# Characters that Hadoop path globbing would interpret; they are escaped in explicit paths.
_GLOB = re.compile(r"([\\\[\]{}*?])")


class TreeIngest:
    """Visible files below ``root`` appended to the table at ``table``, each file once."""

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table.rstrip("/")
        self.log = CommitLog(spark, f"{self.table}/runs")

    def version(self) -> int:
        """The number of committed passes that added files."""
        latest = self.log.latest()
        return latest[0] if latest else 0

    def loaded_paths(self) -> DataFrame:
        latest = self.log.latest()
        if latest is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.parquet(f"{latest[1]}/ledger")

    def read(self) -> DataFrame:
        """``path, modified, length, content`` of every file loaded by committed passes."""
        runs = self.log.committed()
        if not runs:
            return self.spark.createDataFrame([], FILE_SCHEMA)
        return self.spark.read.parquet(*[f"{runs[n]}/rows" for n in sorted(runs)])

    def run_once(self) -> int:
        """Load the visible files not loaded before; returns how many were added."""
        version = self.version()
        done = self.loaded_paths()
        listing = list_files(self.spark, self.root).where(~has_hidden_segment("path"))
        new = listing.join(done, "path", "left_anti").checkpoint()
        added = new.count()
        if added == 0:
            return 0
        empty = (new.where(F.col("length") == 0)
                 .select("path", "modified", "length", F.lit(b"").cast("binary").alias("content")))
        # The names of the new non-empty files are the only listing that reaches the reader.
        wanted = [self.root + "/" + _GLOB.sub(r"\\\1", r.path)
                  for r in new.where(F.col("length") > 0).select("path").collect()]
        rows = empty
        if wanted:
            base = root_path(self.spark, self.root)
            loaded = (self.spark.read.format("binaryFile").load(wanted)
                      .select(relative_path(F.col("path"), base, encoded=False).alias("path"),
                              F.col("modificationTime").alias("modified"), "length", "content"))
            rows = loaded.unionByName(empty)
        target = self.log.attempt(version + 1)
        rows.write.parquet(f"{target}/rows")
        done.unionByName(new.select("path")).write.parquet(f"{target}/ledger")
        self.log.commit(target)
        return added
