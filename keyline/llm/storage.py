"""Intermediate tables in the shared folder, and row numbers over distributed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared file system and read back.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, order: list[Column], column: str = "number") -> DataFrame:
    """``df`` with each row's 0-based place in a global order, without one task for all rows.

    Rows are range-partitioned and numbered within their partition; the row counts of the
    partitions, one small row each, are then summed up.
    """
    placed = stored(df.orderBy(*order).withColumn(column, F.monotonically_increasing_id()), column)
    part = F.shiftright(column, 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(column, F.col(column).bitwiseAND((1 << 33) - 1) + F.col("_before"))
            .drop("_part", "_before"))


# Bits of the table that stands for a set of keys: 16 MB, whatever the number of keys.
KEY_BITS = 1 << 27
BUCKET_BITS = 1 << 15


def possible_matches(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in ``keys``, so that a join has less to shuffle.

    A table of bits, one per hash of a key, goes to all tasks. Its size is fixed: more keys let more
    rows pass that have no match, but never lose one that has.
    """
    cell = F.xxhash64(key).bitwiseAND(F.lit(KEY_BITS - 1))
    bucket, bit = F.floor(cell / BUCKET_BITS), cell % BUCKET_BITS
    bits = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    return (df.withColumn("_bucket", bucket).join(F.broadcast(bits), "_bucket").where(is_set)
            .drop("_bucket", "_bits"))
