"""Writing results as delimited text.

The text writer writes each value exactly as given: no quoting, escaping or trimming (the
CSV writer would quote, escape and trim). Values must not contain the separator or a line
end. NULL is written as an empty field. Ordered output uses a range exchange, so the part
files, taken in name order, hold the rows in order; this is the only global sort a job does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited(columns: Sequence[str], sep: str = "\t") -> Column:
    """One text value per row: the columns as text, NULL as empty, joined by ``sep``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None, *,
                    sep: str = "\t", order_by: Sequence[str] | None = None,
                    header: Sequence[str] | None = None, compression: str | None = None) -> None:
    """Write ``columns`` as ``sep``-joined text lines to the folder ``path``.

    ``order_by`` sorts globally (the sort columns need not be written). ``header`` writes
    one header line before all rows, on the first line of the first part, even when there
    are no rows. ``compression`` is a Hadoop codec name such as ``gzip``. The write fails if
    ``path`` exists; nothing is ever overwritten.
    """
    columns = list(columns or df.columns)
    order_by = list(order_by or [])
    data = df.select(F.lit(1).alias("__h"), *order_by, delimited(columns, sep).alias("value"))
    if header is not None:
        spark = df.sparkSession
        types = dict(df.dtypes)
        head = spark.range(1).select(
            F.lit(0).alias("__h"), *[F.lit(None).cast(types[c]).alias(c) for c in order_by],
            F.lit(sep.join(header)).alias("value"))
        data = head.unionByName(data)
        out = data.orderBy("__h", *order_by).select("value")
    elif order_by:
        out = data.orderBy(*order_by).select("value")
    else:
        out = data.select("value")
    writer = out.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_routed(df: DataFrame, path: str, bucket: Column | str, order_by: Sequence[str],
                 columns: Sequence[str], *, sep: str = "\t", parallelism: int | None = None) -> None:
    """Write each row under ``path/bucket=<b>/``, rows of each bucket in ``order_by`` order.

    Rows are range-partitioned on ``(bucket, *order_by)`` so any number of tasks writes
    every bucket in order; only non-empty buckets get a folder. Fails if ``path`` exists.
    """
    bucket_col = F.col(bucket) if isinstance(bucket, str) else bucket
    staged = df.select(bucket_col.alias("bucket"), *order_by, delimited(columns, sep).alias("value"))
    keys = ["bucket", *order_by]
    ranged = (staged.repartitionByRange(parallelism, *keys) if parallelism
              else staged.repartitionByRange(*keys))
    (ranged.sortWithinPartitions(*keys).select("bucket", "value")
     .write.mode("errorifexists").partitionBy("bucket").text(path))

