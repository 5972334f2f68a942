"""Approximate distinct counts and heavy hitters in bounded memory.

Both use Spark's own sketch aggregates: HyperLogLog++ registers and frequent-items summaries of
a fixed size. Each task folds its rows into one sketch, so only sketches reach the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct(column: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, as a double."""
    return F.approx_count_distinct(column, rsd=rsd).cast("double")


def heavy_hitters(items: DataFrame, item_col: str = "word", *, support: float = 0.001) -> DataFrame:
    """Items whose estimated frequency is at least ``support`` of all items.

    Returns ``item_col, count_estimate``. An estimate is never below the true count and exceeds
    it by at most 0.27 ``support`` of all items. So every item with that support is reported,
    and none below 0.73 of it. NULL items are not counted. ``support`` is at least 0.00001.
    """
    # The error is at most 3.5 / (tracked / 0.75) of all items. At most 1 / (0.73 support)
    # items can be reported, so the list of 2 / support leaves none out.
    top = F.call_function("approx_top_k", F.col(item_col), F.lit(ceil(2 / support)), F.lit(ceil(10 / support)))
    found = (items.where(F.col(item_col).isNotNull())
             .agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
             .select("total", F.inline("top")))
    return (found.where(F.col("count") >= F.lit(support) * F.col("total"))
            .select(F.col("item").alias(item_col), F.col("count").alias("count_estimate")))
