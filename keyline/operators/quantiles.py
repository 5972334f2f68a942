"""Quantiles from summaries that can be stored and merged.

A summary is a KLL sketch of the values, of at most some 50 KB whatever their number. Merging the
summaries of parts gives a summary of the whole, so quantiles over longer periods come from the
stored summaries of shorter ones without reading the values again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch. Its rank error is about 0.2 % of the values, also after merging; up to this
# many values are kept as they are.
SKETCH_SIZE = 2048


def summarise(values: DataFrame, by: Sequence[str], value: str, *, size: int = SKETCH_SIZE) -> DataFrame:
    """``*by, n, sketch`` per group of a 64-bit ``value`` column; NULL values are left out."""
    known = values.where(F.col(value).isNotNull())
    return known.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(value, size).alias("sketch"))


def merge_summaries(summaries: DataFrame, by: Sequence[str], *, size: int = SKETCH_SIZE) -> DataFrame:
    """``*by, n, sketch`` per coarser group, from the summaries of its parts."""
    return summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", size).alias("sketch"))


def read_quantiles(summaries: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """The summaries with one column per entry of ``shares``, in place of the sketch."""
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in shares.items()]
    return summaries.select(*[c for c in summaries.columns if c != "sketch"], *quantiles)
