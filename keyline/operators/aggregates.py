"""Grouped aggregates, distinct rows and sorted sets.

Every aggregate here is algebraic (count, sum, max), so Spark plans a partial aggregate before
the shuffle and a final one after it. A key that holds a large share of the rows is therefore
reduced to one partial row per task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.parsing import explode_tokens

# The term the project's counter looks for, and the counter group it reports under.
HELLO_TERM = "hello"
COUNTER_GROUP = "Sensitive words"

# Phone numbers of exactly this many characters are routed to bucket 0, all others to 1.
MOBILE_LENGTH = 11


def word_count(lines: DataFrame, *, line_col: str = "line", sep: str = "\t",
               by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each separated word as ``[*by,] word, count``.

    Words are exact strings (no trimming, case folding or normalisation). ``by`` adds
    grouping columns, e.g. the file path for per-file counts.
    """
    words = explode_tokens(lines, line_col=line_col, sep=sep, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def exact_sum(column: str) -> Column:
    """Aggregate: the sum of a 64-bit ``column`` as a decimal, also where it leaves 64 bits.

    The upper and lower 32 bits of the values are added up as two longs and put together once
    per group, so rows cost no decimal arithmetic and their order does not matter. Both parts
    keep the sign of the value. A sum too large even for the parts fails the job.
    """
    half = F.lit(2 ** 32)
    high = F.try_sum(F.call_function("div", F.col(column), half))
    low = F.try_sum(F.col(column) % half)
    total = high.cast("decimal(20,0)") * half.cast("decimal(10,0)") + low.cast("decimal(20,0)")
    return F.when((F.count(column) > 0) & total.isNull(), _too_large(column)).otherwise(total)


def _too_large(column: str) -> Column:
    return F.raise_error(F.lit(f"sum of {column} outside 64 bits"))


def narrowed(total: Column, column: str) -> Column:
    """An exact total as a 64-bit number; one outside fails the job, whatever the ANSI setting."""
    fits = total.isNull() | total.between(F.lit(-2 ** 63), F.lit(2 ** 63 - 1))
    return F.when(fits, total.cast("bigint")).otherwise(_too_large(column).cast("bigint"))


def checked_sum(column: str) -> Column:
    """Aggregate: the 64-bit sum of ``column``; only the total has to fit 64 bits."""
    return narrowed(exact_sum(column), column)


def sum_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """64-bit sums of ``columns`` per ``key``; a sum outside 64 bits fails the job."""
    return df.groupBy(key).agg(*[checked_sum(c).alias(c) for c in columns])


def max_by_key(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Largest ``value`` per ``key`` (NULL values are skipped, as in SQL)."""
    return df.groupBy(key).agg(F.max(value).alias(value))


def distinct_lines(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Each distinct line once, compared exactly."""
    return lines.select(line_col).distinct()


def sort_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``columns`` in ascending order of them, first to last."""
    return df.select(*columns).distinct().orderBy(*columns)


def contains_count(line: Column, term: str) -> Column:
    """Aggregate: the number of rows whose line holds ``term`` (each line counted once)."""
    return F.count_if(line.contains(term))


def count_lines_containing(lines: DataFrame, terms: Iterable[str], *,
                           line_col: str = "line") -> DataFrame:
    """``term, lines``: rows whose line holds the term as a case-sensitive substring.

    All terms are counted in a single pass over the input; the result has one row per term,
    in the order given, with 0 for a term that never occurs.
    """
    terms = list(terms)
    counts = lines.agg(*[contains_count(F.col(line_col), t).alias(f"__c{i}")
                         for i, t in enumerate(terms)])
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"__c{i}").alias("lines"))
                      for i, t in enumerate(terms)])
    return counts.select(F.inline(pairs))


def observe_terms(lines: DataFrame, terms: Iterable[str], *, line_col: str = "line",
                  name: str = COUNTER_GROUP):
    """Attach named counters of lines containing each term to ``lines`` without an extra scan.

    Returns ``(observed_df, observation)``; after the first action on a plan that consumes
    ``observed_df`` once, ``observation.get`` maps each term to its number of lines. Keep a
    shuffle between the observed rows and any global sort: range sampling re-runs the stage
    below it.
    """
    from pyspark.sql import Observation

    observation = Observation(name)
    counters = [contains_count(F.col(line_col), t).alias(t) for t in terms]
    return lines.observe(observation, *counters), observation


def observe_lines_containing(lines: DataFrame, term: str = HELLO_TERM, *,
                             line_col: str = "line", name: str = COUNTER_GROUP):
    """``observe_terms`` for a single term (by default the ``hello`` counter)."""
    return observe_terms(lines, [term], line_col=line_col, name=name)


def repeated_lines(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Each line that occurs more than once, with its number of occurrences."""
    counts = lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def route_bucket(key: Column | str, length: int = MOBILE_LENGTH) -> Column:
    """0 when the key has exactly ``length`` characters, otherwise 1."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(F.length(key) == length, F.lit(0)).otherwise(F.lit(1)).cast("int")


def routed_totals(traffic: DataFrame, key: str = "phone",
                  columns: Sequence[str] = ("t1", "t2", "t3", "t4")) -> DataFrame:
    """Per-key totals with their routing bucket: ``bucket, key, *columns``.

    The bucket depends only on the key, so it is computed after the aggregation and does
    not limit how many tasks aggregate.
    """
    totals = sum_by_key(traffic, key, columns)
    return totals.select(route_bucket(key).alias("bucket"), key, *columns)


def bucket_summary(traffic: DataFrame, key: str = "phone",
                   columns: Sequence[str] = ("t1", "t2", "t3", "t4")) -> DataFrame:
    """Per routing bucket: number of distinct keys and the column totals.

    Aggregates per key first (a partial aggregate absorbs hot keys), then per bucket, so the
    distinct count never needs a set of keys in one task.
    """
    per_key = routed_totals(traffic, key, columns)
    return per_key.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), *[checked_sum(c).alias(c) for c in columns])


def group_summary(df: DataFrame, group: str, key: str, columns: Sequence[str], *,
                  distinct_name: str | None = None) -> DataFrame:
    """Per ``group``: ``lines`` (rows), distinct ``key`` values (named ``distinct_name``,
    by default the key name with an ``s``) and the column totals.

    Sums are first taken per (group, key), so distinct keys are counted from one row per pair
    and a hot key is reduced map-side before either shuffle.
    """
    per_key = df.groupBy(group, key).agg(F.count(F.lit(1)).alias("__rows"),
                                         *[checked_sum(c).alias(c) for c in columns])
    return per_key.groupBy(group).agg(
        F.sum("__rows").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias(distinct_name or f"{key}s"),
        *[checked_sum(c).alias(c) for c in columns])


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, *, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered from 1 in ``rank``.

    ``order`` must not leave ties. Spark keeps only ``k`` rows per group in each task before the
    shuffle (up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task sees a whole group.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn(rank, place).where(F.col(rank) <= k)


def cube_totals(df: DataFrame, dimensions: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``level, *dimensions, lines, *columns``: rows and column totals for every subset of ``dimensions``.

    A dimension that a subtotal sums over is NULL and sets its bit in ``level``, the last
    dimension the lowest one, so 0 is the finest level. Rows are first summed at that level; only
    those sums are repeated for the subtotals.
    """
    finest = df.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("lines"), *[exact_sum(c).alias(c) for c in columns])
    return finest.cube(*dimensions).agg(
        F.grouping_id(*dimensions).cast("int").alias("level"), F.sum("lines").alias("lines"),
        *[narrowed(F.sum(c), c).alias(c) for c in columns]).select("level", *dimensions, "lines", *columns)


def lines_per_group(lines: DataFrame, group: str, term: str = HELLO_TERM, *,
                    line_col: str = "line") -> DataFrame:
    """Per group: number of lines and number of lines containing ``term``."""
    return lines.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        contains_count(F.col(line_col), term).alias(f"{term}_lines"))
