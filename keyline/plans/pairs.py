"""Integer pair queries: largest value per key and the sorted set of distinct pairs.

``int_pair_lines`` holds ``k<TAB>v`` lines of 32-bit integers (optional sign, leading zeros);
further fields are ignored and a malformed line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.operators import aggregates as agg
from keyline.operators.parsing import parse_int_pairs
from keyline.plans.tables import table

_SQL_PAIRS = """
    SELECT p[1]::INT AS k, p[2]::INT AS v
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS p FROM int_pair_lines)"""


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_int_pairs(table(spark, folder, "int_pair_lines"))


INT_PAIRS_SQL = _SQL_PAIRS


def int_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``k, v`` per line, repeats kept; a malformed line fails the job."""
    return _pairs(spark, folder)


MAX_VALUE_PER_KEY_SQL = f"SELECT k, max(v) AS v FROM ({_SQL_PAIRS}) GROUP BY k ORDER BY k"


def max_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Largest value per numeric key, in ascending key order."""
    return agg.max_by_key(_pairs(spark, folder)).orderBy("k")


def max_value_per_key_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The secondary-sort formulation of the largest value per key.

    Sorting on ``(k, v)`` and keeping the last row of each ``k`` gives the maximum; Spark
    computes the same thing with a partial ``max`` and no sort, so this shares the plan of
    ``max_value_per_key`` and returns identical rows.
    """
    return max_value_per_key(spark, folder)


SORTED_DISTINCT_PAIRS_SQL = f"SELECT DISTINCT k, v FROM ({_SQL_PAIRS}) ORDER BY k, v"


def sorted_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct numeric pairs sorted by ``k`` then ``v``."""
    return agg.sort_distinct(_pairs(spark, folder), ["k", "v"])
