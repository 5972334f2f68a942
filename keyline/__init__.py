"""keyline: batch analytics over text logs and keyed tables, expressed as Spark DataFrame jobs.

The library turns raw text lines (access logs, word lists, edge lists, mixed record streams)
and binary files into typed DataFrames, and offers word frequencies, term counters,
deduplication, per-key sums and maxima, secondary sorting, table joins, multi-hop
relationship queries and their streaming counterparts. Planning and execution are left to
Spark: every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so filters and projections reach the scan and aggregations combine map-side.
"""

__version__ = "0.1.0"

# Functions shipped to Python workers (Arrow-batched summaries, SequenceFile conversion) are
# pickled by value, so executors need no installed copy of the package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
