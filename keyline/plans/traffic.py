"""Per-phone traffic totals over an access log.

The ``traffic_log`` table holds ``log_file, line``: one row per access record, fields
separated by tabs. Field 1 is the subscriber phone, kept exactly as text; fields 6-9 are four
64-bit counters. A line with fewer than ten fields or a malformed counter fails the job, and a
total outside 64 bits is an error (ANSI arithmetic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg
from keyline.operators.parsing import TRAFFIC_FIELDS, TRAFFIC_MIN_FIELDS, parse_fields, parse_traffic
from keyline.operators.sketches import approx_distinct
from keyline.plans.tables import table
from keyline.session import fresh_dir
from keyline.sources.sinks import write_routed

COUNTERS = ("t1", "t2", "t3", "t4")

# Parsed fields of a log line in SQL (1-based lists); numbers cast strictly by DuckDB.
_SQL_PARSED = """
    SELECT {keep} p[2] AS phone, p[7]::BIGINT AS t1, p[8]::BIGINT AS t2,
           p[9]::BIGINT AS t3, p[10]::BIGINT AS t4
    FROM (SELECT {keep} string_split(rtrim(line, chr(9)), chr(9)) AS p FROM {source})"""

_SQL_TOTALS = """
SELECT phone, sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2, sum(t3)::BIGINT AS t3,
       sum(t4)::BIGINT AS t4
FROM ({parsed}) GROUP BY phone"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "traffic_log")


TRAFFIC_RECORDS_SQL = _SQL_PARSED.format(keep="log_file,", source="traffic_log")


def traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``log_file, phone, t1..t4`` per log line; a malformed line fails the job."""
    return parse_traffic(_log(spark, folder), keep=["log_file"])


TRAFFIC_TOTALS_SQL = _SQL_TOTALS.format(parsed=_SQL_PARSED.format(keep="", source="traffic_log")) \
    + "\nORDER BY phone"


def traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The four counters summed per phone, in ascending byte order of phone."""
    return agg.sum_by_key(parse_traffic(_log(spark, folder)), "phone", COUNTERS).orderBy("phone")


TRAFFIC_TOTALS_ROUTED_SQL = f"""
SELECT CASE WHEN length(phone) = 11 THEN 0 ELSE 1 END::INT AS bucket, *
FROM ({_SQL_TOTALS.format(parsed=_SQL_PARSED.format(keep='', source='traffic_log'))})"""


def traffic_totals_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals written to ``bucket=0`` (11-character phones) and ``bucket=1``
    folders, each sorted by phone, and read back as ``bucket, phone, t1..t4``."""
    out = fresh_dir(spark, "traffic_totals_routed")
    totals = agg.sum_by_key(parse_traffic(_log(spark, folder)), "phone", COUNTERS)
    write_routed(totals, out, agg.route_bucket("phone"), ["phone"], ["phone", *COUNTERS])
    return read_routed_totals(spark, out)


def read_routed_totals(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, phone, t1..t4`` from routed ``phone<TAB>t1..t4`` text output."""
    parts = F.split(F.col("value"), "\t", -1)
    lines = spark.read.text(path)
    if "bucket" not in lines.columns:  # no phones, so no bucket folder
        lines = lines.withColumn("bucket", F.lit(None).cast("int"))
    return lines.select(
        F.col("bucket").cast("int").alias("bucket"), parts[0].alias("phone"),
        *[parts[i + 1].cast("bigint").alias(c) for i, c in enumerate(COUNTERS)])


TRAFFIC_TOTALS_DISTINCT_LINES_SQL = _SQL_TOTALS.format(
    parsed=_SQL_PARSED.format(keep="", source="(SELECT DISTINCT line FROM traffic_log)"))


def traffic_totals_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals counting each distinct log line once (repeated deliveries dropped)."""
    lines = agg.distinct_lines(_log(spark, folder))
    return agg.sum_by_key(parse_traffic(lines), "phone", COUNTERS)


TRAFFIC_BUCKET_SUMMARY_SQL = f"""
SELECT CASE WHEN length(phone) = 11 THEN 0 ELSE 1 END::INT AS bucket,
       count(DISTINCT phone)::BIGINT AS phones, sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2,
       sum(t3)::BIGINT AS t3, sum(t4)::BIGINT AS t4
FROM ({_SQL_PARSED.format(keep='', source='traffic_log')}) GROUP BY bucket"""


def traffic_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per routing bucket: distinct phones and the four totals."""
    return agg.bucket_summary(parse_traffic(_log(spark, folder)), "phone", COUNTERS)


def approx_distinct_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct phones (HyperLogLog++); every line is still validated."""
    parsed = parse_traffic(_log(spark, folder))
    return parsed.agg(approx_distinct("phone").alias("distinct_phones"))


TRAFFIC_FILE_SUMMARY_SQL = f"""
SELECT log_file, count(*)::BIGINT AS lines, count(DISTINCT phone)::BIGINT AS phones,
       sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2, sum(t3)::BIGINT AS t3, sum(t4)::BIGINT AS t4
FROM ({_SQL_PARSED.format(keep='log_file,', source='traffic_log')}) GROUP BY log_file"""


def traffic_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered log file: lines, distinct phones and the four totals, to reconcile
    deliveries (a file delivered twice doubles its lines but not its phones)."""
    return agg.group_summary(parse_traffic(_log(spark, folder), keep=["log_file"]), "log_file",
                             "phone", COUNTERS)


TRAFFIC_HOURLY_TOTALS_SQL = f"""
SELECT make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour, count(DISTINCT phone)::BIGINT AS phones,
       sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2, sum(t3)::BIGINT AS t3, sum(t4)::BIGINT AS t4
FROM ({_SQL_PARSED.format(keep='ms,', source="(SELECT split_part(line, chr(9), 1)::BIGINT AS ms, line FROM traffic_log)")})
GROUP BY 1"""


def traffic_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct phones and the four totals per UTC hour in which the traffic happened."""
    timed = parse_fields(_log(spark, folder), {"ms": (0, "bigint"), **TRAFFIC_FIELDS}, min_fields=TRAFFIC_MIN_FIELDS)
    hour = F.timestamp_millis(F.expr("ms - pmod(ms, 3600000L)"))
    return timed.groupBy(hour.alias("hour")).agg(
        F.countDistinct("phone").alias("phones"), *(agg.checked_sum(c).alias(c) for c in COUNTERS))


TRAFFIC_LATE_LINES_SQL = r"""
SELECT log_file, count(*)::BIGINT AS lines,
       CASE WHEN start IS NOT NULL THEN count(*) FILTER (ms < start)::BIGINT END AS late_lines
FROM (SELECT log_file, split_part(line, chr(9), 1)::BIGINT AS ms,
             epoch_ms(TRY_CAST(regexp_extract(log_file, '(?:^|/)(\d{4}-\d\d-\d\d)/h(?:[01]\d|2[0-3])/[^/]*$', 1) AS DATE)::TIMESTAMP)
             + 3600000 * TRY_CAST(regexp_extract(log_file, '/h(\d\d)/[^/]*$', 1) AS BIGINT) AS start
      FROM traffic_log)
GROUP BY log_file, start"""


def traffic_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per delivered log file, and those older than the hour that its folders name."""
    timed = parse_fields(_log(spark, folder), {"ms": (0, "bigint")}, min_fields=0, keep=["log_file"])
    covered = lambda group: F.regexp_extract("log_file", r"(?:^|/)(\d{4}-\d\d-\d\d)/h([01]\d|2[0-3])/[^/]*$", group)
    start = F.unix_date(covered(1).try_cast("date")).cast("long") * 86_400_000 + covered(2).try_cast("long") * 3_600_000
    counted = timed.withColumn("start", start).groupBy("log_file", "start").agg(
        F.count("*").alias("lines"), F.count_if(F.col("ms") < F.col("start")).alias("late"))
    return counted.select("log_file", "lines", F.when(F.col("start").isNotNull(), F.col("late")).alias("late_lines"))
