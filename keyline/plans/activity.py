"""When phones are active: sessions, handovers, load at one moment, and typical sizes.

All queries read the lines of ``traffic_log``: field 0 is the event time in epoch milliseconds,
1 the phone and 2 the access point, both exact text, and 6-9 are the four counters. A malformed
line fails the job. A session is a run of lines at most half an hour apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import asof, quantiles, sessions
from keyline.operators import aggregates as agg
from keyline.operators.parsing import TRAFFIC_FIELDS, TRAFFIC_MIN_FIELDS, parse_fields
from keyline.plans.tables import table
from keyline.session import fresh_dir

COUNTERS = ("t1", "t2", "t3", "t4")
TIME = {"ms": (0, "millis")}
PLACE = {"phone": (1, "string"), "access_point": (2, "string")}
HOUR_MS = 3_600_000
SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SQL_LINES = """
    SELECT log_file, p[1]::BIGINT AS ms, p[2] AS phone, p[3] AS access_point, p[7]::BIGINT AS t1,
           p[8]::BIGINT AS t2, p[9]::BIGINT AS t3, p[10]::BIGINT AS t4
    FROM (SELECT log_file, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM traffic_log)"""

_SQL_SUMS = "sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2, sum(t3)::BIGINT AS t3, sum(t4)::BIGINT AS t4"

_SQL_SESSIONS = """
    SELECT {by}, session, min(ms) AS started, max(ms) AS ended, count(*) AS lines, """ + _SQL_SUMS + """
    FROM (SELECT *, sum(starts) OVER (PARTITION BY {by} ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session
          FROM (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY {by} ORDER BY ms) <= 1800000
                               THEN 0 ELSE 1 END AS starts
                FROM (""" + _SQL_LINES + """)))
    GROUP BY {by}, session"""


def timed_lines(lines: DataFrame, *, counters: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ms, phone, access_point`` of each log line, with ``t1..t4`` if asked for."""
    spec = TIME | PLACE | (TRAFFIC_FIELDS if counters else {})
    return parse_fields(lines, spec, min_fields=TRAFFIC_MIN_FIELDS, keep=keep)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "traffic_log")


TRAFFIC_SESSIONS_SQL = f"""
SELECT phone, make_timestamp(started * 1000) AS started, make_timestamp(ended * 1000) AS ended,
       lines, t1, t2, t3, t4
FROM ({_SQL_SESSIONS.format(by='phone')})"""


def traffic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone's sessions: first and last event time, lines and the four totals."""
    found = sessions.sessions(timed_lines(_log(spark, folder), counters=True), ["phone"], sums=COUNTERS)
    return found.select("phone", F.timestamp_millis("started").alias("started"),
                        F.timestamp_millis("ended").alias("ended"), F.col("events").alias("lines"), *COUNTERS)


TRAFFIC_PREVIOUS_RECORD_SQL = f"""
WITH lines AS ({_SQL_LINES}),
moments AS (SELECT phone, ms, min(access_point) AS access_point FROM lines GROUP BY phone, ms),
linked AS (SELECT phone, ms, lag(ms) OVER w AS previous, lag(access_point) OVER w AS previous_access_point
           FROM moments WINDOW w AS (PARTITION BY phone ORDER BY ms))
SELECT phone, make_timestamp(ms * 1000) AS event_time, access_point,
       make_timestamp(previous * 1000) AS previous_time, previous_access_point
FROM lines JOIN linked USING (phone, ms)"""


def traffic_previous_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each log line with the time and access point at which its phone was last seen before."""
    found = asof.with_previous(timed_lines(_log(spark, folder)), "phone", "ms", "access_point")
    return found.select("phone", F.timestamp_millis("ms").alias("event_time"), "access_point",
                        F.timestamp_millis("previous_ms").alias("previous_time"), "previous_access_point")


TRAFFIC_SESSION_OVERLAPS_SQL = f"""
WITH spans AS ({_SQL_SESSIONS.format(by='access_point, phone')})
SELECT access_point, a.phone AS phone_a, make_timestamp(a.started * 1000) AS started_a,
       b.phone AS phone_b, make_timestamp(b.started * 1000) AS started_b,
       least(a.ended, b.ended) - greatest(a.started, b.started) AS overlap_ms
FROM spans a JOIN spans b USING (access_point)
WHERE a.phone < b.phone AND a.started <= b.ended AND b.started <= a.ended"""


def traffic_session_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sessions of different phones at one access point that share a moment."""
    spans = sessions.sessions(timed_lines(_log(spark, folder)), ["access_point", "phone"])
    pairs = sessions.overlapping(spans, "access_point", "phone")
    return pairs.select("access_point", "phone_a", F.timestamp_millis("started_a").alias("started_a"),
                        "phone_b", F.timestamp_millis("started_b").alias("started_b"),
                        F.col("overlap").alias("overlap_ms"))


TRAFFIC_CONCURRENT_PHONES_SQL = f"""
WITH spans AS ({_SQL_SESSIONS.format(by='phone')}),
hours AS (SELECT DISTINCT unnest(range(started - ((started % 3600000) + 3600000) % 3600000, ended + 1, 3600000)) AS hour
          FROM spans),
moments AS (SELECT hour, greatest(hour, started) AS moment FROM hours JOIN spans
            ON started < hour + 3600000 AND ended >= hour GROUP BY ALL),
levels AS (SELECT hour, moment, count(*) AS level FROM moments JOIN spans ON started <= moment AND ended >= moment GROUP BY ALL)
SELECT make_timestamp(hour * 1000) AS hour, max(level) AS peak,
       make_timestamp(1000 * arg_max(moment, (level, -moment))) AS peak_at
FROM levels GROUP BY hour"""


def traffic_concurrent_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the most phones in session at one moment, and the first such moment."""
    spans = sessions.sessions(timed_lines(_log(spark, folder)), ["phone"])
    found = sessions.most_at_once(spans, HOUR_MS)
    return found.select(F.timestamp_millis("period").alias("hour"), "peak",
                        F.timestamp_millis("peak_at").alias("peak_at"))


def hourly_sizes(lines: DataFrame) -> DataFrame:
    """``hour, n, sketch``: one mergeable summary of the down bytes per line for each UTC hour."""
    sized = parse_fields(lines, TIME | {"size": (9, "bigint")}, min_fields=TRAFFIC_MIN_FIELDS)
    hours = sized.withColumn("hour", F.timestamp_millis(F.col("ms") - F.pmod("ms", F.lit(HOUR_MS))))
    return quantiles.summarise(hours, ["hour"], "size")


def size_quantiles(summaries: DataFrame) -> DataFrame:
    """``period, started, lines, p50, p90, p99`` per hour and UTC day, from hourly summaries alone."""
    days = quantiles.merge_summaries(summaries.withColumn("day", F.date_trunc("day", "hour")), ["day"])
    periods = [part.select(F.lit(name).alias("period"), F.col(name).alias("started"), F.col("n").alias("lines"), "sketch")
               for name, part in (("hour", summaries), ("day", days))]
    return quantiles.read_quantiles(periods[0].unionByName(periods[1]), SIZE_QUANTILES)


def traffic_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of down bytes per line for each hour and day.

    The hourly summaries are stored first; hours and days are both read from that table.
    """
    stored = fresh_dir(spark, "traffic-size-summaries")
    hourly_sizes(_log(spark, folder)).write.parquet(stored)
    return size_quantiles(spark.read.parquet(stored))


TRAFFIC_TOTALS_CUBE_SQL = f"""
SELECT grouping_id(hour, log_file, bucket)::INT AS level, hour, log_file, bucket, count(*) AS lines, {_SQL_SUMS}
FROM (SELECT *, make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour,
             CASE WHEN length(phone) = 11 THEN 0 ELSE 1 END::INT AS bucket
      FROM ({_SQL_LINES}))
GROUP BY CUBE (hour, log_file, bucket)"""


def traffic_totals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and the four totals by hour, log file and phone kind, with all subtotals.

    ``level`` tells which of the three are summed over (4 for the hour, 2 for the file, 1 for the
    phone kind, added up), so subtotals differ from rows whose own value is NULL.
    """
    lines = timed_lines(_log(spark, folder), counters=True, keep=("log_file",)).select(
        F.timestamp_millis(F.col("ms") - F.pmod("ms", F.lit(HOUR_MS))).alias("hour"), "log_file",
        agg.route_bucket("phone").alias("bucket"), *COUNTERS)
    return agg.cube_totals(lines, ["hour", "log_file", "bucket"], COUNTERS)
