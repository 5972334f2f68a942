"""As-of lookups: what was last known of a key before each of its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.joins import expand, weighted

# Events of one key are put in order in pieces of one hour.
SLOT_MS = 60 * 60 * 1000


def with_previous(events: DataFrame, key: str, time: str, value: str, *, slot: int = SLOT_MS) -> DataFrame:
    """``key, time, value`` of every event with ``previous_<time>`` and ``previous_<value>``.

    The previous event is the latest with the same ``key`` and a strictly earlier ``time``,
    however long ago; of several at that time, the one with the smallest ``value``. Both are
    NULL at a key's first time. Repeated events give repeated rows. ``time`` is a whole number.

    Events are ordered within slots of time, so a busy key is spread over as many tasks as it has
    slots, and no slot holds more distinct times than its length. The last event of each slot is
    handed on to the key's next one, which needs one row per key and slot.
    """
    slots = weighted(events, [key, time, value], "__n").withColumn(
        "__slot", F.col(time) - F.pmod(time, F.lit(slot)))
    latest = F.max(F.struct(F.col(time).alias("time"), F.col("__value").alias("value")))
    # The smallest value of a time stands for it when later events look back.
    moments = slots.where("__n > 0").groupBy(key, "__slot", time).agg(F.min(value).alias("__value"))
    ends = moments.groupBy(key, "__slot").agg(latest.alias("__end"))
    following = F.lead("__slot").over(Window.partitionBy(key).orderBy("__slot"))
    handed_on = ends.withColumn("__slot", following).where(F.col("__slot").isNotNull()).select(
        key, F.col("__end.time").alias(time), F.col("__end.value").alias(value),
        F.lit(0).cast("bigint").alias("__n"), "__slot")
    ordered = Window.partitionBy(key, "__slot").orderBy(time)
    smallest = F.min(value).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    earlier = F.last(F.struct(F.col(time).alias("time"), F.col("__first").alias("value"))) \
        .over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    found = slots.unionByName(handed_on).withColumn("__first", smallest) \
        .withColumn("__previous", earlier).where("__n > 0")
    return expand(found.select(
        key, time, value, F.col("__previous.time").alias(f"previous_{time}"),
        F.col("__previous.value").alias(f"previous_{value}"), "__n"), "__n")
