"""Sessions: runs of events of one key without a long gap, and the sessions that overlap.

Events closer together than the gap always share a session, so the events of a key are first
summed per slot of one gap's length. That is a plain aggregate with a partial step before the
shuffle. Only the slots, at most one per gap and key, are then put in order to join those that
belong together: a key with a third of all events costs no more than one with an event in every
slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.aggregates import exact_sum, narrowed
from keyline.operators.joins import salted_join, shared

# Longest pause within a session: half an hour.
SESSION_GAP_MS = 30 * 60 * 1000


def _slot(time: Column | str, width: int) -> Column:
    """The number of the ``width``-long slot that holds ``time``; slots before zero are negative."""
    time = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", time - F.pmod(time, F.lit(width)), F.lit(width))


def sessions(events: DataFrame, by: Sequence[str], time: str = "ms", *, gap: int = SESSION_GAP_MS,
             sums: Sequence[str] = ()) -> DataFrame:
    """``*by, started, ended, events, *sums`` per session.

    An event more than ``gap`` after the previous event of the same ``by`` values starts a new
    session; at exactly ``gap`` it does not. ``started`` and ``ended`` are the first and last
    ``time``, in the unit of ``time`` and ``gap`` (whole numbers). Sessions may last any time.
    ``sums`` are added up per session and must fit 64 bits.
    """
    slots = events.groupBy(*by, _slot(time, gap).alias("__slot")).agg(
        F.min(time).alias("__first"), F.max(time).alias("__last"),
        F.count(F.lit(1)).alias("__events"), *[exact_sum(c).alias(c) for c in sums])
    ordered = Window.partitionBy(*by).orderBy("__slot")
    starts = F.coalesce(F.col("__first") - F.lag("__last").over(ordered) > gap, F.lit(True))
    numbered = slots.withColumn("__starts", starts.cast("int")) \
        .withColumn("__session", F.sum("__starts").over(ordered))
    return numbered.groupBy(*by, "__session").agg(
        F.min("__first").alias("started"), F.max("__last").alias("ended"),
        F.sum("__events").alias("events"),
        *[narrowed(F.sum(c), c).alias(c) for c in sums]).drop("__session")


def overlapping(spans: DataFrame, place: str, name: str, *, start: str = "started",
                end: str = "ended", width: int = SESSION_GAP_MS) -> DataFrame:
    """Pairs of spans at one ``place`` with different ``name`` that share a moment.

    Returns ``place, <name>_a, <start>_a, <name>_b, <start>_b, overlap``, with the smaller name
    first; ``overlap`` is the earlier end minus the later start, 0 for a single shared moment.

    Time is cut into slots of ``width``. A span is looked up in the slot of its start, and stands
    in every slot that it touches, so each pair meets exactly once: where the later of both
    starts. Places with very many spans in a slot are joined in a grid of tasks. Spans must be
    distinct in ``place, name, start``. They are stored once in the shared folder, since the join
    reads them for both of its sides and to find busy places.
    """
    spans = shared(spans.select(place, name, start, end))
    key = lambda slot: F.concat_ws(" ", slot.cast("string"), F.col(place))
    later = spans.select(key(_slot(start, width)).alias("__at"), F.col(place), F.col(name).alias("__name"),
                         F.col(start).alias("__start"), F.col(end).alias("__end"))
    touched = spans.withColumn("__slot", F.explode(F.sequence(_slot(start, width), _slot(end, width))))
    earlier = touched.select(key(F.col("__slot")).alias("__in"), F.col(name).alias("__name2"),
                             F.col(start).alias("__start2"), F.col(end).alias("__end2"))
    first = F.col("__name") < F.col("__name2")
    # Of two spans with the same start, the one with the larger name counts as the later.
    met = salted_join(later, earlier, "__at", "__in").where(
        (F.col("__name") != F.col("__name2")) & (F.col("__end2") >= F.col("__start"))
        & ((F.col("__start2") < F.col("__start")) | ((F.col("__start2") == F.col("__start")) & ~first)))
    pick = lambda own, other: F.when(first, F.col(own)).otherwise(F.col(other))
    return met.select(
        place, pick("__name", "__name2").alias(f"{name}_a"), pick("__start", "__start2").alias(f"{start}_a"),
        pick("__name2", "__name").alias(f"{name}_b"), pick("__start2", "__start").alias(f"{start}_b"),
        (F.least("__end", "__end2") - F.col("__start")).alias("overlap"))


def most_at_once(spans: DataFrame, period: int, *, start: str = "started", end: str = "ended") -> DataFrame:
    """``period, peak, peak_at``: the most spans under way at one moment of each period.

    Both ends belong to a span. Periods are ``period`` long and named by their first moment; each
    period that a span touches has a row, and ``peak_at`` is its first moment with the most spans.

    A span adds one at its start and takes one away just after its end. The number under way when
    a period begins is the sum of all earlier changes, taken from one row per period, so a task
    only puts the moments of single periods in order.
    """
    starts = F.sequence(_slot(start, period) * period, F.col(end), F.lit(period).cast("bigint"))
    changes = spans.select(F.inline(F.concat(
        F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change"), F.lit(False).alias("touched")),
                F.struct((F.col(end) + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("touched"))),
        F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(0).alias("change"),
                                                F.lit(True).alias("touched"))))))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("touched").alias("touched")) \
        .withColumn("period", _slot("at", period) * period)
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("period").agg(F.sum("change").alias("change"), F.max("touched").alias("touched")) \
        .select("period", "touched", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")) \
        .where("touched").drop("touched")
    so_far = F.col("carried") + F.sum("change").over(Window.partitionBy("period").orderBy("at"))
    levels = moments.drop("touched").join(carried, "period").withColumn("level", so_far)
    top = F.max(F.struct("level", (-F.col("at")).alias("at")))
    return levels.groupBy("period").agg(top.alias("top")).select(
        "period", F.col("top.level").alias("peak"), (-F.col("top.at")).alias("peak_at"))
