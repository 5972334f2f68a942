"""Sessions, as-of lookups, overlaps, load, quantiles, subtotals and term lists against brute force."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg
from keyline.operators import asof, quantiles, sessions
from keyline.plans import activity
from keyline.streaming import jobs as stream_jobs
from keyline.streaming import running

from .conftest import rows

GAP = 10


def _events(seed, n=400):
    draw = random.Random(seed)
    return [(draw.choice(["a", "b", "busy", "busy", "busy", ""]), draw.choice(["p", "q"]), draw.randint(-300, 900))
            for _ in range(n)]


def _brute_sessions(events, gap=GAP):
    times = defaultdict(list)
    for key, place, at in events:
        times[key, place].append(at)
    out = []
    for (key, place), found in times.items():
        run = []
        for at in sorted(found):
            if run and at - run[-1] > gap:
                out.append((key, place, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        out.append((key, place, run[0], run[-1], len(run)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_sessions_overlaps_and_load_match_brute_force(spark, seed):
    events = _events(seed)
    spans = sessions.sessions(spark.createDataFrame(events, "key string, place string, ms long"), ["key", "place"],
                              gap=GAP).checkpoint()
    expected = _brute_sessions(events)
    assert rows(spans) == expected

    pairs = []
    for (k1, p1, s1, e1, _), (k2, p2, s2, e2, _) in combinations(expected, 2):
        if p1 == p2 and k1 != k2 and s1 <= e2 and s2 <= e1:
            pairs.append((p1, k1, s1, k2, s2, min(e1, e2) - max(s1, s2)))
    assert rows(sessions.overlapping(spans, "place", "key", width=7)) == sorted(pairs)

    load = defaultdict(Counter)
    for _, _, start, end, _ in expected:
        for at in range(start, end + 1):
            load[at - at % 50][at] += 1
    top = [(period, max(c.values()), min(at for at, n in c.items() if n == max(c.values())))
           for period, c in load.items()]
    assert rows(sessions.most_at_once(spans, 50)) == sorted(top)


def test_overlaps_read_the_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    events = spark.createDataFrame([("a", "p", 1), ("b", "p", 3), ("a", "p", 5), ("b", "q", 5), ("c", "p", 40), (None, "p", 4),
                                    ("a", None, 7), ("b", None, 7), ("a", "p", 5)], "key string, place string, ms long")
    spans = sessions.sessions(events.mapInArrow(counted, events.schema), ["key", "place"], gap=GAP)
    found = Counter(map(tuple, sessions.overlapping(spans, "place", "key").collect()))
    # Events without a place share one; those without a key overlap with none.
    assert found == Counter([("p", "a", 1, "b", 3, 0), (None, "a", 7, "b", 7, 0)])
    assert read.value == 9


def test_an_event_exactly_one_gap_later_stays_in_the_session(spark):
    events = spark.createDataFrame([("a", 0, 1), ("a", 10, 2), ("a", 21, 4)], "key string, ms long, size long")
    found = sessions.sessions(events, ["key"], gap=10, sums=["size"])
    assert rows(found) == [("a", 0, 10, 2, 3), ("a", 21, 21, 1, 4)]
    assert sessions.sessions(events.limit(0), ["key"], gap=10).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_previous_events_match_brute_force(spark, seed):
    events = _events(seed) + _events(seed, 30)
    found = asof.with_previous(spark.createDataFrame(events, "key string, value string, ms long"),
                               "key", "ms", "value", slot=40)
    expected = []
    for key, value, at in events:
        before = [(t, v) for k, v, t in events if k == key and t < at]
        last = max((t for t, _ in before), default=None)
        expected.append((key, at, value, last, min((v for t, v in before if t == last), default=None)))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_merged_summaries_keep_the_rank_error(spark):
    values = spark.range(60_000).select((F.col("id") % 24).alias("hour"), (F.hash("id") % 9_000).cast("long").alias("size"))
    merged = quantiles.merge_summaries(quantiles.summarise(values, ["hour"], "size"), [])
    found = quantiles.read_quantiles(merged, {"p01": 0.01, "p50": 0.5, "p99": 0.99}).first()
    ordered = sorted(r.size for r in values.collect())
    for q, value in ((0.01, found.p01), (0.5, found.p50), (0.99, found.p99)):
        assert bisect_left(ordered, value) <= (q + 0.01) * found.n
        assert bisect_right(ordered, value) >= (q - 0.01) * found.n
        assert value in ordered


def test_hourly_and_daily_quantiles_of_the_log(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sizes = defaultdict(list)
    for r in activity._log(spark, folder).collect():
        parts = r.line.split("\t")
        for period, length in (("hour", 3_600), ("day", 86_400)):
            seconds = int(parts[0]) // 1000
            sizes[period, seconds - seconds % length].append(int(parts[9]))
    found = activity.traffic_size_quantiles(spark, folder).withColumn("started", F.unix_timestamp("started")).collect()
    assert {(r.period, r.started) for r in found} == set(sizes)
    for r in found:
        ordered = sorted(sizes[r.period, r.started])
        assert r.lines == len(ordered) and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in ordered and bisect_left(ordered, value) <= (q + 0.01) * r.lines
            assert bisect_right(ordered, value) >= (q - 0.01) * r.lines


def test_subtotals_differ_from_null_keys(spark):
    df = spark.createDataFrame([(None, "x", 1), ("a", "x", 2), ("a", None, 4)], "k string, g string, v long")
    found = Counter(map(tuple, agg.cube_totals(df, ["k", "g"], ["v"]).collect()))
    assert found == Counter([(0, None, "x", 1, 1), (0, "a", "x", 1, 2), (0, "a", None, 1, 4), (1, None, None, 1, 1),
                             (1, "a", None, 2, 6), (2, None, "x", 2, 3), (2, None, None, 1, 4), (3, None, None, 3, 7)])


def test_sums_are_exact_up_to_64_bits_and_fail_beyond(spark):
    top = 2 ** 63 - 1
    df = spark.createDataFrame([("a", top), ("a", top), ("a", -top), ("b", -2 ** 63), ("b", -1), ("b", 1), ("n", None)],
                               "k string, v long")
    assert rows(agg.sum_by_key(df, "k", ["v"])) == [("a", top), ("b", -2 ** 63), ("n", None)]
    with pytest.raises(Exception, match="outside 64 bits"):
        agg.sum_by_key(df.where("v > 0"), "k", ["v"]).collect()


def test_top_rows_of_a_group_are_cut_before_the_shuffle(spark):
    df = spark.createDataFrame([("f", "b", 2), ("f", "a", 2), ("f", "c", 5), ("g", "z", 1)], "f string, w string, n long")
    top = agg.top_per_group(df, "f", [F.desc("n"), F.asc("w")], 2)
    assert rows(top) == [("f", "a", 2, 2), ("f", "c", 5, 1), ("g", "z", 1, 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]


def _line(ms, phone, size=1):
    return "\t".join([str(ms), phone, "ap", "", "", "", str(size), "2", "3", "4"])


def test_hourly_stream_counts_late_lines_and_resumes(spark, scratch):
    hour = 3_600_000
    batches = [[_line(5, "a"), _line(6, "a"), _line(hour, "a")], [_line(2 * hour, "b"), _line(7, "b")],
               [_line(8, "a"), _line(9, "c", -5)]]
    for n, batch in enumerate(batches):
        # The job stops after each delivery and goes on from its checkpoint.
        spark.createDataFrame([(x,) for x in batch], "line string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream_jobs.hourly_totals_stream_job(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt",
                                             input_format="parquet")
        hours = running.RunningAggregate(f"{scratch}/table", ["hour"]).read(spark)
        published = running.published_hours(hours).select(F.unix_timestamp("hour"), "phones", "t1")
        assert rows(published) == [[(0, 1, 2)], [(0, 2, 3), (3600, 1, 1)], [(0, 3, -1), (3600, 1, 1)]][n]
    everything = hours.select(F.unix_timestamp("hour"), "phones", "t1", "t2")
    assert rows(everything) == [(0, 3, -1, 10), (3600, 1, 1, 2), (7200, 1, 1, 2)]
