import pytest

from keyline.operators import aggregates as agg
from keyline.operators.parsing import parse_int_pairs, parse_traffic

from .conftest import lines_df, rows

PAIR_CASES = [
    (["3\t3", "3\t2", "3\t1", "2\t2", "2\t1", "1\t1"],
     [(1, 1), (2, 2), (3, 3)], [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]),
    (["10\t1", "2\t10", "2\t9", "02\t+9", "-1\t-5", "-1\t-7\tignored"],
     [(-1, -5), (2, 10), (10, 1)], [(-1, -7), (-1, -5), (2, 9), (2, 10), (10, 1)]),
    (["2147483647\t0", "-2\t-2147483648"],
     [(-2, -2147483648), (2147483647, 0)], [(-2, -2147483648), (2147483647, 0)]),
]


@pytest.mark.parametrize("lines,maxima,pairs", PAIR_CASES)
def test_max_and_sorted_pairs(spark, lines, maxima, pairs):
    parsed = parse_int_pairs(lines_df(spark, lines))
    assert [tuple(r) for r in agg.max_by_key(parsed).orderBy("k").collect()] == maxima
    assert [tuple(r) for r in agg.sort_distinct(parsed, ["k", "v"]).collect()] == pairs


@pytest.mark.parametrize("bad", ["", "1", "1\t", "1\tx", "1\t 2", "1\t2.0", "1\t2147483648"])
def test_malformed_pair_fails(spark, bad):
    with pytest.raises(Exception):
        parse_int_pairs(lines_df(spark, ["1\t1", bad])).collect()


def test_malformed_pair_fails_even_when_one_column_is_read(spark):
    with pytest.raises(Exception):
        parse_int_pairs(lines_df(spark, ["1\tx"])).select("k").collect()


TRAFFIC = ["x\t10000000001\tx\tx\tx\tx\t1\t2\t30\t40\textra",
           "x\t10000000001\tx\tx\t\t\t5\t6\t70\t3000000000",
           "x\t0042\tx\tx\tx\tx\t1\t1\t1\t-1",
           "x\tabcdefghijk\tx\tx\tx\tx\t0\t0\t0\t0",
           "x\t100000000012\tx\tx\tx\tx\t9\t9\t9\t9"]
SUMS = [("0042", 1, 1, 1, -1), ("10000000001", 6, 8, 100, 3000000040),
        ("100000000012", 9, 9, 9, 9), ("abcdefghijk", 0, 0, 0, 0)]


def test_traffic_totals_and_buckets(spark):
    traffic = parse_traffic(lines_df(spark, TRAFFIC))
    assert [tuple(r) for r in agg.sum_by_key(traffic, "phone", ["t1", "t2", "t3", "t4"])
            .orderBy("phone").collect()] == SUMS
    routed = rows(agg.routed_totals(traffic).select("bucket", "phone"))
    assert routed == [(0, "10000000001"), (0, "abcdefghijk"), (1, "0042"), (1, "100000000012")]
    summary = rows(agg.bucket_summary(traffic))
    assert summary == [(0, 2, 6, 8, 100, 3000000040), (1, 2, 10, 10, 10, 8)]


@pytest.mark.parametrize("bad", ["x\t1\tx", "x\t1\tx\tx\tx\tx\t1\t\t3\t4", "x\t1\tx\tx\tx\tx\t1\t2\t3\t4.5"])
def test_malformed_traffic_fails(spark, bad):
    with pytest.raises(Exception):
        parse_traffic(lines_df(spark, [bad])).select("phone").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_traffic_sum_overflow_is_an_error(spark, ansi):
    lines = ["x\tp\tx\tx\tx\tx\t9223372036854775807\t0\t0\t0", "x\tp\tx\tx\tx\tx\t1\t0\t0\t0"]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            agg.sum_by_key(parse_traffic(lines_df(spark, lines)), "phone", ["t1"]).collect()
        with pytest.raises(Exception):
            agg.bucket_summary(parse_traffic(lines_df(spark, lines))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
