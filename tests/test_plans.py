"""The physical plans have the shape the jobs rely on at scale."""

from keyline.operators import aggregates as agg
from keyline.operators import joins
from keyline.operators.parsing import drop_lines_containing, parse_traffic

from .conftest import lines_df


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", old)


def _parquet(spark, scratch, lines, name="t", extra=False):
    path = f"{scratch}/{name}"
    df = spark.createDataFrame([(x, "f") for x in lines], "line string, log_file string")
    (df if extra else df.select("line")).write.parquet(path)
    return spark.read.parquet(path)


def test_word_count_combines_before_the_shuffle(spark):
    plan = _plan(agg.word_count(lines_df(spark, ["a\tb"])))
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_traffic_totals_prune_unused_columns(spark, scratch):
    log = _parquet(spark, scratch, ["x\tp\tx\tx\tx\tx\t1\t2\t3\t4"], extra=True)
    df = agg.sum_by_key(parse_traffic(log), "phone", ["t1", "t2", "t3", "t4"])
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan
    # Rows are added up as longs before the shuffle; decimals appear only in the totals.
    partial = next(part for part in plan.split("HashAggregate") if "partial_" in part)
    assert "partial_try_sum" in partial and "decimal" not in partial.split("output=")[0]


def test_term_filter_reaches_the_scan(spark, scratch):
    plants = _parquet(spark, scratch, ["a 1", "factoryname addressed"])
    plan = _plan(drop_lines_containing(plants, ["factoryname", "addressed"]))
    assert "PushedFilters" in plan and "StringContains(line,factoryname)" in plan


def test_joins_have_no_cartesian_product(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "child string, parent string")
    plan = _plan(joins.two_hop(edges))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The table of hot keys, bounded by the share that makes a key hot, is broadcast to tag both sides.
    assert "BroadcastExchange" in plan and "__lparts" in plan
