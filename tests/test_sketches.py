from collections import Counter

from keyline.operators.sketches import approx_distinct, heavy_hitters


def test_heavy_hitter_guarantees(spark):
    # Skewed made-up words: a few very common ones and a long tail.
    words = []
    for i in range(1, 400):
        words += [f"w{i}"] * max(1, 6000 // (i * i))
    words += [f"tail{i}" for i in range(30000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(16)
    support = 0.02
    got = {w: c for w, c in heavy_hitters(df, "word", support=support).collect()}
    exact, n = Counter(words), len(words)
    assert {w for w, c in exact.items() if c >= support * n} <= set(got)
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + 0.27 * support * n
        assert exact[w] >= support / 2 * n


def test_heavy_hitters_of_no_items(spark):
    df = spark.createDataFrame([(None,), (None,)], "word string")
    assert heavy_hitters(df).collect() == [] and heavy_hitters(df.limit(0)).collect() == []


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 200000).selectExpr("cast(id % 50000 as string) as v")
    est = df.agg(approx_distinct("v")).first()[0]
    assert abs(est - 50000) <= 0.05 * 50000
