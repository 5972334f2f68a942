"""Inputs at the edges: totals near 64 bits, folders that look like partitions, no rows."""

import os

import pytest

from keyline.operators import aggregates as agg
from keyline.operators.joins import ancestors
from keyline.plans import words
from keyline.plans.traffic import read_routed_totals


def test_partial_sums_may_leave_64_bits(spark):
    values = [2 ** 63 - 1, 5, -10]
    for order in (values, values[::-1]):
        table = spark.createDataFrame([("a", v) for v in order], "k string, v long").coalesce(1)
        assert agg.sum_by_key(table, "k", ["v"]).first()["v"] == sum(values)
    with pytest.raises(Exception, match="outside 64 bits"):
        agg.sum_by_key(table.where("v > 0"), "k", ["v"]).collect()


def test_no_rows(spark, scratch):
    assert ancestors(spark.createDataFrame([], "child string, parent string")).count() == 0
    spark.createDataFrame([], "value string, bucket int").write.partitionBy("bucket").text(f"{scratch}/routed")
    assert read_routed_totals(spark, f"{scratch}/routed").count() == 0


def test_word_weights(spark, scratch):
    rows = [("a", 1, "x\ty\tx"), ("b", 1, "x"), ("c", 1, "\t")]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{scratch}/word_lines.parquet")
    found = {(r.path, r.word): (r["count"], r.files, round(r.weight, 6)) for r in words.word_tfidf(spark, scratch).collect()}
    assert found == {("a", "x"): (2, 2, 0.81093), ("a", "y"): (1, 1, 1.098612), ("b", "x"): (1, 2, 0.405465)}
