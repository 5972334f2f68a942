from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from keyline.operators import joins
from keyline.operators.parsing import classify_records, parse_edges
from keyline.plans.plants import link

from .conftest import lines_df, rows

F5A = ["child\tparent", "Ann\tBo", "Ann\tCy", "Bo\tDee", "Cy\tDee", "Bo\tEd", "Zed\tZed", "child\tBo"]
F5A_PATHS = [("Ann", "Dee"), ("Ann", "Dee"), ("Ann", "Ed"), ("Zed", "Zed")]

# Cuts almost every key into a grid, to exercise the skew path on small data.
SALT_ALL = {"share": 0.02}


@pytest.mark.parametrize("dialect", ["whitespace", "tab"])
@pytest.mark.parametrize("skew", [{}, SALT_ALL])
def test_two_hop_fixture(spark, dialect, skew):
    edges = parse_edges(lines_df(spark, F5A), dialect)
    assert rows(joins.two_hop(edges, **skew)) == F5A_PATHS


def test_tab_dialect_keeps_names_whole_and_skips_short_rows(spark):
    lines = ["Ann Lee\tBo Lee\textra", "Bo Lee\tCy Lee", "solo", "", "Bo Lee\t"]
    assert rows(joins.two_hop(parse_edges(lines_df(spark, lines), "tab"))) == [("Ann Lee", "Cy Lee")]


def test_whitespace_dialect_keeps_plus_signs(spark):
    lines = ["  A+B   P ", "P G"]
    assert rows(joins.two_hop(parse_edges(lines_df(spark, lines), "whitespace"))) == [("A+B", "G")]


@pytest.mark.parametrize("bad", ["", "solo", "a b c"])
def test_whitespace_edge_needs_two_tokens(spark, bad):
    with pytest.raises(Exception):
        parse_edges(lines_df(spark, ["a b", bad]), "whitespace").collect()


def test_fan_out_has_no_limit(spark):
    lines = [f"c{i} P" for i in range(11)] + ["P G"]
    got = joins.two_hop(parse_edges(lines_df(spark, lines), "whitespace"), **SALT_ALL)
    assert rows(got) == sorted((f"c{i}", "G") for i in range(11))


def _edges_with_hot_parent(n=300):
    # Made-up family list: one founder parents most people, with repeats, loops and cycles.
    edges = [(f"k{i}", "F") for i in range(n)] + [("F", "G1"), ("F", "G2"), ("F", "F")]
    edges += [(f"k{i}", f"k{i + 1}") for i in range(0, n, 7)] + [("k1", "F")] * 3 + [("G1", "k2")]
    return edges


def _brute_paths(edges, hops):
    by_child = {}
    for c, p in edges:
        by_child.setdefault(c, []).append(p)
    paths = [(c, p) for c, p in edges]
    for _ in range(hops - 1):
        paths = [(s, q) for s, m in paths for q in by_child.get(m, [])]
    return Counter(paths)


@pytest.mark.parametrize("skew", [{}, SALT_ALL, {"share": 0.1}])
def test_two_and_three_hops_match_brute_force(spark, skew):
    edges = _edges_with_hot_parent()
    df = spark.createDataFrame(edges, "child string, parent string")
    assert Counter(map(tuple, joins.two_hop(df, **skew).collect())) == _brute_paths(edges, 2)
    assert Counter(map(tuple, joins.three_hop(df, **skew).collect())) == _brute_paths(edges, 3)
    distinct = {tuple(r) for r in joins.distinct_two_hop(df, **skew).collect()}
    assert distinct == set(_brute_paths(edges, 2))


def test_salted_join_matches_plain_join(spark):
    left = spark.createDataFrame([(i % 3 if i < 90 else i, f"l{i}") for i in range(100)], "a int, x string")
    right = spark.createDataFrame([(i % 5, f"r{i}") for i in range(20)], "b int, y string")
    plain = left.join(right, left.a == right.b)
    salted = joins.salted_join(left, right, "a", "b", share=0.01)
    assert rows(salted) == rows(plain)


def test_ancestors_match_breadth_first_search(spark):
    edges = _edges_with_hot_parent(60) + [("a", "b"), ("b", "c"), ("c", "a"), ("z", "z")]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {(d, a): g for d, a, g in joins.ancestors(df, **SALT_ALL).collect()}
    parents = {}
    for c, p in set(edges):
        parents.setdefault(c, []).append(p)
    expected = {}
    for start in parents:
        seen, queue = {}, deque((p, 1) for p in parents[start])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            queue.extend((q, depth + 1) for q in parents.get(node, []))
        expected.update({(start, a): g for a, g in seen.items()})
    assert got == expected


F6 = ["factoryname addressed", "North  Mill 1", "Red Forge\t1", "3M Plant 2", "Lost Works 9",
      "Padded Key 01", "Misaddressed Goods 1", "id name", "1 Port Town", "2 Hill", "2 Vale",
      "4 Unused", "5 District 2", ""]
F6_JOINED = [("District", "Hill"), ("District", "Vale"), ("North Mill", "Port Town"),
             ("Plant", "Hill"), ("Plant", "Vale"), ("Red Forge", "Port Town")]


@pytest.mark.parametrize("skew", [{}, SALT_ALL])
def test_factory_address_fixture(spark, skew):
    records = classify_records(lines_df(spark, F6))
    assert rows(link(records, **skew)) == F6_JOINED
    sides = rows(records)
    assert ("factory", "2", "District") in sides and ("address", "1", "Port Town") in sides
    assert ("address", "2", "Hill") in sides and ("factory", "01", "Padded Key") in sides


def test_expand_in_chunks(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "k string, n long")
    got = Counter(r.k for r in joins.expand(df, "n", chunk=4).collect())
    assert got == {"a": 25, "b": 1, "c": 10}


def test_pairs_of_a_key_that_is_hot_on_both_sides_spread_over_cells(spark):
    # Each key is made up; key 0 holds a third of the rows of both sides.
    side = lambda name: spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("__k"), F.col("id").alias(name), F.lit(1).alias("__n"))
    left, right = side("x"), side("y")
    hot = joins._hot_keys(left, right, 0.01)
    assert [r["__k"] for r in hot.collect()] == [0]
    cells = (joins._salted(left, hot, ["x"], left=True).groupBy("__k", "__salt").agg(F.count("*").alias("l"))
             .join(joins._salted(right, hot, ["y"], left=False).groupBy("__k", "__salt").agg(F.count("*").alias("r")),
                   ["__k", "__salt"]).where("__k = 0").selectExpr("l * r AS pairs").collect())
    assert sum(c.pairs for c in cells) == 1_000_000 and max(c.pairs for c in cells) < 0.03 * 1_000_000


def test_copies_of_a_repeated_pair_come_from_several_tasks(spark):
    left = spark.range(200_000).select(F.lit("k").alias("k"), F.lit("a").alias("x"))
    right = spark.createDataFrame([("k", "b")] * 2, "k string, y string")
    with_setting = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in with_setting}
    try:
        for name, value in with_setting.items():
            spark.conf.set(name, value)
        made = (joins.link_tables(left, right, "k", share=0.01).groupBy(F.spark_partition_id()).count().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in made) == 400_000 and max(r["count"] for r in made) < 200_000


def test_joins_of_empty_tables(spark):
    none = spark.createDataFrame([], "child string, parent string")
    assert joins.two_hop(none).collect() == joins.three_hop(none).collect() == []


def test_a_founder_with_many_children_is_split_by_default(spark):
    # Made-up family list: one founder parents 300,000 children and has three parents.
    kids = spark.range(300_000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("child"),
                                       F.lit("F").alias("parent"))
    edges = kids.unionByName(spark.createDataFrame([("F", "G1"), ("F", "G2"), ("F", "G3")],
                                                   "child string, parent string"))
    paths = joins.two_hop(edges)
    assert paths.count() == 900_000
    assert paths.where(F.col("grandparent") == "G2").count() == 300_000


def test_cycles_of_any_length_and_their_groups(spark):
    ring = [(f"r{i:03}", f"r{(i + 1) % 200:03}") for i in range(200)]
    line = [(f"l{i}", f"l{i + 1}") for i in range(30)]
    edges = ring + line + [("self", "self"), ("b", "a"), ("a", "b"), ("b", "c"), ("c", "b"), ("b", "a"),
                           ("l30", "r000"), ("r005", "a"), ("x", None)]
    found = joins.cycles(spark.createDataFrame(edges, "child string, parent string"))
    expected = [(f"r{i:03}", "r000", 200) for i in range(200)] + [("self", "self", 1)]
    assert rows(found) == sorted(expected + [(p, "a", 3) for p in "abc"])
    assert joins.cycles(spark.createDataFrame(line, "child string, parent string")).count() == 0
