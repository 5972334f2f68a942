"""Equi-joins that stay balanced when one key holds a large share of the rows.

Relationship data is skewed: a few founders parent a tenth of all children, a few address
ids are shared by a tenth of all factories. A plain shuffle join sends every pair of such a
key to one task. ``salted_join`` counts the rows of each key on both sides with a partial
aggregate. Each key that makes more than a given share of all pairs is cut into a grid: the rows
of both sides are dealt into parts, and each part of one side meets each part of the other in a
cell of its own. Fewer than ``1 / share`` keys can be that hot, so their table stays small.

Repeated rows are collapsed to one row with a multiplicity before joining and expanded again
at the end. A row with very many repeats is joined in pieces, so its copies spread as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Most repeats that one joined row stands for.
PIECE = 1_000
# Copies generated per chunk when repeated rows are expanded after a join.
EXPAND_CHUNK = 10_000


def _hot_keys(left: DataFrame, right: DataFrame, share: float) -> DataFrame:
    """``__k, __lparts, __rparts``: the grid of each key with more than ``share`` of the work.

    The work of a key is its rows plus its pairs; ``__n`` is the number of repeats of a row.
    """
    rows = F.col("__n").cast("double")
    none = F.lit(0.0)
    work = F.col("__l") + F.col("__r") + F.col("__l") * F.col("__r")
    everything = Observation()
    counts = (left.select("__k", rows.alias("__l"), none.alias("__r"))
              .unionByName(right.select("__k", none.alias("__l"), rows.alias("__r")))
              .where(F.col("__k").isNotNull())
              .groupBy("__k").agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
              .withColumn("__work", work)
              .observe(everything, F.sum("__work").alias("work")))
    largest = counts.orderBy(F.desc("__work")).limit(ceil(1 / share))
    found = largest.collect()
    least = share * (everything.get["work"] or 0.0) if found else 0.0
    grids = []
    for key, lrows, rrows, made in found:
        if made > least:
            cells = ceil(made / least)
            # Parts of about equal size on both sides need the fewest copies of rows.
            lparts = min(cells, max(1, round((cells * max(lrows, 1) / max(rrows, 1)) ** 0.5)))
            grids.append((key, lparts, ceil(cells / lparts)))
    schema = largest.select("__k", F.lit(0).alias("__lparts"), F.lit(0).alias("__rparts")).schema
    return left.sparkSession.createDataFrame(grids, schema)


def _salted(side: DataFrame, hot: DataFrame, row_cols: Sequence[str], *, left: bool) -> DataFrame:
    """``side`` with the cell of the grid in ``__salt``, one copy of a row per cell it meets in."""
    own, other = ("__lparts", "__rparts") if left else ("__rparts", "__lparts")
    part = F.pmod(F.xxhash64(*row_cols), F.col(own)).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda i: (
        part * F.col("__rparts") + i if left else i * F.col("__rparts") + part))
    return (side.join(F.broadcast(hot), "__k", "left")
            .select(*side.columns, F.explode(F.coalesce(cells, F.array(F.lit(0)))).alias("__salt")))


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *,
                repeats: tuple[str, str] | None = None, share: float | None = None) -> DataFrame:
    """Inner equi-join of ``left.left_key = right.right_key`` with hot keys spread out.

    A key with more than ``share`` of all rows and pairs (by default one part in as many as
    the session has shuffle partitions) is cut into a grid of cells of about that share. A hash
    of the whole row deals it to its part, so a recomputed task places every row as before.
    ``repeats`` names a column per side that tells how many equal rows a row stands for. Column
    names of the two sides must not clash. NULL keys never match.
    """
    if share is None:
        share = 1 / int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lcols, rcols = list(left.columns), list(right.columns)
    lk = left.withColumn("__k", F.col(left_key))
    rk = right.withColumn("__k", F.col(right_key))
    lcount, rcount = (F.col(c) for c in repeats) if repeats else (F.lit(1), F.lit(1))
    hot = _hot_keys(lk.withColumn("__n", lcount), rk.withColumn("__n", rcount), share)
    ls, rs = _salted(lk, hot, lcols, left=True), _salted(rk, hot, rcols, left=False)
    # A broadcast chosen at run time would join the rows where they were before the exchange,
    # with all copies of a repeated row in one task.
    return ls.join(rs.hint("merge"), ["__k", "__salt"], "inner").select(*lcols, *rcols)


def pieces(df: DataFrame, weight: str, piece: str, size: int = PIECE) -> DataFrame:
    """Split rows that repeat more than ``size`` times; ``piece`` numbers the parts of a row."""
    last = F.floor((F.col(weight) - 1) / size).cast("long")
    return (df.withColumn(piece, F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn(weight, F.least(F.lit(size).cast("long"), F.col(weight) - F.col(piece) * size)))


def weighted(df: DataFrame, columns: Sequence[str], weight: str = "n") -> DataFrame:
    """Distinct rows of ``columns`` with their number of repeats as ``weight``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def expand(df: DataFrame, weight: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column.

    Rows are generated in chunks of at most ``chunk`` copies, so a row with a very large
    weight never builds one huge array; generation streams through the task.
    """
    keep = [c for c in df.columns if c != weight]
    w = F.col(weight).cast("long")
    chunks = df.select(*keep, w.alias("__w"),
                       F.explode(F.sequence(F.lit(0).cast("long"),
                                            F.floor((w - 1) / chunk).cast("long"))).alias("__c"))
    size = F.least(F.lit(chunk).cast("long"), F.col("__w") - F.col("__c") * chunk).cast("int")
    return chunks.select(*keep, F.explode(F.array_repeat(F.lit(0), size)).alias("__r")).drop("__r")


def shared(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared folder when several plan branches read it.

    The self-joins read their (distinct, weighted) edges four times: both join sides and the
    hot-key counts of each. Checkpointing them once replaces four parses of the raw lines by
    one, and cuts the lineage.
    """
    from keyline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def link_tables(left: DataFrame, right: DataFrame, on: str, *, keep_key: bool = True,
                weight: str | None = None, **skew) -> DataFrame:
    """Many-to-many inner join on the column ``on``: every pair of rows with equal keys.

    Each side's repeated rows are collapsed to one row with a count (read once from a
    checkpoint), hot keys are salted, and the output repeats each pair ``count * count``
    times. When both sides already hold distinct rows with their counts in the column
    ``weight``, they are used as they are. Columns other than ``on`` (and ``weight``) must
    differ between the sides. NULL keys never match.
    """
    lcols = [c for c in left.columns if c not in (on, weight)]
    rcols = [c for c in right.columns if c not in (on, weight)]
    if weight is None:
        lw = shared(weighted(left, [on, *lcols], "__nl"))
        rw = shared(weighted(right, [on, *rcols], "__nr"))
    else:
        lw, rw = left.withColumnRenamed(weight, "__nl"), right.withColumnRenamed(weight, "__nr")
    lw, rw = lw.withColumnRenamed(on, "__lk"), rw.withColumnRenamed(on, "__rk")
    joined = salted_join(pieces(lw, "__nl", "__pl"), pieces(rw, "__nr", "__pr"), "__lk", "__rk",
                         repeats=("__nl", "__nr"), **skew)
    out = joined.select(*([F.col("__lk").alias(on)] if keep_key else []), *lcols, *rcols,
                        (F.col("__nl") * F.col("__nr")).alias("__n"))
    return expand(out, "__n")


def two_hop_weighted(edges: DataFrame, child: str = "child", parent: str = "parent", *,
                     weight: str | None = None, **skew) -> DataFrame:
    """``start, mid, end, paths`` for every pair of edges start->mid, mid->end.

    ``paths`` is the number of edge pairs (repeated edges multiply); edges with very many
    repeats give several rows that sum up to it. When ``edges`` already
    holds distinct edges with their repeat count in the column ``weight``, it is used as is.
    """
    if weight is None:
        w = shared(weighted(edges, [child, parent]))
    else:
        w = edges.withColumnRenamed(weight, "n") if weight != "n" else edges
    a = w.select(F.col(child).alias("start"), F.col(parent).alias("mid"), F.col("n").alias("na"))
    b = w.select(F.col(child).alias("mid_b"), F.col(parent).alias("end"), F.col("n").alias("nb"))
    joined = salted_join(pieces(a, "na", "__pa"), pieces(b, "nb", "__pb"), "mid", "mid_b",
                         repeats=("na", "nb"), **skew)
    return joined.select("start", "mid", "end", (F.col("na") * F.col("nb")).alias("paths"))


def two_hop(edges: DataFrame, child: str = "child", parent: str = "parent", *,
            keep_mid: bool = False, **skew) -> DataFrame:
    """One row per path of exactly two edges: ``grandchild, grandparent``.

    Self-loops, cycles and repeated edges all count. With ``keep_mid`` the middle person is
    kept as ``mid`` (the order used by the text output).
    """
    paths = two_hop_weighted(edges, child, parent, **skew)
    cols = [F.col("start").alias("grandchild"), F.col("end").alias("grandparent")]
    if keep_mid:
        cols.append(F.col("mid"))
    return expand(paths.select(*cols, "paths"), "paths")


def distinct_two_hop(edges: DataFrame, child: str = "child", parent: str = "parent",
                     **skew) -> DataFrame:
    """Each ``grandchild, grandparent`` pair connected by at least one two-edge path, once."""
    paths = two_hop_weighted(edges, child, parent, **skew)
    return paths.select(F.col("start").alias("grandchild"),
                        F.col("end").alias("grandparent")).distinct()


def three_hop(edges: DataFrame, child: str = "child", parent: str = "parent", **skew) -> DataFrame:
    """One row per path of exactly three edges: ``great_grandchild, great_grandparent``.

    Two-edge paths are first summed per (start, end), so the second join sees each pair once
    with its number of routes.
    """
    w = shared(weighted(edges, [child, parent]))
    pairs = shared(two_hop_weighted(w, child, parent, weight="n", **skew)
                   .groupBy("start", "end").agg(F.sum("paths").alias("np")))
    c = w.select(F.col(child).alias("c_child"), F.col(parent).alias("c_parent"),
                 F.col("n").alias("nc"))
    joined = salted_join(pieces(pairs, "np", "__pp"), pieces(c, "nc", "__pc"), "end", "c_child",
                         repeats=("np", "nc"), **skew)
    out = joined.select(F.col("start").alias("great_grandchild"),
                        F.col("c_parent").alias("great_grandparent"),
                        (F.col("np") * F.col("nc")).alias("paths"))
    return expand(out, "paths")


def ancestors(edges: DataFrame, child: str = "child", parent: str = "parent", *,
              max_generations: int | None = None, **skew) -> DataFrame:
    """Transitive closure: ``descendant, ancestor, generations`` (length of the shortest chain).

    Breadth-first: each round extends the newest pairs by one edge (salting hot ancestors)
    and keeps only pairs not found before, so it ends after as many rounds as the longest
    shortest chain, cycles included. The distinct edges are checkpointed once. Found pairs go
    to a table in the shared folder, bucketed on the pair and partitioned by generation:
    each round appends only its new pairs, reads the previous round back by partition
    pruning, and anti-joins against the table bucket by bucket, so the pairs already found
    are never shuffled again.
    """
    spark = edges.sparkSession
    from keyline.session import ensure_checkpoint_dir, fresh_dir

    ensure_checkpoint_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair = ["descendant", "ancestor"]
    location = fresh_dir(spark, "ancestors")
    name = "keyline_ancestors_" + location.rsplit("-", 1)[-1]
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def append(rows: DataFrame, mode: str) -> None:
        (rows.select(*pair, "generations").write.mode(mode).format("parquet")
         .partitionBy("generations").bucketBy(buckets, *pair).option("path", location)
         .saveAsTable(name))

    step = (edges.select(F.col(child).alias("s_child"), F.col(parent).alias("s_parent"))
            .distinct().checkpoint())
    append(step.select(F.col("s_child").alias("descendant"), F.col("s_parent").alias("ancestor"),
                       F.lit(1).alias("generations")), "errorifexists")
    generation = 1
    while max_generations is None or generation < max_generations:
        found = spark.table(name)
        frontier = found.where(F.col("generations") == generation).select(*pair)
        reached = (salted_join(frontier, step, "ancestor", "s_child", **skew)
                   .select("descendant", F.col("s_parent").alias("ancestor")))
        new = reached.join(found.select(*pair), pair, "left_anti").distinct()
        generation += 1
        append(new.withColumn("generations", F.lit(generation)), "append")
        # A partition folder is written only for a round that found pairs.
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{location}/generations={generation}")):
            break
    # The schema is given because a graph without edges leaves no file to read it from.
    result = spark.read.schema(spark.table(name).schema).parquet(location)
    # The table was registered with an explicit location, so dropping it keeps the files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return result.select(*pair, F.col("generations").cast("int").alias("generations"))


# Rounds that only drop people without both a known child and a known parent, before any pairs are made.
TRIM_ROUNDS = 4


def cycles(edges: DataFrame, child: str = "child", parent: str = "parent", **skew) -> DataFrame:
    """People who are their own ancestors: ``person, cycle, people``.

    Two people share a ``cycle`` if each is an ancestor of the other. It is named by its smallest
    person, and ``people`` is their number; someone listed as their own parent is one too.

    People at the ends of acyclic lines are dropped first. Each further round joins the known
    descendant-ancestor pairs with themselves, which doubles the length of the chains that they span:
    a cycle of a thousand people takes ten rounds. The pairs among people in and between cycles are
    all kept, so this suits lists where cycles are errors, not ones that are mostly one large cycle.
    """
    pair = ["descendant", "ancestor"]
    pairs = shared(edges.select(F.col(child).alias("descendant"), F.col(parent).alias("ancestor")).dropna().distinct())
    for _ in range(TRIM_ROUNDS):
        parents = pairs.select(F.col("ancestor").alias("descendant")).distinct()
        children = pairs.select(F.col("descendant").alias("ancestor")).distinct()
        pairs = shared(pairs.join(parents, "descendant", "left_semi").join(children, "ancestor", "left_semi").select(*pair))
    known = pairs.count()
    while known:
        onwards = pairs.select(F.col("descendant").alias("through"), F.col("ancestor").alias("reached"))
        longer = salted_join(pairs, onwards, "ancestor", "through", **skew)
        pairs = shared(pairs.union(longer.select("descendant", "reached")).distinct())
        before, known = known, pairs.count()
        if known == before:
            break
    mutual = pairs.join(pairs.select(F.col("ancestor").alias("descendant"), F.col("descendant").alias("ancestor")), pair)
    return mutual.groupBy(F.col("descendant").alias("person")).agg(
        F.min("ancestor").alias("cycle"), F.count(F.lit(1)).alias("people"))
