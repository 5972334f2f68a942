"""Mix sources to target weights by copying documents, with pivotal dependent rounding.

Every source gets a share of the words to take. A document of a source then deserves
``target / source size`` copies, seldom a whole number. Rounding pairs documents: words move
from the fractional copy of one to that of the other, in a random direction whose odds keep
both expectations, until one of the two is whole. The words taken from a pair never change,
so a source misses its target by at most part of one document.

Pairs meet in groups of bounded size, spread by a hash of the document id, and each group
leaves at most one fractional document. These residuals meet in the next, smaller level,
until each source has one left. Only ids and sizes are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.storage import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of the whole text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...], share: float,
                   limit: float) -> DataFrame:
    """``source, source_size, documents, target`` per source.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all words. No target exceeds ``limit`` times its source; what a source cannot use is shared
    again by weight.
    """
    if not 0 <= share <= limit:
        raise ValueError("share must lie between 0 and limit")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("documents"))
    ranked = numbered(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", "documents", weight.alias("weight")),
                    "sources")
    most = F.col("source_size") * float(limit)
    words = (ranked.agg(F.sum("source_size")).first()[0] or 0) * float(share)
    # The level is the number of words per unit of weight. It rises as more sources are full.
    level, full = 0.0, -1
    while True:
        held = F.col("weight") * level >= most
        found = ranked.agg(F.count_if(held), F.sum(F.when(held, most)),
                           F.sum(F.when(~held, F.col("weight")))).first()
        if found[0] == full or not found[2]:
            break
        full, level = found[0], (words - (found[1] or 0.0)) / found[2]
    return ranked.select("source", "source_size", "documents",
                         F.least(F.col("weight") * level, most).alias("target"))


def round_pairs(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> int:
    """Make all but at most one of ``shares`` whole, in place; return the one left or -1.

    Keeps ``sum(sizes * shares)`` and the expectation of each share.
    """
    open_one = -1
    for i in range(len(sizes)):
        if not 0.0 < shares[i] < 1.0:
            continue
        if open_one < 0:
            open_one = i
            continue
        j = open_one
        to_i = min((1.0 - shares[i]) * sizes[i], shares[j] * sizes[j])
        to_j = min(shares[i] * sizes[i], (1.0 - shares[j]) * sizes[j])
        moved = to_i if draws[i] * (to_i + to_j) < to_j else -to_j
        fills, empties = (i, j) if moved > 0 else (j, i)
        moved = abs(moved)
        filled = moved >= (1.0 - shares[fills]) * sizes[fills]
        emptied = moved >= shares[empties] * sizes[empties]
        shares[fills] = 1.0 if filled else shares[fills] + moved / sizes[fills]
        shares[empties] = 0.0 if emptied else shares[empties] - moved / sizes[empties]
        open_one = next((k for k in (i, j) if 0.0 < shares[k] < 1.0), -1)
    return open_one


def mix_sources(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, limit: float = 2.0, group_rows: int = 20_000,
                seed: int = 0) -> DataFrame:
    """How many copies of each document, and so how many of its words, the mix takes.

    Returns ``id_column, size, source_size, target, taken, copies``. Sizes count words. A
    document without words has size 0, takes nothing and keeps one copy. Reruns on equal rows
    agree; repeated rows are rounded one by one. An empty table gives no rows.
    """
    sizes = stored(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size")), "sizes")
    targets = source_targets(sizes, weights=weights, share=share, limit=limit)
    largest = targets.agg(F.max("documents")).first()[0] or 0

    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    groups = F.ceil(F.col("documents") / group_rows)
    level = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
             .select("id", sizes["source"].alias("source"), "size", "source_size", "target",
                     F.floor(ratio).cast("long").alias("copies"),
                     (ratio - F.floor(ratio)).alias("share"),
                     F.pmod(F.xxhash64("id", F.lit(seed)), groups).alias("part")))
    schema = level.schema
    spread = F.xxhash64("id", F.lit(seed), F.lit(1))

    def halve(key, group):
        # From large to small, so that a small document is likely to be left.
        group = group.sort_values(["size", "_order"], ascending=False, ignore_index=True)
        shares = group["share"].to_numpy(copy=True)
        draws = (group["_order"].to_numpy().astype("uint64") >> np.uint64(11)) / 2.0 ** 53
        left = round_pairs(group["size"].to_numpy(dtype=float), shares, draws)
        if left >= 0 and key[2]:
            shares[left] = float(draws[left] < shares[left])
            left = -1
        whole = np.arange(len(shares)) != left
        group.loc[whole, "copies"] += shares[whole].astype("int64")
        group["share"] = np.where(whole, 0.0, shares)
        return group[schema.names]

    settled = [level.filter("share = 0")]
    waiting = level.filter("share > 0")
    parts = max(1, math.ceil(largest / group_rows))
    while True:
        rounded = stored(
            waiting.withColumn("_order", spread)
            .groupBy("source", "part", F.lit(parts == 1).alias("_last"))
            .applyInPandas(halve, schema), "rounded")
        settled.append(rounded.filter("share = 0"))
        if parts == 1:
            break
        parts = math.ceil(parts / group_rows)
        waiting = rounded.filter("share > 0").withColumn(
            "part", F.floor(F.col("part") / group_rows).cast(schema["part"].dataType))
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    return every.select(F.col("id").alias(id_column), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")
