"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation rotates the principal axes of the vectors until the signs of the
rotated coordinates lose as little as possible. Each table takes a few of those signs as its key,
from several rotations. Vectors that agree in all signs of any table are compared by the cosine
of the original vectors, so no link below the threshold is returned; the number of tables is
chosen so that a pair at the threshold is expected to meet with the wanted probability.

Equal vectors are one row until the end. A table cell with many vectors is compared in square
blocks over several tasks. Tasks return counts and one link per vector, never pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.components import connected_components
from keyline.llm.storage import stored


@dataclass
class SignTables:
    """Centre of the vectors and, per table, the directions whose signs make its key."""

    centre: np.ndarray
    directions: list[np.ndarray]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per vector (row) and table (column)."""
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - self.centre
        return np.stack([((units @ d > 0) @ (1 << np.arange(d.shape[1]))).astype(np.int64)
                         for d in self.directions], 1)


def quantising_rotation(axes: np.ndarray, random: np.random.Generator, rounds: int) -> np.ndarray:
    """The rotation of projected vectors that brings them closest to their own signs."""
    rotation = np.linalg.qr(random.standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(axes @ rotation).T @ axes)
        rotation = (left @ right).T
    return rotation


def learn_tables(sample: np.ndarray, *, bits: int, tables: int, rounds: int = 30, seed: int = 0) -> SignTables:
    """Sign tables from a sample of vectors (rows).

    Fewer vectors than axes tell nothing about directions; they share the one cell of one table.
    """
    if len(sample) < sample.shape[1]:
        return SignTables(np.zeros(sample.shape[1]), [np.zeros((sample.shape[1], 0))])
    random = np.random.default_rng(seed)
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = units.mean(0)
    _, _, axes = np.linalg.svd(units - centre, full_matrices=False)
    projected, directions = (units - centre) @ axes.T, []
    while len(directions) < tables:
        turned = axes.T @ quantising_rotation(projected, random, rounds)
        columns = random.permutation(turned.shape[1])
        per_rotation = max(1, len(columns) // bits)
        directions += [turned[:, columns[i * bits:(i + 1) * bits]] for i in range(per_rotation)]
    return SignTables(centre, directions[:tables])


def block_links(left: pd.DataFrame, right: pd.DataFrame | None, table: int, least: float) -> pd.DataFrame:
    """``a, b, links``: per row the first it is linked with, and how many vectors it links to.

    Compares ``left`` with ``right``, or with itself. Pairs that meet in an earlier table are
    left to that table.
    """
    def parts(rows):
        vectors = np.stack(rows["vector"]).astype(np.float64)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.stack(rows["keys"])

    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    units, keys = parts(rows)
    split = 0 if right is None else len(left)
    i, j = np.nonzero((units[:split or None] @ units[split:].T) >= least)
    j += split
    chosen = i < j
    i, j = i[chosen], j[chosen]
    fresh = ~(keys[i, :table] == keys[j, :table]).any(1)
    i, j = i[fresh], j[fresh]
    copies = rows["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    roots = np.arange(len(rows))
    while True:
        low = np.minimum(roots[i], roots[j])
        changed = roots.copy()
        np.minimum.at(changed, i, low)
        np.minimum.at(changed, j, low)
        if (changed == roots).all():
            break
        roots = changed
    nodes, linked = rows["node"].to_numpy(), links > 0
    return pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]], "links": links[linked].astype("int64")})


def near_duplicates(embeddings: DataFrame, *, least_cosine: float = 0.93, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label", recall: float = 0.995,
                    cell_rows: int = 512, block_rows: int = 2048, sample_rows: int = 10_000,
                    seed: int = 0) -> DataFrame:
    """``id_column, n_links, component_id, kept`` for every row.

    Rows link if their labels are equal and their cosine reaches ``least_cosine``. Null labels and
    vectors that are null, zero, or hold null or non-finite numbers link with nothing. Vectors
    are compared with those of equal length. ``kept`` is true for the smallest id of each
    component. Each length has rotations of its own, learned from about ``sample_rows`` vectors;
    a table is expected to hold few different lengths.
    """
    whole = (F.exists(vector_column, lambda x: x != 0)
             & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.when(
        F.coalesce(whole, F.lit(False)) & F.col(label_column).isNotNull(), F.col(vector_column)).alias("vector"))
    classes = stored(rows.filter("vector IS NOT NULL").groupBy("label", "vector")
                     .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    shapes = (classes.groupBy(F.size("vector").alias("length"), "label").count()
              .groupBy("length").agg(F.max("count").alias("largest"), F.sum("count").alias("total")).collect())
    if not shapes:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    shares = F.create_map(*(F.lit(x) for s in shapes for x in (s.length, min(1.0, sample_rows / s.total))))
    drawn = classes.filter(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 20))
                           <= F.element_at(shares, F.size("vector")) * (1 << 20)).select("vector")
    samples: dict[int, list] = {}
    for (vector,) in drawn.collect():
        samples.setdefault(len(vector), []).append(vector)
    tables = {}
    for shape in shapes:
        bits = min(shape.length, max(1, ceil(log2(max(shape.largest / cell_rows, 1)))))
        agree = (1 - acos(least_cosine) / pi) ** bits
        tables[shape.length] = learn_tables(np.array(samples[shape.length], dtype=np.float64), bits=bits, seed=seed,
                                            tables=max(2, ceil(log(1 - recall) / log(1 - agree))))

    def add_keys(batches):
        for batch in batches:
            vectors, keys = batch.column(2), [None] * batch.num_rows
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                places = np.flatnonzero(lengths == length)
                values = np.array(vectors.take(pa.array(places)).to_pylist(), dtype=np.float64)
                for place, key in zip(places, tables[length].keys(values)):
                    keys[place] = key
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                             ["label", "node", "vector", "copies", "keys"])

    keyed = classes.select("label", "node", "vector", "copies")
    keyed = stored(keyed.mapInArrow(add_keys, keyed.withColumn("keys", F.array().cast("array<long>")).schema), "keys")
    keyed = keyed.withColumn("length", F.size("vector"))
    cell = ["label", "length", "table", "key"]
    entries = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    # Cells with one vector have nothing to compare.
    cells = entries.groupBy(*cell).count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / block_rows))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    squares = (entries.join(cells.drop("count"), cell).withColumn("part", part).withColumn("other", F.explode(every))
               .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(key, group):
        group = group.sort_values("node", ignore_index=True)
        _, _, table, _, low, high = key
        if low == high:
            return block_links(group, None, table, least_cosine)
        first = (group["part"] == low).to_numpy()
        if first.all() or not first.any():
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        return block_links(group[first], group[~first], table, least_cosine)

    found = stored(squares.select(*cell, "low", "high", "part", "node", "copies", "vector", "keys")
                   .groupBy(*cell, "low", "high").applyInPandas(compare, "a long, b long, links long"), "links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = (classes.join(links, "node", "left").join(connected_components(found), "node", "left")
              .select("label", "vector", "copies", "links", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "id").cast("long")
    return (rows.join(joined, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
