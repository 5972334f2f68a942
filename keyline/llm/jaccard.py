"""Exact Jaccard join of texts as sets of word n-grams, by skipping over related sets.

1. Every text becomes a set of hashed n-grams; equal sets are one node from here on.
2. An inverted index holds the rarest n-grams of each set, as many as any similar set must
   share one of. Its lists are cut into blocks by set size and by the place of the n-gram in its
   set. Blocks that cannot hold a similar pair are skipped as a whole.
3. Sets that meet in a block are compared by short bit patterns, which tell at least how many
   n-grams two sets differ in. Without this, chance meetings of unlike short texts would join into
   one group that grows faster than the input.
4. Sets that still may be similar form a group. Within a group, overlaps of one set with all others
   are not counted anew: they are derived from those of a very similar set, by the lists of only
   those n-grams in which the two differ.

Frequencies come from a fixed slice of the hash range over all texts, which holds enough
n-grams of every set but small ones; those add all of theirs. No pair of a group is ever
shuffled: a group gives one row per set. Groups beyond ``task_grams`` are split, see
``group_links``.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.components import connected_components
from keyline.llm.storage import stored
from keyline.llm.textbytes import mixed, shingle_sets

# A side of at most this many small rows may be broadcast; counted before use.
BROADCAST_ROWS = 500_000
# Blocks of more sets than this are not compared by bit patterns; all of their sets form one group.
BLOCK_SETS = 10_000


def least_overlap(percent: int, size):
    """N-grams that a set of ``size`` shares at least with any similar set."""
    return -(-percent * size // 100)


def set_node(grams: np.ndarray) -> int:
    """A number for the set, equal for equal sets, whatever the order of their n-grams."""
    total = mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mixed(np.array([total]))[0].view(np.int64))


def parity_bits(grams: np.ndarray) -> bytes:
    """About one bit per n-gram: each is the parity of the number of n-grams that fall on it.

    Sets that differ in ``n`` n-grams differ in ``n`` bits at most. The number of bits is a power of
    two, so a longer pattern can be folded to the length of a shorter one.
    """
    count = max(64, 1 << (len(grams) - 1).bit_length())
    places = (grams & np.uint64(count - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=count) % 2 == 1, bitorder="little").tobytes()


def gram_table(documents: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """``id, size, node, sliced, grams, bits`` per text.

    ``grams`` has the n-grams in the slice, or all if those are fewer than the index needs, and
    ``bits`` the ``parity_bits`` of the set. Both are empty if the task has given the same set before.
    """
    id_type = documents.schema[id_column].dataType
    limit = slice_limit(percent)

    def read(batches):
        given = set()
        for batch in batches:
            sizes, nodes, sliced, grams, bits = [], [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                node, inside = set_node(found), int(np.searchsorted(found, np.uint64(limit)))
                enough = inside > len(found) - least_overlap(percent, len(found))
                sizes.append(len(found))
                nodes.append(node)
                sliced.append(inside)
                grams.append(found[:0] if node in given else found[:inside] if enough else found)
                bits.append(None if node in given or not len(found) else parity_bits(found))
                if len(given) < 1_000_000:
                    given.add(node)
            offsets = np.zeros(len(grams) + 1, np.int32)
            np.cumsum([len(g) for g in grams], out=offsets[1:])
            values = np.concatenate([*grams, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sliced, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                 pa.array(bits, pa.binary())],
                ["id", "size", "node", "sliced", "grams", "bits"])

    return documents.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(
        read, f"id {id_type.simpleString()}, size long, node long, sliced long, grams array<long>, bits binary")


def slice_limit(percent: int) -> int:
    """Hashes below this are counted for all sets: a third more than the index needs."""
    return int(min(0.49, 1.3 * (100 - percent) / 100 + 0.01) * 2 ** 64)


def index_lists(table: DataFrame, percent: int) -> DataFrame:
    """``gram, node, size, early``: the n-grams of each set that are indexed and shared.

    The order of n-grams is: the slice first, then rare before frequent. ``early`` marks those
    that also a set of equal or larger size could meet first.
    """
    # The best match of a set is one n-gram larger; for small sets even that is too different.
    table = table.filter(100 * F.col("size") >= percent * (F.col("size") + 1))
    entries = table.select("node", F.explode("grams").alias("gram"))
    sizes = table.groupBy("node").agg(F.first("size").alias("size"), F.first("sliced").alias("sliced"))
    shared = entries.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1")
    later = (~F.col("gram").between(0, slice_limit(percent) - 1)).cast("int")
    by_set = Window.partitionBy("node")
    ordered = by_set.orderBy("later", "sets", "gram")
    # The same set may come from several tasks; its n-grams count once.
    fresh = F.when(F.lag("gram").over(ordered) == F.col("gram"), 0).otherwise(1)
    ranked = (entries.join(shared, "gram").join(sizes, "node").withColumn("later", later).withColumn("fresh", fresh)
              .withColumn("rank", F.sum("fresh").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("in_slice", F.sum(F.when(F.col("later") == 0, F.col("fresh")).otherwise(0)).over(by_set))
              .withColumn("in_all", F.sum("fresh").over(by_set)).filter("fresh = 1"))
    # N-grams of one set only come first in their part of the order.
    place = F.when(F.col("later") == 0, F.col("sliced") - F.col("in_slice") + F.col("rank")).otherwise(
        F.col("size") - F.col("in_all") + F.col("rank"))
    least = F.ceil(F.col("size") * percent / 100)
    both = F.ceil(F.col("size") * (2 * percent) / (100 + percent))
    return (ranked.withColumn("place", place).filter(F.col("place") <= F.col("size") - least + 1)
            .select("gram", "node", "size", (F.col("place") <= F.col("size") - both + 1).alias("early")))


def near_pairs(lists: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all possibly similar sets within each run of equal ``lists``."""
    starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
    counts = np.diff(np.append(starts, len(lists)))
    lengths = np.array([len(b) for b in bits])
    # Sets of one list are compared at the length of its shortest pattern.
    common = np.repeat(np.minimum.reduceat(lengths, starts), counts)
    places, found = np.arange(len(lists)) - np.repeat(starts, counts), []
    for length in np.unique(common):
        rows = np.flatnonzero(common == length)
        folded = np.zeros((len(rows), length // 8), np.uint64)
        for own in np.unique(lengths[rows]):
            same = np.flatnonzero(lengths[rows] == own)
            patterns = np.frombuffer(b"".join([bits[r] for r in rows[same]]), np.uint64)
            folded[same] = np.bitwise_xor.reduce(patterns.reshape(len(same), own // length, length // 8), axis=1)
        size, place = sizes[rows], places[rows]

        def near(a, b):
            differ = np.bitwise_count(folded[a] ^ folded[b]).sum(axis=1, dtype=np.int64)
            return (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])

        many = np.repeat(counts, counts)[rows] > 16
        for step in range(1, 16):
            later = np.flatnonzero((place >= step) & ~many)
            if not len(later):
                break
            later = later[near(later, later - step)]
            found.append((rows[later], rows[later - step]))
        for start in np.flatnonzero(many & (place == 0)):
            waiting = np.arange(start, start + counts[np.searchsorted(starts, rows[start])])
            reached = []
            while len(waiting):
                if not reached:
                    reached, waiting = [waiting[0]], waiting[1:]
                current = reached.pop()
                close = near(waiting, np.full(len(waiting), current))
                found.append((rows[waiting[close]], np.full(close.sum(), rows[current])))
                reached.extend(waiting[close])
                waiting = waiting[~close]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *[a for a, _ in found]]), np.concatenate([none, *[b for _, b in found]])


def met_sets(lists: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets which may be similar, from the index and ``node, bits``.

    A block holds the sets of one list within a ratio of sizes. The smaller set of a similar pair
    has the shared n-gram early, so the sets of a block and of the next larger one are compared if
    the block has any early one.
    """
    # A little wider than the ratio, so that rounding never puts a pair two blocks apart.
    block = F.floor(F.log(F.col("size").cast("double")) / (-np.log(percent / 100) * (1 + 1e-9))).cast("int")
    lists = lists.withColumn("own", block)
    placed = lists.withColumn("block", F.explode(F.array("own", F.col("own") - 1)))
    blocks = placed.groupBy("gram", "block").agg(
        F.min(F.when(F.col("early") & (F.col("block") == F.col("own")), F.col("node"))).alias("head"),
        F.count("*").alias("sets"))
    placed = placed.join(blocks.filter("head is not null and sets > 1"), ["gram", "block"])
    large = placed.filter((F.col("sets") > BLOCK_SETS) & (F.col("node") != F.col("head"))).select(
        F.col("node").alias("a"), F.col("head").alias("b"))
    small = (placed.filter(F.col("sets") <= BLOCK_SETS).join(bits, "node")
             .select(F.xxhash64("gram", "block").alias("list"), "node", "size", "bits")
             .repartition("list").sortWithinPartitions("list"))

    def compare(batches):
        kept = None
        for batch in chain(batches, [None]):
            rows = kept if batch is None else pa.Table.from_batches([batch]) if kept is None else pa.concat_tables(
                [kept, pa.Table.from_batches([batch])])
            if rows is None or not rows.num_rows:
                continue
            lists = rows["list"].to_numpy()
            # The last list may go on in the next batch.
            end = len(lists) if batch is None else int(np.searchsorted(lists, lists[-1]))
            kept, rows = rows.slice(end), rows.slice(0, end)
            if end:
                a, b = near_pairs(lists[:end], rows["size"].to_numpy(), rows["bits"].to_pylist(), percent)
                nodes = rows["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return small.mapInArrow(compare, "a long, b long").unionByName(large).distinct()


def similar_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over similar pairs."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    grams, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(places, kind="stable")
    lists = np.split(owners[order], np.cumsum(np.bincount(places, minlength=len(grams)))[:-1])
    members = np.split(places, np.cumsum(sizes)[:-1])
    tally = lambda chosen: (np.bincount(np.concatenate([lists[g] for g in chosen]), minlength=count)
                            if len(chosen) else 0)
    roots, waiting = np.arange(count), np.ones(count, bool)
    overlap, current = None, None
    for _ in range(count):
        nearest = int(np.argmax(np.where(waiting, overlap, -1))) if current is not None else 0
        if current is None or not overlap[nearest] or not waiting[nearest]:
            nearest = int(np.argmax(waiting))
            overlap = tally(members[nearest])
        else:
            # Derive the overlaps of a set from those of the most similar one before it.
            overlap = (overlap + tally(np.setdiff1d(members[nearest], members[current], assume_unique=True))
                       - tally(np.setdiff1d(members[current], members[nearest], assume_unique=True)))
        current = nearest
        waiting[current] = False
        similar = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[current] - overlap))
        joined = np.unique(roots[similar])
        if len(joined) > 1:
            roots[np.isin(roots, joined)] = joined[0]
    return roots


def link_parts(parts: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` from each set to the first one it reaches within its ``met, part``."""
    def link(group):
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        nodes = group["node"].to_numpy()
        roots = similar_roots([np.asarray(g) for g in group["grams"]], percent)
        return pd.DataFrame({"a": nodes, "b": nodes[roots]})

    return parts.select("met", "part", "node", "grams").groupBy("met", "part").applyInPandas(link, "a long, b long")


def group_links(sets: DataFrame, percent: int, task_grams: int) -> DataFrame:
    """``node, component`` of all sets in groups, from their ``node, met, size, grams``.

    A group of more than ``task_grams`` n-grams is dealt out to several tasks, each of which also
    gets the same few dozen sets of the group, so that most of it ends in one component. What
    is left then are pairs between that component and the other sets, or among the others: each
    part of the others meets each part of the group. Pairs within one component need no look.
    """
    total = sets.groupBy("met").agg(F.sum("size").alias("weight"), F.count("*").alias("members"))
    sets = sets.join(total.withColumn("parts", F.ceil(F.col("weight") / task_grams)), "met")
    drawn = F.pmod(F.xxhash64("node"), F.greatest(F.floor(F.col("members") / 32), F.lit(1))) == 0
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part = lambda salt, parts: F.pmod(F.xxhash64("node", F.lit(salt)), parts)
    dealt = F.when((F.col("parts") > 1) & drawn, every).otherwise(F.array(part(1, F.col("parts"))))
    links = stored(link_parts(sets.withColumn("part", F.explode(dealt)), percent), "links")
    found = connected_components(links)
    large = sets.filter("parts > 1")
    if large.isEmpty():
        return found
    named = stored(large.select("node", "met", "size", "parts").join(found, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "named")
    most = (named.groupBy("met", "component").agg(F.count("*").alias("n"))
            .groupBy("met").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    named = named.join(most, "met").withColumn("other", F.col("component") != F.col("main"))
    others = named.filter("other").groupBy("met").agg(F.ceil(F.sum("size") / task_grams).alias("other_parts"))
    across = named.join(others, "met").select("node", "parts", "other_parts", "other").join(
        sets.select("node", "met", "grams"), "node")
    pairs = lambda own, all_: F.transform(F.sequence(F.lit(0).cast("long"), all_ - 1), own)
    wide = pairs(lambda i: i * F.col("parts") + part(2, F.col("parts")), F.col("other_parts"))
    tall = pairs(lambda j: part(3, F.col("other_parts")) * F.col("parts") + j, F.col("parts"))
    across = across.withColumn("part", F.explode(F.when(F.col("other"), F.array_union(wide, tall)).otherwise(wide)))
    return connected_components(links.unionByName(link_parts(across, percent)))


def jaccard_components(documents: DataFrame, *, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                       text_column: str = "text", task_grams: int = 2_000_000) -> DataFrame:
    """``id_column, n_shingles, component_id``: texts linked by similarity, directly or through others.

    Two texts link if their sets of ``words``-word runs, A-Z lower-cased, overlap in at least
    ``percent`` of their union. ``component_id`` is the smallest id in reach. Null texts and texts
    without words have no n-grams and stay alone. N-grams and sets are compared by 64-bit hashes.
    """
    table = stored(gram_table(documents, id_column, text_column, words, percent), "grams")
    lists = stored(index_lists(table, percent), "lists")
    bits = table.filter("bits is not null").groupBy("node").agg(F.first("bits").alias("bits"))
    met = stored(connected_components(met_sets(lists, bits, percent)), "groups")
    texts = (table.select("id", "node").join(met.withColumnRenamed("component", "met"), "node")
             .groupBy("node", "met").agg(F.min("id").alias("id")))
    texts = stored(texts, "chosen")
    if texts.count() <= BROADCAST_ROWS:
        texts = F.broadcast(texts)
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(texts, "id")

    def read(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(2), words))
            # Rows that repeat an id may have another text.
            same = [set_node(g) == n for g, n in zip(found, batch.column(0).to_pylist())]
            rows = [g.view(np.int64) for g, s in zip(found, same) if s]
            kept = batch.select([0, 1]).filter(pa.array(same, pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([len(g) for g in rows], pa.int64()), pa.array(rows, pa.list_(pa.int64()))],
                ["node", "met", "size", "grams"])

    sets = stored(chosen.select("node", "met", "text").mapInArrow(
        read, "node long, met long, size long, grams array<long>"), "sets")
    linked = stored(group_links(sets, percent, task_grams), "components")
    labelled = (table.select("id", "size", "node").join(linked, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    first = labelled.filter("size > 0").groupBy("component").agg(F.min("id").alias("first"))
    return labelled.join(first, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))
