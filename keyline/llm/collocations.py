"""Phrases of two and three words that occur together more often than their parts suggest.

Words are ranked by frequency, and the frequent ones are known by their rank. Pairs of ranks fall
into square tiles. A tile with many pairs is counted in a dense array, addressed by the pair itself;
pairs in thinly filled tiles, and those of rarer words, are sorted and counted as coordinates. The
frequent pairs are then ranked in turn and paired with the word that follows, which counts phrases
of three words in the same way.

Each task counts its own texts, and Spark adds up the counts by phrase, so nothing that grows with
the texts passes through one place. Two tables are sent to all tasks, both of fixed size: the ranks
of the most frequent units, and a bit table of the frequent ones. The bit table only tells which
pairs cannot be frequent; exact totals decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.storage import stored
from keyline.llm.textbytes import chunks, mixed, word_hashes

# ASCII bytes that end a piece of text, and those that only part words.
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
GAPS = ENDS.copy()
GAPS[[9, 32]] = True

RANKED = 1 << 16
TILE = 1 << 10
FILTER_BITS = 1 << 27
# Pairs counted together in a task; a tile is dense with one pair for every eight of its cells.
BUFFER = 1 << 21
DENSE = TILE * TILE // 8

WORDS = "lang string, key long, word string, n long"
PAIRS = "first long, second long, key long, n long"


@dataclass(frozen=True)
class Frequent:
    """Units (words or pairs) that may start or continue a frequent phrase."""

    ranked: np.ndarray  # keys in order of their value
    ranks: np.ndarray
    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1 beyond the ranked ones."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.ranked, keys), len(self.ranked) - 1)
        return np.where(self.ranked[at] == keys, self.ranks[at], -1)


def frequent_units(counts: DataFrame) -> Frequent:
    """The ranks and the bit table of a table with ``key`` and ``n``; both have a fixed size at most."""
    top = counts.orderBy(F.desc("n"), "key").limit(RANKED).select("key").collect()
    keys = np.array([r.key for r in top], np.int64).view(np.uint64)
    order = np.argsort(keys)
    cell = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    # Spark numbers the buckets of its bitmaps from 1, and the bits within each from 0.
    filled = counts.groupBy(F.bitmap_bucket_number(cell + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell + 1)).alias("bits"))
    for bucket, part in filled.collect():
        part = np.frombuffer(part, np.uint8)
        bits[(bucket - 1) * len(part):bucket * len(part)] = part
    return Frequent(keys[order], order, bits)


def texts_as_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
    """``(word keys, piece of each word, where the words stand)`` for the texts of a batch, in chunks.

    A key depends on the word, A-Z lower-cased, and on the language of its text.
    """
    languages = mixed(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
    for row, data, starts in chunks(batch.column(0), pad=1):
        hashes, bounds = word_hashes(data, starts, blank=GAPS)
        gap = GAPS[data]
        first = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        text = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
        yield (mixed(hashes ^ languages[row + text]), np.cumsum(ENDS[data])[first] + text, (data, gap, first, row + text))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk of texts with their counts."""
    for batch in batches:
        languages = batch.column(2)
        for keys, _, (data, gap, first, rows) in texts_as_words(batch):
            found, at, counts = np.unique(keys, return_index=True, return_counts=True)
            if not len(found):
                continue
            ends = np.append(np.flatnonzero(gap[1:] & ~gap[:-1]) + 1, len(data))
            begins = first[at]
            ends = ends[np.searchsorted(ends, begins)]
            raw = data.tobytes()
            words = pa.array([raw[a:b].lower() for a, b in zip(begins, ends)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(rows[at])), pa.array(found.view(np.int64)), words, pa.array(counts)],
                ["lang", "key", "word", "n"])


def count_pairs(first: np.ndarray, second: np.ndarray, firsts: Frequent, seconds: Frequent):
    """``(first, second, count)`` of the distinct pairs of two aligned arrays of keys."""
    a, b = firsts.rank(first), seconds.rank(second)
    ranked = (a >= 0) & (b >= 0)
    tiles = np.where(ranked, (a // TILE) * (RANKED // TILE) + b // TILE, -1)
    full = np.flatnonzero(np.bincount(tiles[ranked], minlength=1) >= DENSE)
    sparse = ~np.isin(tiles, full)
    by_rank = [keys.ranked[np.argsort(keys.ranks)] for keys in (firsts, seconds)]
    for tile in full:
        inside = tiles == tile
        cells = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        row, column = tile // (RANKED // TILE) * TILE, tile % (RANKED // TILE) * TILE
        yield by_rank[0][row + used // TILE], by_rank[1][column + used % TILE], cells[used]
    x, y = first[sparse], second[sparse]
    if len(x):
        order = np.lexsort((y, x))
        x, y = x[order], y[order]
        starts = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
        yield x[starts], y[starts], np.diff(np.append(starts, len(x)))


def pair_counter(words: Frequent, pairs: Frequent | None):
    """A task that counts pairs of frequent words, or frequent pairs with the word that follows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            if kept:
                first, second = (np.concatenate(part) for part in zip(*kept))
                for x, y, n in count_pairs(first, second, pairs or words, words):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v.view(np.int64)) for v in (x, y, mixed(x * np.uint64(3) + y))] + [pa.array(n)],
                        ["first", "second", "key", "n"])
                kept.clear()

        for batch in batches:
            for keys, piece, _ in texts_as_words(batch):
                near = piece[:-1] == piece[1:]
                if pairs is None:
                    may = words.may_hold(keys)
                    chosen = near & may[:-1] & may[1:]
                    kept.append((keys[:-1][chosen], keys[1:][chosen]))
                else:
                    joined = mixed(keys[:-1] * np.uint64(3) + keys[1:])
                    may = near & pairs.may_hold(joined)
                    chosen = may[:-1] & may[1:]
                    kept.append((joined[:-1][chosen], keys[2:][chosen]))
                if sum(len(first) for first, _ in kept) >= BUFFER:
                    yield from counted()
        yield from counted()
    return count


def mine_collocations(documents: DataFrame, *, text: str = "text", language: str = "lang", least: int = 10,
                      covered: int = 50, most: int = 2000) -> DataFrame:
    """The leading phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs;
    A-Z count as lower case. ``a`` is how often a phrase of two or three words occurs within pieces, at
    least ``least`` times. Cut in two where that gives the lowest score, ``l`` and ``r`` are the counts
    of its parts, and ``score`` is ``1000000 * a * a / (l * r)``, rounded down. ``n`` counts all words
    of the language. A pair is left out when a phrase of three words that holds it makes up ``covered``
    percent of its occurrences. The ``most`` phrases with the highest scores are returned, equal scores
    by ``a`` and then by phrase.

    Empty and NULL texts have no words, a NULL language is ``und``, repeated rows count each time and
    other columns are ignored.
    """
    lang = F.coalesce(F.col(language), F.lit("und"))
    texts = documents.select(F.col(text).alias("text"), F.xxhash64(lang).alias("code"), lang.alias("lang"))
    add = lambda table, *by: table.groupBy(*by).agg(F.sum("n").alias("n"))
    words = stored(add(texts.mapInArrow(count_words, WORDS), "lang", "key", "word"), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    known = frequent_units(frequent)
    count = lambda pairs, name: stored(
        add(texts.select("text", "code").mapInArrow(pair_counter(known, pairs), PAIRS), "first", "second", "key")
        .where(F.col("n") >= least), name)
    pairs = count(None, "pairs")
    triples = count(frequent_units(pairs), "triples")

    word = lambda i: frequent.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}"),
                                     F.col("n").alias(f"n{i}"), *([F.col("lang")] if i == 1 else []))
    two = (pairs.select("key", F.col("first").alias("w1"), F.col("second").alias("w2"), F.col("n").alias("a"))
           .join(word(1), "w1").join(word(2), "w2"))
    head = two.select(F.col("key").alias("first"), "w1", "w2", "word1", "word2", "n1", F.col("a").alias("n12"), "lang")
    tail = pairs.select(F.col("first").alias("w2"), F.col("second").alias("w3"), F.col("n").alias("n23"),
                        F.col("key").alias("rest"))
    three = stored(triples.select("first", F.col("second").alias("w3"), F.col("n").alias("a"))
                   .join(head, "first").join(tail, ["w2", "w3"]).join(word(3), "w3"), "three-words")
    longer = (three.select(F.explode(F.array("first", "rest")).alias("key"), "a")
              .groupBy("key").agg(F.max("a").alias("longest")))

    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = lambda a, l, r: F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(a) * exact(a)),
                                            exact(l) * exact(r))
    cut = lambda l, r, k: F.struct(score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    two = (two.join(longer, "key", "left")
           .where(F.coalesce(100 * exact("longest") < covered * exact("a"), F.lit(True)))
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut("n1", "n2", 1).alias("cut")))
    three = three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                         F.least(cut("n1", "n23", 1), cut("n12", "n3", 2)).alias("cut"))
    ranked = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = lambda table, *by: table.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", *by).orderBy(*order))).where(F.col("rank") <= most)
    # A first choice within parts of each language leaves few phrases to rank in one place.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = best(best(ranked.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts))), "part").drop("part", "rank"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             F.col("total").alias("n"), "score")
