"""Ranked word search over all documents for a batch of queries.

A first pass counts the documents, their terms and, for the terms of the queries, the documents
that hold them. The second pass folds what every term of a document could add to a score into a
sketch: an array of cells, where each cell keeps the largest value of the terms hashed to it. Looking
up a query's terms in the sketch gives a score that the document cannot exceed. The documents of a
block are then scored exactly in descending order of that bound, until the bound falls below the
lowest score that still ranks.

Each task keeps the best documents of its own part for every query; Spark merges these short lists.
Queries go to all tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.storage import numbered
from keyline.llm.textbytes import chunks, word_hashes

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
PARTING = np.ones(256, bool)
PARTING[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SKETCH_CELLS = 1 << 11
# Documents whose sketches are in memory at the same time, and documents scored exactly at a time.
BLOCK = 1 << 10
STEP = 64
# Queries that are sent to the tasks together.
QUERY_BLOCK = 1 << 12
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Queries:
    """Distinct terms of a block of queries: ``terms`` sorted, ``members`` the places of each query's."""

    terms: np.ndarray
    members: list[np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms with repeats, and the documents that hold a query term."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """Whole-number weight of each query term, larger for rarer ones."""
        ratio = (2 * self.documents + 2) / (2 * self.holding + 1)
        return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, terms per text, text, term, count)`` for chunks of texts, in order of text and term."""
    for row, data, starts in chunks(texts, pad=1):
        hashes, bounds = word_hashes(data, starts, blank=PARTING)
        lengths = np.diff(bounds)
        text = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(text)])
        yield row, lengths, text[new], hashes[new], np.diff(np.append(new, len(text)))


def query_terms(texts: list[str | None]) -> Queries:
    found = [np.unique(terms) for terms in _terms_of_each(texts)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Queries(terms, [np.searchsorted(terms, f) for f in found])


def _terms_of_each(texts: list[str | None]) -> Iterator[np.ndarray]:
    for _, lengths, text, term, _ in text_terms(pa.array(texts, pa.string())):
        yield from np.split(term, np.searchsorted(text, np.arange(1, len(lengths))))


def _places(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each term stands among the sorted ``wanted`` ones, or -1."""
    if not len(wanted):
        return np.full(len(terms), -1)
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    return np.where(wanted[at] == terms, at, -1)


def count_corpus(documents: DataFrame, queries: Queries, text: str) -> Corpus:
    """The numbers that scores depend on, over all documents."""
    wanted = queries.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more places count the documents and their terms.
        totals = np.zeros(len(wanted) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in text_terms(batch.column(0)):
                at = _places(term, wanted)
                totals[:-2] += np.bincount(at[at >= 0], minlength=len(wanted))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "n"])

    totals = np.zeros(len(wanted) + 2, np.int64)
    for place, n in documents.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return Corpus(int(totals[-2]), int(totals[-1]), totals[:-2])


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def searcher(queries: Queries, corpus: Corpus, k: int):
    """A task that returns the best ``k`` of its documents for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = corpus.weights()
        cells = (queries.terms % np.uint64(SKETCH_CELLS)).astype(np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.members]
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for row, lengths, text, term, count in text_terms(batch.column(1)):
                norm = 50 + 50 * lengths * corpus.documents // max(corpus.length, 1)
                gains = 1_000_000_000 * count // (1000 * count + 20 * norm[text])
                for start in range(0, len(lengths), BLOCK):
                    part = slice(*np.searchsorted(text, [start, start + BLOCK]))
                    size = min(BLOCK, len(lengths) - start)
                    search_block(ids[row + start:row + start + size], text[part] - start, term[part], gains[part],
                                 weights, cells, best)
        for query, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)],
                                             ["place", "id", "score"])

    def search_block(ids, text, term, gains, weights, cells, best) -> None:
        sketch = np.zeros((SKETCH_CELLS, len(ids)))
        np.maximum.at(sketch.reshape(-1), (term % np.uint64(SKETCH_CELLS)).astype(np.int64) * len(ids) + text, gains)
        # Only terms of queries can add to a score; they are found by document and place.
        place = _places(term, queries.terms)
        held = place >= 0
        keys = text[held] * len(queries.terms) + place[held]
        order = np.argsort(keys)
        keys, gains = np.append(keys[order], -1), np.append(gains[held][order], 0)
        for query, members in enumerate(queries.members):
            if not len(members):
                continue
            # Sums of whole numbers far below 2 ** 53 are exact in doubles.
            bounds = (weights[members].astype(float) @ sketch[cells[members]]).astype(np.int64)
            scores, found = best[query]
            least = scores[-1] if len(scores) == k else 1
            candidates = np.flatnonzero(bounds >= least)
            candidates = candidates[np.argsort(-bounds[candidates], kind="stable")]
            for start in range(0, len(candidates), STEP):
                chosen = candidates[start:start + STEP]
                if bounds[chosen[0]] < least:
                    break
                wanted = chosen[:, None] * len(queries.terms) + members
                at = np.searchsorted(keys[:-1], wanted)
                exact = np.where(keys[at] == wanted, gains[at], 0) @ weights[members]
                kept = exact >= least
                scores, found = best_of(np.append(scores, exact[kept]), np.append(found, ids[chosen[kept]]), k)
                least = scores[-1] if len(scores) == k else 1
            best[query] = scores, found
    return search


def search_documents(documents: DataFrame, queries: DataFrame, *, document: str = "doc_id", text: str = "text",
                     query: str = "item_id", query_text: str = "text", k: int = 50) -> DataFrame:
    """``query, rank, document, score``: the ``k`` documents that fit each query best.

    Terms are compared with A-Z as lower case. A term counts more the rarer it is, and less with each
    repeat in a document and in longer documents. Only scores above 0 rank; equal scores rank by
    ascending ``document``, a whole number, with NULL last. Rows are ranked as they are: repeated
    documents and queries each have their own places. NULL and empty texts match nothing, and other
    columns are ignored.
    """
    asked = numbered(queries.select(F.col(query).alias("query"), F.col(query_text).alias("asked")),
                     [F.col("query"), F.col("asked")], "number")
    blocks = [r[0] for r in asked.select(F.floor(F.col("number") / QUERY_BLOCK)).distinct().collect()]
    texts = documents.select(F.col(document).cast("long").alias("id"), F.col(text).alias("text"))
    found = []
    for block in sorted(blocks):
        rows = asked.where(F.floor(F.col("number") / QUERY_BLOCK) == block).orderBy("number").collect()
        terms = query_terms([r.asked for r in rows])
        corpus = count_corpus(texts, terms, "text")
        best = texts.mapInArrow(searcher(terms, corpus, k), "place long, id long, score long")
        found.append(best.withColumn("number", F.col("place") + block * QUERY_BLOCK))
    if not found:
        found = [texts.where("false").select(*[F.lit(0).cast("long").alias(c) for c in ("number", "id", "score")])]
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= k).join(asked, "number"))
    return ranked.select(F.col("query").alias(query), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(document), "score")
