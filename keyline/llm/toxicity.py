"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

Each model takes a discount off the number of its texts that hold a word and gives what it took to
words by their continuation count: after how many different words a word occurs, in texts of both
classes. Rare words thus have nearly the same probability in both models, up to a constant, which is
left out.

A toxic text is mostly made of ordinary words. Its likelihood is that of an ordinary text in which a
toxic word stands at any one place. Compared with the likelihood as an ordinary text, that is the
mean of the ratio of both models over all words. Its logarithm is the score; a ratio below one
counts as one, as ordinary words do not make up for insults. A logistic curve, fitted on labelled
texts that the counts have not seen, turns the score into a probability.

Counts come from all labelled texts and stay in Spark tables. Only the words that speak for toxicity
are sent to the tasks, as many as the labelled texts show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.storage import stored
from keyline.llm.textbytes import FOLD, STEP, chunks, mixed, word_hashes

SCORE_BINS = 4096
# Every text counts as if it had so many ordinary words more, so one word does not decide alone.
MORE_WORDS = 50

# Bytes with A-Z lower-cased, and all ASCII characters but letters and digits as blanks.
WORDS = FOLD.copy()
WORDS[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ToxicityModel:
    """Sorted word hashes with the evidence of each, by how much its ratio exceeds one, and the curve."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    slope: float = 1.0
    middle: float = 1.0

    def of(self, words: np.ndarray) -> np.ndarray:
        """The evidence of each word; 0 for all that do not speak for toxicity."""
        if not len(self.words):
            return np.zeros(len(words))
        places = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[places] == words, self.evidence[places], 0.0)


def text_words(texts: pa.Array, **options) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, words, text of each word, words per text)`` of successive texts."""
    for first, data, starts in chunks(texts, pad=1, **options):
        words, bounds = word_hashes(WORDS[data], starts)
        lengths = np.diff(bounds)
        yield first, words.view(np.int64), np.repeat(np.arange(len(lengths)), lengths), lengths


def count_words(labelled: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: the texts of each class that hold a word."""
    def count(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, words, text, _ in text_words(batch.column(0), chunk_bytes=1 << 22):
                once = mixed(words.view(np.uint64) + text.astype(np.uint64) * np.uint64(STEP))
                used = np.unique(once, return_index=True)[1]
                found, which = np.unique(words[used], return_inverse=True)
                toxic = np.bincount(which, labels[first + text[used]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(toxic), pa.array(np.bincount(which, minlength=len(found)) - toxic)],
                    ["word", "toxic", "ordinary"])

    return (labelled.select("text", F.col("toxic").cast("long"))
            .mapInArrow(count, "word long, toxic long, ordinary long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def count_continuations(labelled: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``word, after``: how many different words each ``wanted`` word (a sorted hash) follows.

    All texts count, whatever their class. The row with a NULL word has the sum of all other words.
    """
    def pairs(batches):
        for batch in batches:
            for _, words, text, _ in text_words(batch.column(0), chunk_bytes=1 << 22):
                hashes = words.view(np.uint64)
                near = text[:-1] == text[1:]
                found, at = np.unique((mixed(hashes[:-1]) + hashes[1:])[near], return_index=True)
                last = words[1:][near][at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(last, mask=~np.isin(last, wanted)), pa.array(found.view(np.int64))], ["word", "pair"])

    return (labelled.select("text").mapInArrow(pairs, "word long, pair long").distinct()
            .groupBy("word").agg(F.count("*").alias("after")))


def learn_words(labelled: DataFrame, discount: float) -> ToxicityModel:
    """The words that are likelier in toxic than in ordinary texts; none unless both classes have texts."""
    counts = stored(count_words(labelled), "words")
    classes = ("toxic", "ordinary")
    total = counts.agg(F.count("*").alias("words"), *[F.sum(c).alias(f"sum_{c}") for c in classes],
                       *[F.sum(F.least(F.col(c), F.lit(discount))).alias(f"taken_{c}") for c in classes]).first()
    if not total.sum_toxic or not total.sum_ordinary:
        return ToxicityModel()
    # What the discount left to a word, in units of what it gave to all words.
    kept = {c: F.greatest(F.col(c) - discount, F.lit(0.0)) / total[f"taken_{c}"] for c in classes}
    speaking = counts.select("word", *[kept[c].alias(c) for c in classes]).filter("toxic > ordinary").toArrow()
    order = np.argsort(speaking["word"].to_numpy())
    words, toxic, ordinary = (speaking[c].to_numpy()[order] for c in ("word", *classes))
    after = count_continuations(labelled, words).toArrow()
    # Half a continuation more for every word, and one for the words that the labelled texts lack.
    shared = np.full(len(words), 0.5)
    known = after.filter(after["word"].is_valid())
    shared[np.searchsorted(words, known["word"].to_numpy())] += known["after"].to_numpy()
    shared /= sum(after["after"].to_pylist()) + total.words / 2 + 1
    return ToxicityModel(words, ((toxic + shared) / (ordinary + shared) - 1).astype(np.float32))


def add_evidence(documents: DataFrame, model: ToxicityModel, text_column: str, name: str) -> DataFrame:
    """``documents`` with the logarithm of the mean ratio of all words of the text as ``name``."""
    schema = documents.withColumn(name, F.lit(0.0)).schema
    place = documents.columns.index(text_column)

    def score(batches):
        for batch in batches:
            ratios = np.zeros(batch.num_rows)
            for first, words, text, lengths in text_words(batch.column(place)):
                ratios[first:first + len(lengths)] = np.log1p(
                    np.bincount(text, model.of(words), len(lengths)) / (lengths + MORE_WORDS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ratios)], [f.name for f in schema])

    return documents.mapInArrow(score, schema)


def fit_curve(scored: DataFrame) -> tuple[float, float]:
    """Slope and middle of a logistic curve from mean ratio to label, from a histogram.

    The middle makes the fewest errors; the median toxic text gets a probability of 0.95. If all
    texts speak alike, they stay below one half.
    """
    edges = scored.agg(F.min("_ratio"), F.max("_ratio")).first()
    if edges[0] is None or edges[0] == edges[1]:
        return 1.0, (edges[0] or 0.0) + 1.0
    width = (edges[1] - edges[0]) / SCORE_BINS
    bins = sorted(scored.groupBy(F.floor((F.col("_ratio") - edges[0]) / width).alias("bin"))
                  .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).collect())
    at, toxic, ordinary = np.array(bins, dtype=float).T
    errors = np.cumsum(toxic) + ordinary.sum() - np.cumsum(ordinary)
    best = np.flatnonzero(errors == errors.min())[0]
    after = at[best + 1] if best + 1 < len(at) else at[best] + 1
    middle = edges[0] + width * (at[best] + 1 + after) / 2
    above = np.cumsum(toxic) >= toxic.sum() / 2
    median = edges[0] + width * (at[np.argmax(above)] + 0.5)
    return float(np.log(19) / max(median - middle, width)), float(middle)


def train_toxicity(labelled: DataFrame, *, discount: float = 2.0) -> ToxicityModel:
    """Fit the model on ``doc_id, text, toxic`` rows (1 toxic, 0 ordinary).

    Rows with a null label are left out; null texts are empty. Three quarters of the texts, by
    a hash of the id, are counted; the others fit the curve. ``discount`` texts of each class are
    taken off every count. Without rows of both classes no text counts as toxic.
    """
    labelled = stored(labelled.filter("toxic IN (0, 1)").select(
        "text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("_fold")), "labelled")
    model = learn_words(labelled.filter("_fold > 0"), discount)
    held = add_evidence(labelled.filter("_fold = 0").select("text", "toxic"), model, "text", "_ratio")
    model.slope, model.middle = fit_curve(stored(held.select("_ratio", "toxic"), "curve"))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text_column: str = "text",
                   score: str = "score") -> DataFrame:
    """``documents`` with the probability that the whole text is toxic.

    Null and empty texts get the score of a text without evidence. A column named ``score`` is replaced.
    """
    ratio = f"{score}_ratio"
    while ratio in documents.columns:
        ratio += "_"
    steep = (F.col(ratio) - float(model.middle)) * float(model.slope)
    probability = 1 / (1 + F.exp(-F.greatest(F.least(steep, F.lit(30.0)), F.lit(-30.0))))
    return add_evidence(documents, model, text_column, ratio).withColumn(score, probability).drop(ratio)
