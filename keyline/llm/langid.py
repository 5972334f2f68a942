"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths run over the bytes of a
window, each keeps its strongest response, and a softmax over those gives a probability per
language. The text takes the mean of its windows, weighted by their bytes, so every part of a
long text counts.

Training runs in numpy on a bounded sample of labelled windows; scoring runs in the tasks on
whole texts, a few hundred windows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.textbytes import FOLD, chunks

UNKNOWN = "und"
BATCH_WINDOWS = 256


@dataclass
class ByteNetwork:
    """Byte embeddings, per width a filter matrix and bias, and the softmax layer."""

    languages: list[str]
    window: int
    widths: tuple[int, ...]
    weights: list[np.ndarray]


def cut_windows(data: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover all texts, blank at their ends, with text number and bytes of each."""
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-lengths // window))
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[text] + within * window
    sizes = np.minimum(window, starts[text + 1] - first)
    place = np.minimum(first[:, None] + np.arange(window), max(len(data) - 1, 0))
    rows = data[place] if len(data) else np.full(place.shape, 32, np.uint8)
    rows[np.arange(window) >= sizes[:, None]] = 32
    return FOLD[rows], text, sizes


def patches(embedded: np.ndarray, width: int) -> np.ndarray:
    """Each run of ``width`` embedded bytes as one row: windows x positions x (width * size)."""
    count, length, size = embedded.shape
    step = embedded.strides
    return np.lib.stride_tricks.as_strided(
        embedded, (count, length - width + 1, width * size), (step[0], step[1], step[2]), writeable=False)


def forward(network: ByteNetwork, rows: np.ndarray):
    """Probabilities by window, and what training needs of the way there."""
    embedding, *filters, dense, bias = network.weights
    embedded = np.ascontiguousarray(embedding[rows])
    peaks, places = [], []
    for width, matrix in zip(network.widths, filters):
        response = patches(embedded, width) @ matrix
        peaks.append(response.max(1))
        places.append(response)
    features = np.maximum(np.concatenate(peaks, 1), 0)
    scores = features @ dense + bias
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True), features, embedded, places


def train_network(rows: np.ndarray, targets: np.ndarray, languages: list[str], *,
                  widths: tuple[int, ...] = (2, 3, 4), filters: int = 12, size: int = 8, steps: int = 600,
                  batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit the network to windows with language numbers by Adam on cross-entropy."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * (2.0 / shape[0]) ** 0.5).astype(np.float32)
    weights = [random.standard_normal((256, size)).astype(np.float32) * np.float32(0.5),
               *(draw(w * size, filters) for w in widths),
               draw(len(widths) * filters, len(languages)), np.zeros(len(languages), np.float32)]
    network = ByteNetwork(languages, rows.shape[1], tuple(widths), weights)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(rows), batch)
        inputs = rows[chosen]
        chances, features, embedded, responses = forward(network, inputs)
        error = chances
        error[np.arange(batch), targets[chosen]] -= 1
        error /= batch
        gradients = [np.zeros_like(w) for w in weights]
        gradients[-2], gradients[-1] = features.T @ error, error.sum(0)
        back = (error @ weights[-2].T) * (features > 0)
        for k, (width, response) in enumerate(zip(network.widths, responses)):
            part = back[:, k * filters:(k + 1) * filters]
            peak = response.argmax(1)
            # Only the strongest position of each filter learns.
            seen = patches(embedded, width)[np.arange(batch)[:, None], peak]
            gradients[1 + k] = np.einsum("bfi,bf->if", seen, part)
            spread = (part[:, :, None] * weights[1 + k].T[None]).reshape(batch, filters, width, size)
            for offset in range(width):
                np.add.at(gradients[0], inputs[np.arange(batch)[:, None], peak + offset], spread[:, :, offset])
        for w, g, m, v in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / steps / 1.1) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return network


def train_languages(labelled: DataFrame, *, window: int = 192, sample_texts: int = 3000,
                    seed: int = 0, **settings) -> ByteNetwork | None:
    """Fit a network on ``doc_id, text, lang`` rows; null languages are left out.

    The sample holds about ``sample_texts`` texts, equally many per language where there are
    enough, drawn by a hash of the id, with up to four windows of each. None without rows.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = max(1, sample_texts // len(languages))
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, each / counts[k])))), F.col("lang"))
    # Random places of a text are as good as its beginning.
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.greatest(F.length("text") - 4 * window, F.lit(1))) + 1
    sample = (labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20))
              .select("lang", F.substring("text", start, F.lit(4 * window)).alias("text"))
              .orderBy("lang", F.xxhash64("text")).toArrow())
    numbers = np.array([languages.index(x) for x in sample["lang"].to_pylist()], dtype=np.int64)
    rows, targets = [np.zeros((0, window), np.uint8)], [np.zeros(0, np.int64)]
    for first, data, starts in chunks(pa.array(sample["text"].to_pylist(), pa.string())):
        found, text, sizes = cut_windows(data, starts, window)
        enough = sizes > window // 4
        rows.append(found[enough])
        targets.append(numbers[first + text[enough]])
    rows, targets = np.concatenate(rows), np.concatenate(targets)
    if not len(rows):
        return None
    return train_network(rows, targets, languages, seed=seed, **settings)


def identify_languages(documents: DataFrame, network: ByteNetwork | None, *, text_column: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` with the most likely language of the whole text and its probability.

    Texts without any letter, null and empty ones included, get ``und`` and 0. Columns that have
    the names of the results are replaced.
    """
    if text_column in (language, score):
        raise ValueError(f"{text_column} cannot be both text and result")
    documents = documents.drop(language, score)
    if network is None:
        return documents.withColumn(language, F.lit(UNKNOWN)).withColumn(score, F.lit(0.0))
    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    free = "_".join(["lettered", *documents.columns])
    marked = documents.withColumn(free, lettered)
    schema = documents.withColumn(language, F.lit("")).withColumn(score, F.lit(0.0)).schema
    place = documents.columns.index(text_column)

    def identify(batches):
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, chance = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, data, starts in chunks(batch.column(place), chunk_bytes=1 << 19):
                rows, text, sizes = cut_windows(data, starts, network.window)
                found = np.concatenate([forward(network, rows[i:i + BATCH_WINDOWS])[0]
                                        for i in range(0, len(rows), BATCH_WINDOWS)])
                edges = np.flatnonzero(np.diff(text, prepend=-1))
                weight = np.maximum(sizes, 1)[:, None]
                means = np.add.reduceat(found * weight, edges) / np.add.reduceat(weight, edges)
                last = first + len(means)
                best[first:last], chance[first:last] = means.argmax(1), means.max(1)
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, np.clip(chance, 0, 1), 0.0))], [f.name for f in schema])

    return marked.mapInArrow(identify, schema)
