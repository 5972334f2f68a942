"""Texts of Arrow batches as numpy byte arrays, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Bytes with A-Z lower-cased, and white space as one kind of blank.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[9, 10, 11, 12, 13]] = 32


def chunks(texts: pa.Array, *, pad: int = 0,
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, starts)`` of successive texts, about ``chunk_bytes`` at a time.

    ``pad`` blanks precede every text, so ``starts`` has one more entry than there are texts
    and no text is empty if ``pad`` is positive. Null texts are empty. One text is never
    split, so memory follows the longest text.
    """
    values = texts.cast(pa.binary()).to_pylist()
    blank = b" " * pad
    first, parts, size = 0, [], 0
    for row, value in enumerate(values):
        parts.append(blank + (value or b""))
        size += len(parts[-1])
        if size >= chunk_bytes or row == len(values) - 1:
            starts = np.zeros(len(parts) + 1, np.int64)
            np.cumsum([len(p) for p in parts], out=starts[1:])
            yield first, np.frombuffer(b"".join(parts), np.uint8), starts
            first, parts, size = row + 1, [], 0

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
# A random 64-bit value per byte, equal for both cases of A-Z.
BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)[FOLD]
STEP = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes whose bits all depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the first word of each text.

    Words are runs without the bytes that ``blank`` marks, by default ASCII white space. Each text must follow a blank, as ``chunks`` gives
    with ``pad=1``. Prefix sums of a polynomial hash give all words at once.
    """
    blank = blank[data]
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.flatnonzero(np.append(~blank[:-1] & blank[1:], not blank[-1]))
    powers = np.full(len(data), STEP, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.cumsum(BYTE_VALUES[data] * powers, dtype=np.uint64)
    # Dividing by the power at its start makes a word's hash the same wherever it stands.
    inverse = np.full(len(data), pow(STEP, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    hashes = mixed((sums[last] - sums[first - 1]) * inverse[first])
    return hashes, np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words is one run; a text without words has an empty set.
    """
    for _, data, starts in chunks(texts, pad=1):
        hashes, bounds = word_hashes(data, starts)
        runs = hashes[:max(len(hashes) - words + 1, 0)]
        for offset in range(1, words):
            runs = mixed(runs) + hashes[offset:offset + len(runs)]
        runs = mixed(runs)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(runs[start:end - words + 1])
            elif end > start:
                whole = hashes[start:start + 1]
                for offset in range(start + 1, end):
                    whole = mixed(whole) + hashes[offset]
                yield mixed(whole + np.uint64(end - start))
            else:
                yield hashes[:0]
