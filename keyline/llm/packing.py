"""Pack tokenised documents into training sequences of a fixed length with little padding.

Every document becomes its token ids followed by an end id. Whole windows are cut off its
front; the rest of each document is one piece. Those pieces are spread over windows by
Karmarkar-Karp multiway differencing: partial partitions with the widest spread are merged so
that the fullest window of one meets the emptiest of the other, until one partition of nearly
equal windows is left. When a window exceeds the length, the group gets more windows.

Token ids are computed once, where the text is read. Only one small row per piece is shuffled
afterwards, and pieces are packed in groups of bounded size, so memory follows neither the
corpus nor a hot source. A text is tokenised as a whole: memory follows the longest text.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.storage import stored

END_ID = 0

# How byte-level BPE splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long")


def load_encoding(path: str):
    """The byte-level BPE of a ``tokenizers`` JSON file, as a ``tiktoken`` encoding.

    Both give the same ids; this one takes a quarter of the time. The file writes each byte as
    a printable character: printable Latin-1 as itself, the others from U+0100 on in order.
    """
    import tiktoken

    with open(path, encoding="utf-8") as handle:
        content = json.load(handle)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=special)


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, by a ``tokenizers`` JSON file.

    ``tiktoken`` refuses texts with very long runs of white space; ``tokenizers`` encodes these.
    """
    encoding, slower = load_encoding(path), None

    def encode(text: str) -> np.ndarray:
        nonlocal slower
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if slower is None:
                from tokenizers import Tokenizer

                slower = Tokenizer.from_file(path)
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut_pieces(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id",
               text_column: str = "text", length: int = 1024, part: int = 256) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its ids' checksum.

    Whole windows of ``length`` tokens come first, then pieces of ``part`` tokens, then the
    rest. Null texts count as empty and give one piece that holds only the end id. Repeated
    rows are separate documents.
    """
    id_type = documents.schema[id_column].dataType

    def cut(batches):
        encode = load_encoder(tokenizer_path)
        for batch in batches:
            columns = [[], [], [], [], []]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4", copy=False)
                whole = len(ids) - len(ids) % length
                for start in (*range(0, whole, length), *range(whole, len(ids), part)):
                    piece = ids[start:start + (length if start < whole else part)]
                    for column, value in zip(
                            columns, (key, start, len(piece), zlib.crc32(piece), len(ids))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                [id_column, "start", "length", "ids_crc32", "doc_tokens"])

    return (documents.select(F.col(id_column), F.col(text_column))
            .mapInArrow(cut, f"`{id_column}` {id_type.simpleString()}, {PIECE_SCHEMA}"))


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Items (as positions in ``sizes``) per window, by Karmarkar-Karp multiway differencing.

    A partial partition keeps only its filled windows, fullest first. Merging lays the
    fullest windows of one side over the emptiest of the other.
    """
    order = np.argsort(-sizes, kind="stable")
    heap = [(-int(sizes[i]), n, [(int(sizes[i]), (int(i),))]) for n, i in enumerate(order)]
    serial = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = len(a) + len(b) - windows
        if shared <= 0:
            merged = a + b
        else:
            free = len(a) - shared
            merged = a[:free] + b[:len(b) - shared] + [
                (x + y, (i, j)) for (x, i), (y, j) in zip(a[free:], reversed(b[-shared:]))]
        merged.sort(key=lambda w: -w[0])
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], serial, merged))
        serial += 1
    return [flatten(items) for _, items in heap[0][2]] if heap else []


def flatten(items) -> list[int]:
    """The leaves of nested pairs, without recursion."""
    found, waiting = [], [items]
    while waiting:
        item = waiting.pop()
        if isinstance(item, tuple):
            waiting.extend(reversed(item))
        else:
            found.append(item)
    return found


def fill_windows(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Near-equal windows of at most ``length``; their number rises until all fit."""
    windows = max(1, -(-int(sizes.sum()) // length))
    while True:
        packed = difference(sizes, windows)
        excess = sum(max(0, int(sizes[w].sum()) - length) for w in packed)
        if not excess:
            return packed
        windows += max(1, excess // length)


def pack_documents(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id",
                   text_column: str = "text", length: int = 1024, part: int = 256,
                   group_pieces: int = 1024) -> DataFrame:
    """Pieces of all documents with the sequence that holds each and its offset there.

    Returns ``id_column, start, length, ids_crc32, doc_tokens, sequence_id, offset``. Offsets
    of a sequence are gapless from 0. Pieces are packed in groups of about ``group_pieces``,
    drawn by a hash of the row, so equal ids or a hot source do not meet in one group; larger
    groups pad a little less and take longer. An empty table gives no rows.
    """
    pieces = stored(cut_pieces(documents, tokenizer_path, id_column=id_column,
                               text_column=text_column, length=length, part=part)
                    .withColumn("slot", F.monotonically_increasing_id()), "pieces")
    whole = F.col("length") == length
    groups = max(1, -(-pieces.filter(~whole).count() // group_pieces))
    full = pieces.filter(whole).select(
        id_column, "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed_columns = full.columns

    def pack(key, group):
        group = group.sort_values("slot", ignore_index=True)
        sizes = group["length"].to_numpy()
        for window, members in enumerate(fill_windows(sizes, length)):
            lengths = sizes[members]
            # Odd numbers, so that they differ from those of whole windows.
            group.loc[members, "sequence_id"] = 2 * ((key[0] << 24) + window) + 1
            group.loc[members, "offset"] = np.cumsum(lengths) - lengths
        return group[packed_columns]

    rest = (pieces.filter(~whole)
            .withColumn("sequence_id", F.lit(0).cast("long"))
            .withColumn("offset", F.lit(0).cast("long"))
            .groupBy(F.pmod(F.xxhash64("slot"), F.lit(groups)).alias("_group"))
            .applyInPandas(pack, full.schema))
    return full.unionByName(rest)
