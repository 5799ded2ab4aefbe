"""Byte-level BPE: whole texts to token ids and back, from a file of ranked merges.

A text is cut into words by the vocabulary's split pattern. A word starts as single bytes;
of all neighbouring parts whose concatenation has a rank, the lowest-ranked are merged, the
leftmost first, until none is left. Each distinct word is folded once per worker and looked
up afterwards. Decoding concatenates the ids' byte strings.
"""

from __future__ import annotations

import base64
import functools
import heapq
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.common import utf8
from tierline.llm.tokens import WordCache

#: Distinct words that a worker remembers, about 100 MB, and rows that it converts at once.
KNOWN_WORDS, ROWS = 400_000, 1_000
#: How the 50k vocabularies cut texts: contractions, letters, digits and signs with a blank before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word. A heap of ranked neighbours keeps even very long words near linear time."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = following[start]
        if middle < 0 or middle >= n or following[middle] != end:
            continue  # one of the two parts has been merged since
        following[start], following[middle] = end, -1
        if end < n:
            before[end] = start
            rank = ranks.get(word[start:following[end]])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, following[end]))
        if start:
            rank = ranks.get(word[before[start]:end])
            if rank is not None:
                heapq.heappush(waiting, (rank, before[start], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:following[at]]])
        at = following[at]
    return ids


class ByteVocabulary:
    """Ranked merges read from ``path``: a base64 byte string and its rank on each line."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._pieces = {rank: piece for piece, rank in self.ranks.items()}
        self._words = regex.compile(split).findall
        self._known = WordCache(self._fold, KNOWN_WORDS)

    def _fold(self, word: str) -> bytes:
        ids = merge_word(word.encode(), self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._known.__getitem__, self._words(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def vocabulary(path: str, split: str) -> ByteVocabulary:
    """One vocabulary per worker process and file, kept for its next tasks."""
    return ByteVocabulary(path, split)


def _with_binary(df: DataFrame, source: str, added: str, convert: Callable[[pa.Array], list[bytes]]) -> DataFrame:
    """``df`` with the binary column ``added``, worked out from ``source``; a column of that name is replaced."""
    kept = [c for c in df.columns if c != added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                made = pa.array(convert(rows.column(len(kept))), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], made], [*kept, added])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(added, T.BinaryType())])
    return df.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)), F.col(source).alias("_source")).mapInArrow(run, schema)


def encode(df: DataFrame, path: str, *, split: str = SPLIT, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: each whole text's token ids as little-endian unsigned 32-bit integers, no special tokens.

    A null or empty text has no ids. Every row stays, repeated ones too; a column named like
    ``ids`` is replaced. ``path`` must be readable by every worker.
    """
    return _with_binary(df, text, ids, lambda column: [
        vocabulary(path, split).encode(t or "") for t in column.to_pylist()])


def decode(df: DataFrame, path: str, *, split: str = SPLIT, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that each row's ``ids`` stand for; null ids decode to no bytes."""
    return _with_binary(df, ids, decoded, lambda column: [vocabulary(path, split).decode(i) for i in utf8(column)])
