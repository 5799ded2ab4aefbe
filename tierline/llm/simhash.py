"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into fewer segments than bits may differ, so that two linked
fingerprints agree on some segment up to one bit. Each segment is indexed once per bit with
that bit left out; fingerprints that share such a signature meet in one task, where the
whole fingerprints are compared. Equal fingerprints enter the index once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import utf8, written
from tierline.operators.graph import connected_components

#: Fingerprints with one signature that are compared block by block; beyond it, each one's
#: possible neighbours are looked up instead, which grows with their number, not its square.
COMPARED = 16_384


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of the lower-cased (A-Z) words' shingles, each hashed by XXH64.

    A bit is set if it is set in more than half of the hashes, repeats counted. Fewer words
    than a shingle count as one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)),
                             repeat(seed)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row's whole text."""
    kind = docs.select(doc_id).schema.simpleString()[len("struct<"):-1]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(got.view(np.int64))],
                                             [doc_id, "fingerprint"])

    return docs.select(doc_id, text).mapInArrow(prints, f"{kind}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment: few enough that one of them differs by one bit at most."""
    n = max(1, max_bits // 2 + 1)
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _index(max_bits: int):
    """Rows (signature, fingerprint): every segment once for each bit left out of it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (first, width) in enumerate(_segments(max_bits)):
                part = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
                for bit in range(width):
                    left = part & ~np.uint64(1 << bit)
                    if width > 32:  # keep room for the names of segment and bit
                        left = left * np.uint64(0x9E3779B97F4A7C15) & np.uint64(~0xFFFF & (1 << 64) - 1)
                        name = k << 8 | bit
                    else:
                        name = (k << 8 | bit) << 40
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((left | np.uint64(name)).view(np.int64)), pa.array(prints.view(np.int64))],
                        ["signature", "fingerprint"])
    return build


def _close(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the sorted, distinct ``prints`` that differ in ``max_bits`` bits or fewer."""
    if len(prints) <= COMPARED:
        step = max(1, 4_000_000 // len(prints))
        found = [np.nonzero(np.bitwise_count(prints[i:i + step, None] ^ prints[None, :]) <= max_bits)
                 + (i,) for i in range(0, len(prints), step)]
        a, b = (np.concatenate(x) for x in zip(*((p + i, q) for p, q, i in found)))
        keep = a < b
        return prints[a[keep]], prints[b[keep]]
    pairs = []
    for bits in chain.from_iterable(combinations(range(64), k) for k in range(1, max_bits + 1)):
        other = prints ^ np.uint64(sum(1 << b for b in bits))
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        hit = (prints[at] == other) & (prints < other)
        pairs.append((prints[hit], other[hit]))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def _relatives(max_bits: int):
    """From rows sorted by signature: each linked fingerprint with the smallest one it reaches.

    Links found in one batch are followed there, so that a large group of near copies costs
    a row for each member and not one for each pair.
    """
    def smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        x, y = ends[:len(a)], ends[len(a):]
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[x], root[y])
            new = root.copy()
            np.minimum.at(new, x, low)
            np.minimum.at(new, y, low)
            np.minimum.at(new, root[x], low)
            np.minimum.at(new, root[y], low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        moved = root != np.arange(len(nodes))
        return nodes[moved], nodes[root[moved]]

    def link(sign: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.concatenate([[0], np.flatnonzero(sign[1:] != sign[:-1]) + 1, [len(sign)]])
        sizes = np.diff(cuts)
        found = []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):  # small runs, all of a size at once
            runs = prints[cuts[:-1][sizes == size][:, None] + np.arange(size)]
            for i, j in combinations(range(size), 2):
                near = np.bitwise_count(runs[:, i] ^ runs[:, j]) <= max_bits
                found.append((runs[near, i], runs[near, j]))
        for k in np.flatnonzero(sizes > 8):
            found.append(_close(np.unique(prints[cuts[k]:cuts[k + 1]]), max_bits))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])
        if len(a):
            a, b = smallest(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             ["fingerprint", "relative"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_sign, kept = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            sign = np.concatenate([kept_sign, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([kept, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(sign):
                continue
            last = int(np.searchsorted(sign, sign[-1]))  # this run may go on in the next batch
            yield from link(sign[:last], prints[:last])
            kept_sign, kept = sign[last:], prints[last:]
        yield from link(kept_sign, kept)

    return walk


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents that a chain of links joins; a link is ``max_bits`` bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row. Null and empty texts have fingerprint
    zero and link like any other. Repeated rows stay; rows without an id belong to their
    group but never name it, unless no row of it has an id. Other columns are left out.
    """
    prints = written(with_fingerprint(docs, doc_id=doc_id, text=text, shingle=shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first"))
    links = (classes.select("fingerprint")
             .mapInArrow(_index(max_bits), "signature long, fingerprint long")
             .repartition("signature").sortWithinPartitions("signature")
             .mapInArrow(_relatives(max_bits), "fingerprint long, relative long"))
    links = written(links.distinct(), "fingerprint-links")
    # Every linked fingerprint and its relative share the relative as their meeting point.
    edges = links.unionByName(links.select(F.col("relative").alias("fingerprint"), "relative"))
    linked = connected_components(edges, "fingerprint", "relative")
    groups = (classes.join(linked, "fingerprint", "left")
              .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group")))
    names = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = groups.join(names, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
