"""Token ids on disk: grammar-compressed shards with random access to each document.

Re-Pair: the most frequent pairs of neighbouring ids become rules, again and again, and
the text is rewritten with the rules' names. A shard holds its rules, how many ids each of
them expands to, and where each document starts, so one document is decoded without the
rest. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm import files
from tierline.llm.common import utf8, written
from tierline.llm.tokens import encoder
from tierline.session import new_work_dir

MAGIC = b"RPS1"
HEADER = struct.Struct("<4s5q")  # magic, documents, rules, symbols, end mark, end id
#: A shard is closed at this many ids.
SHARD_IDS = 4_000_000
#: Pairs replaced together at most, and how often a pair must occur to be worth a rule.
PAIRS, LEAST = 8_000, 12


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are worth a rule, in order, and how often each occurs."""
    ordered = np.sort(pairs)
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
    counts = np.diff(np.append(at, len(ordered)))
    often = counts >= LEAST
    return ordered[at[often]], counts[often]


def find_rules(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs until no pair is worth a rule; returns the rules and the rewritten ids.

    Rules are named ``end + 1`` onward. ``end`` marks where documents end and is above all ids;
    no rule crosses it. Of the pairs replaced together, no id is the left part of one and the
    right part of another, so the order of replacement does not matter. All pairs are counted
    once; afterwards only those beside replaced places change. Names that fit in 16 bits stay
    there, since one wider name would double the size of all.
    """
    small = end < 60_000
    kind, pair_kind, bits = (np.uint16, np.uint32, 16) if small else (np.uint32, np.uint64, 32)
    shift, most = pair_kind(bits), (1 << bits) - 1 - end

    def pairs_at(places: np.ndarray) -> np.ndarray:
        return text[places].astype(pair_kind) << shift | text[places + 1]

    text = ids.astype(kind)
    rules = np.empty((0, 2), np.uint32)
    known, counts = _counted(text[:-1].astype(pair_kind) << shift | text[1:])
    while len(known):
        role = np.zeros(end + 1 + len(rules), np.uint8)
        chosen = []
        for pair in known[np.argsort(-counts, kind="stable")[:PAIRS]].tolist():
            a, b = pair >> bits, pair & (1 << bits) - 1
            if a != b and end not in (a, b) and role[a] != 2 and role[b] != 1 and len(rules) + len(chosen) < most:
                role[a], role[b] = 1, 2
                chosen.append(pair)
        if not chosen:
            break
        new = np.sort(np.array(chosen, pair_kind))
        # Small tables find the new name: number the left and the right parts of all new rules.
        parts = new >> shift, new & pair_kind((1 << bits) - 1)
        lefts, rights = (np.unique(x.astype(np.int64), return_inverse=True) for x in parts)
        names = np.full((len(lefts[0]), len(rights[0])), -1, np.int16)
        names[lefts[1], rights[1]] = np.arange(len(new))
        number = np.zeros(len(role), np.int16)
        number[lefts[0]], number[rights[0]] = np.arange(len(lefts[0])), np.arange(len(rights[0]))
        acts = role[text]
        places = np.flatnonzero((acts[:-1] == 1) & (acts[1:] == 2))
        name = names[number[text[places]], number[text[places + 1]]]
        places, name = places[name >= 0], name[name >= 0]
        # Pairs that touch a replaced place go, and those with a new name come.
        beside = np.zeros(len(text) + 1, bool)
        beside[places - 1] = beside[places] = beside[places + 1] = True
        gone = np.sort(pairs_at(np.flatnonzero(beside[:len(text) - 1])))
        counts = counts - (np.searchsorted(gone, known, "right") - np.searchsorted(gone, known))
        text[places] = end + 1 + len(rules) + name.astype(np.int64)
        keep = np.ones(len(text), bool)
        keep[places + 1] = False
        text = text[keep]
        moved = places - np.arange(len(places))
        beside = np.zeros(len(text) + 1, bool)
        beside[moved - 1] = beside[moved] = True
        come, times = _counted(pairs_at(np.flatnonzero(beside[:len(text) - 1])))
        often = counts >= LEAST
        known, counts = np.concatenate([known[often], come]), np.concatenate([counts[often], times])
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        rules = np.concatenate([rules, np.stack(parts, 1).astype(np.uint32)])
    return rules, text


class Shard:
    """A shard's documents, each decoded when asked for."""

    def __init__(self, raw: bytes):
        magic, docs, rules, symbols, self.end, self.end_id = HEADER.unpack_from(raw)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size
        kind = "<u2" if self.end + rules < 65_536 else "<u4"

        def take(dtype: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(raw, dtype, n, at)
            at += found.nbytes
            return found

        self.doc_ids, self.known = take("<i8", docs), take("u1", docs).astype(bool)
        self.starts = take("<u4", docs + 1)
        self._rules = take(kind, 2 * rules).reshape(-1, 2).astype(np.int64)
        self.lengths = np.concatenate([np.ones(self.end + 1, np.int64), take("<u4", rules)])
        self._symbols = take(kind, symbols)
        self._first = np.cumsum(self.lengths) - self.lengths
        flat = np.empty(int(self.lengths.sum()), np.uint32)
        flat[:self.end + 1] = np.arange(self.end + 1)
        flat[self.end] = self.end_id
        for k, (a, b) in enumerate(self._rules.tolist(), self.end + 1):
            at_, n = self._first[k], self.lengths[a]
            flat[at_:at_ + n] = flat[self._first[a]:self._first[a] + n]
            flat[at_ + n:at_ + self.lengths[k]] = flat[self._first[b]:self._first[b] + self.lengths[b]]
        self._flat = flat

    def ids(self, document: int) -> np.ndarray:
        """All ids of one document, its end id included."""
        symbols = self._symbols[self.starts[document]:self.starts[document + 1]]
        n = self.lengths[symbols]
        ends = np.cumsum(n)
        return self._flat[np.repeat(self._first[symbols] - ends + n, n) + np.arange(ends[-1])]


def pack_shard(doc_ids: list[int | None], texts: list[bytes], end_id: int) -> bytes:
    """A shard of documents given as little-endian 32-bit ids without their end id."""
    ids = [np.frombuffer(t, "<u4") for t in texts]
    end = 1 + max((int(x.max()) for x in ids if len(x)), default=0)
    mark = np.array([end], np.uint32)
    rules, text = find_rules(np.concatenate([x for t in ids for x in (t, mark)]), end)
    kind = "<u2" if end + len(rules) < 65_536 else "<u4"
    lengths = [1] * (end + 1)
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    starts = np.concatenate([[0], np.flatnonzero(text == end) + 1])
    return b"".join([
        HEADER.pack(MAGIC, len(ids), len(rules), len(text), end, end_id),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array([i is not None for i in doc_ids], "u1").tobytes(),
        starts.astype("<u4").tobytes(), rules.astype(kind).tobytes(),
        np.array(lengths[end + 1:], "<u4").tobytes(), text.astype(kind).tobytes()])


def write_shards(docs: DataFrame, tokenizer: str, folder: str | None = None, *, end_id: int = 2,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them in order of ``doc_id`` (rows without one first).

    Returns a row per shard: ``path``, ``documents``, ``ids`` and ``start``, the ids in all
    shards before it. A null text is the end id alone; repeated rows are written repeatedly.
    """
    folder = files.as_uri(folder or new_work_dir(docs.sparkSession, "token-shards"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, order = [], [], 0, 0

        def close() -> pa.RecordBatch:
            path, out = files.create(folder, ".ids")
            with out:
                out.write(pack_shard(ids, texts, end_id))
            return pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "nth": order, "path": path,
                                                "documents": len(ids), "ids": size // 4 + len(ids)}])

        for batch in batches:
            for i, found in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(utf8(batch.column(1)))):
                ids.append(i)
                texts.append(found)
                size += len(found)
                if size >= 4 * SHARD_IDS:
                    yield close()
                    ids, texts, size, order = [], [], 0, order + 1
        if ids:
            yield close()

    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    shards = written(rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text").mapInArrow(
        write, "part long, nth long, path string, documents long, ids long"), "shard-list")
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_shards(shards: DataFrame) -> DataFrame:
    """Decode every document: ``doc_id, start, n_tokens, ids_crc32``, ``start`` counting all ids before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_file(path) as source:
                    shard = Shard(source.read())
                n, crc = np.empty(len(shard.doc_ids), np.int64), np.empty(len(shard.doc_ids), np.int64)
                for i in range(len(n)):
                    ids = shard.ids(i)
                    n[i], crc[i] = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, mask=~shard.known), pa.array(start + np.cumsum(n) - n), pa.array(n), pa.array(crc)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = shards.select("path", "start")
    return listed.repartition(max(1, listed.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
