"""Removing passages that occur more than once anywhere in a corpus, word for word.

Fixed blocks anchor the search. With blocks half as long as the shortest repeat that counts,
every such repeat holds a whole block of the grid that starts at its document's first word.
So the grid's blocks are indexed, and every rolling window of a block's length probes them.
Around the hits, all windows of full length are compared in turn, which extends each hit to
the maximal exact repeat: a word goes if some window over it occurs elsewhere.

Both comparisons exchange hashes only, packed into arrays and dealt out by hash, and each
group of rows sends a hash once, however often it holds it. So a passage in a third of all
documents is no more work for any task than one in two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.common import utf8, written

#: Most rows and bytes of text that form one group: they send and receive their hashes together.
#: A longer text is a group of its own.
GROUP_ROWS, GROUP_BYTES = 1_024, 1 << 23
#: Bytes of text for each share of the hashes, and the fewest shares.
SHARE_BYTES, SHARES = 1 << 29, 48

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SENT = "_group long, _share int, once binary, again binary, blocks binary"


class _Words:
    """The words of some texts as one array of hashes, with rolling hashes over windows."""

    def __init__(self, texts: list[bytes]):
        self.words = [t.split() for t in texts]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.first = np.cumsum(self.sizes) - self.sizes
        n = int(self.sizes.sum())
        each = np.fromiter((h for w in self.words for h in map(xxh64_intdigest, w)), np.uint64, n)
        powers = np.full(n + 1, FACTOR, np.uint64)
        powers[:1] = 1
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(each * np.cumprod(powers)[:n], out=self._sums[1:])
        powers[1:] = INVERSE
        self._inverse = np.cumprod(powers)
        self.place = np.arange(n) - np.repeat(self.first, self.sizes)
        self._after = np.repeat(self.sizes, self.sizes) - self.place

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``length`` words start, and their hashes."""
        at = np.flatnonzero(self._after >= length)
        h = (self._sums[at + length] - self._sums[at]) * self._inverse[at]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return at, h ^ (h >> np.uint64(29))


def _deal(group: int, hashes: np.ndarray, blocks: np.ndarray | None, shares: int,
          kind: str) -> pa.RecordBatch | None:
    """What a group sends: for each share, the hashes it holds once or more, and its blocks."""
    if not len(hashes):
        return None
    # Sorted, the hashes of each share lie together; their low bits tell them apart there.
    width = np.uint64((1 << 64) // shares + 1)
    ordered = np.sort(hashes)
    same = ordered[1:] == ordered[:-1]
    distinct = ordered[np.concatenate([[True], ~same])]
    again = np.unique(ordered[1:][same])
    anchors = np.unique(blocks) if blocks is not None else distinct[:0]
    bounds = np.arange(1, shares, dtype=np.uint64) * width
    columns = []
    for x in (distinct, again, anchors):
        cuts = [0, *np.searchsorted(x, bounds).tolist(), len(x)]
        low = x.astype(kind)  # keeps the low bits
        columns.append([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])
    filled = [k for k in range(shares) if columns[0][k]]
    return pa.RecordBatch.from_arrays(
        [pa.array([group] * len(filled), pa.int64()), pa.array(filled, pa.int32()),
         *(pa.array([c[k] for k in filled], pa.binary()) for c in columns)],
        ["_group", "_share", "once", "again", "blocks"])


def _repeated(sent: DataFrame, kind: str, anchored: bool) -> DataFrame:
    """The hashes of each group that occur elsewhere too, or twice in it: ``_group, _share, hits``."""
    def numbers(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    def compare(share: pa.Table) -> pa.Table:
        every = np.sort(numbers(share["once"]))
        found = np.union1d(every[1:][every[1:] == every[:-1]], numbers(share["again"]))
        if anchored:
            found = np.intersect1d(found, numbers(share["blocks"]))
        hits = []
        for raw in share["once"].to_pylist():
            own = np.frombuffer(raw, kind)
            at = np.searchsorted(found, own)
            at[at == len(found)] = 0
            hits.append(own[found[at] == own].tobytes() if len(found) else b"")
        out = pa.table({"_group": share["_group"], "_share": share["_share"], "hits": pa.array(hits, pa.binary())})
        return out.filter(pc.greater(pc.binary_length(out["hits"]), 0))

    return sent.groupBy("_share").applyInArrow(compare, "_group long, _share int, hits binary")


def _known(hits: pa.Table, hashes: np.ndarray, shares: int, kind: str) -> np.ndarray:
    """Which of ``hashes`` the group got back."""
    width = np.uint64((1 << 64) // shares + 1)
    share = (hashes // width).astype(np.int64)
    low = hashes.astype(kind)
    found = np.zeros(len(hashes), bool)
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(shares + 1))
    got: dict[int, list[bytes]] = {}
    for k, raw in zip(hits["_share"].to_pylist(), hits["hits"].to_pylist()):
        got.setdefault(k, []).append(raw)
    for k, raws in got.items():
        own = order[cuts[k]:cuts[k + 1]]
        found[own] = np.isin(low[own], np.frombuffer(b"".join(raws), kind))
    return found


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Words under some window of ``length`` words that starts at ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:n]) > 0


def _grouped(docs: DataFrame, place: int) -> DataFrame:
    """The columns of ``docs`` as c0, c1, ... and the group that a row's text size and place in its file give.

    Texts of about the same size, up to a factor of two, share groups; the longer they are, the
    shorter is the stretch of the file that forms a group.
    """
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    size = F.coalesce(F.octet_length(F.col(f"`{docs.columns[place]}`")), F.lit(0))
    often = F.greatest(F.ceil(F.log2(F.greatest(size, F.lit(1)) * GROUP_ROWS / GROUP_BYTES)), F.lit(0))
    rows = F.greatest(F.floor(GROUP_ROWS / F.pow(F.lit(2.0), often)), F.lit(1)).alias("_rows")

    def group(rows: Column) -> Column:
        return F.xxhash64("_metadata.file_path", rows, F.floor(F.col("_metadata.row_index") / rows)).alias("_group")

    try:
        return docs.select(*columns, group(rows))
    except AnalysisException:  # not a plain scan of files
        return written(docs.select(*columns, rows), "texts").select(*(f"c{i}" for i in range(len(columns))), group(F.col("_rows")))


def remove_repeats(docs: DataFrame, *, text: str = "text", window: int = 35) -> DataFrame:
    """Cut from every text the words that a repeated window of ``window`` words covers.

    Returns all rows and columns of ``docs``, with ``text`` cut and ``n_words`` (before) and
    ``n_removed`` added; input columns of these two names are replaced. A window counts as
    repeated if its words also start at any other place of the corpus, the same document
    included, as given, so every copy goes. What stays keeps its own white space, and a text
    without a repeat is unchanged. Null texts stay null and empty ones empty, with no words.
    """
    anchor = (window + 1) // 2
    docs = docs.drop("n_words", "n_removed")
    place = docs.columns.index(text)
    columns = len(docs.columns)
    fields = [*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    docs = _grouped(docs, place)
    shares = SHARES + (docs.agg(F.sum(F.octet_length(f"c{place}"))).first()[0] or 0) // SHARE_BYTES

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            texts = utf8(batch.column(1))
            for group in np.unique(groups):
                words = _Words([texts[i] for i in np.flatnonzero(groups == group)])
                at, rolling = words.windows(anchor)
                sent = _deal(int(group), rolling, rolling[words.place[at] % anchor == 0], shares, "<u4")
                if sent is not None:
                    yield sent

    hits = written(_repeated(docs.select("_group", f"c{place}").mapInArrow(probes, SENT), "<u4", True), "anchor-hits")

    # Windows near a hit, with the texts that hold them.
    inner = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
                         + [T.StructField("_group", T.LongType()), T.StructField("_near", T.BinaryType())])

    def extend(rows: pa.Table, found: pa.Table) -> pa.Table:
        words = _Words(utf8(rows.column(place)))
        near = [None] * len(rows)
        if len(found):
            at, rolling = words.windows(anchor)
            hit = np.zeros(len(words.place) + 1, np.int64)
            hit[at[_known(found, rolling, shares, "<u4")] + 1] = 1
            hit = np.cumsum(hit)
            full, hashes = words.windows(window)
            keep = hit[full + window - anchor + 1] > hit[full]
            full, hashes = full[keep], hashes[keep]
            cuts = np.searchsorted(full, np.append(words.first, len(words.place)))
            for i in np.flatnonzero(np.diff(cuts)):
                near[i] = hashes[cuts[i]:cuts[i + 1]].astype("<u8").tobytes()
        return pa.Table.from_arrays(
            [*(rows.column(i) for i in range(columns)), pa.array(words.sizes), pa.array(words.sizes * 0),
             rows.column(columns), pa.array(near, pa.binary())], names=inner.names)

    extended = written(docs.groupBy("_group").cogroup(hits.groupBy("_group")).applyInArrow(extend, inner), "near-hits")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            near = batch.column(1).to_pylist()
            for group in np.unique(groups):
                raw = b"".join(near[i] for i in np.flatnonzero(groups == group))
                yield _deal(int(group), np.frombuffer(raw, "<u8"), None, shares, "<u8")

    found = F.col("_near").isNotNull()
    repeats = _repeated(extended.where(found).select("_group", "_near").mapInArrow(send, SENT), "<u8", False)

    def cut(rows: pa.Table, known: pa.Table) -> pa.Table:
        texts = utf8(rows.column(place))
        words = _Words(texts)
        full, hashes = words.windows(window)
        gone = _covered(full[_known(known, hashes, shares, "<u8")], window, len(words.place))
        kept, removed = [], []
        for i, text_ in enumerate(texts):
            out = gone[words.first[i]:words.first[i] + words.sizes[i]]
            removed.append(int(out.sum()))
            kept.append(_without(text_, words.words[i], out) if removed[-1] else text_)
        return (rows.set_column(place, inner.names[place], pa.array(kept, pa.binary()).cast(pa.string()))
                .set_column(columns + 1, inner.names[columns + 1], pa.array(removed, pa.int64())))

    # The windows near hits have been sent; they need not travel again with the texts.
    some = extended.where(found).withColumn("_near", F.lit(b"")).groupBy("_group").cogroup(repeats.groupBy("_group")).applyInArrow(cut, inner)
    result = extended.where(~found).unionByName(some)
    return result.select(*(F.col(f"c{i}").alias(f.name) for i, f in enumerate(fields)))


def _without(text: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """``text`` without the words in ``gone``; each removed run takes the white space before it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    ends, at = [], 0
    for word in words:
        at = text.index(word, at) + len(word)
        ends.append(at)
    parts, done = [], 0
    for first, stop in edges.reshape(-1, 2).tolist():
        parts.append(text[done:ends[first - 1] if first else 0])
        done = ends[stop - 1]
    parts.append(text[done:])
    return b"".join(parts).lstrip(b" \t\n\v\f\r") if gone[0] else b"".join(parts)
