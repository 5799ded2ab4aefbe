"""Packing documents into as few fixed-length token sequences as possible.

Whole pieces only are placed; a document longer than a sequence is cut first. The lengths
of all pieces fit into one small table, "how many pieces have each length", so the packing
is planned once for the whole corpus on at most ``capacity`` counts, and Spark then deals
the pieces to their places by their rank among the pieces of equal length.

The plan follows Martello and Toth: as long as some set of up to three pieces provably
dominates every other filling of a sequence that holds its largest piece, that filling is
fixed and its pieces leave the instance. Best fit, longest first, packs what remains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.common import utf8, written
from tierline.llm.tokens import encoder

Filling = tuple[int, list[tuple[int, int]]]  # sequences filled alike, (length, pieces) in each


def _dominant(left: np.ndarray, largest: int, capacity: int) -> list[int] | None:
    """Pieces that, with ``largest``, fill a sequence at least as well as any others could."""
    room = capacity - largest
    left[largest] -= 1
    try:
        sizes = np.flatnonzero(left[:room + 1])
        if not len(sizes):
            return [largest]
        small = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
        best = int(sizes[-1])
        if best == room or len(small) < 2 or small[0] + small[1] > room:
            return [largest, best]
        if len(small) == 3 and small.sum() <= room:
            return None
        # At most two more pieces fit. Each possible pair: a piece and its best partner.
        fill = np.zeros(room + 1, np.int64)
        fill[sizes] = sizes
        fill = np.maximum.accumulate(fill)
        partner = fill[np.minimum(sizes, room - sizes)]
        single = (partner == sizes) & (left[sizes] < 2)
        partner[single] = fill[np.maximum(partner[single] - 1, 0)]
        if best >= (sizes + partner)[partner > 0].max(initial=0):
            return [largest, best]
        left[best] -= 1
        second = int(np.flatnonzero(left[:room - best + 1])[-1:].sum())
        left[best] += 1
        if second:
            # Dominated unless two pieces that both exceed the second one fit together.
            above = sizes[sizes > second][:2]
            pair = np.repeat(above, np.minimum(left[above], 2))[:2]
            if len(pair) < 2 or pair.sum() > room:
                return [largest, best, second]
        return None
    finally:
        left[largest] += 1


def _reduce(left: np.ndarray, capacity: int) -> list[Filling]:
    """Fix dominant fillings until there is none; ``left`` keeps the pieces not yet placed."""
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size] and (pieces := _dominant(left, size, capacity)):
                need = [(s, pieces.count(s)) for s in dict.fromkeys(pieces)]
                times = min(int(left[s]) // n for s, n in need)
                for s, n in need:
                    left[s] -= n * times
                fixed.append((times, need))
                changed = True
    return fixed


def _best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Longest pieces first, each into the fullest sequence that still has room for it."""
    open_: dict[int, list[Filling]] = {capacity: []}
    room = np.zeros(capacity + 1, bool)
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            fits = np.flatnonzero(room[size:])
            r = size + int(fits[0]) if len(fits) else capacity
            times, held = open_[r].pop() if open_[r] else (n, [])
            each = min(r // size, n)
            filled = min(times, n // each)
            if times > filled and held:
                open_[r].append((times - filled, held))
            room[r] = bool(open_[r])
            now = r - each * size
            open_.setdefault(now, []).append((filled, [*held, (size, each)]))
            room[now] = now > 0
            n -= filled * each
    return [f for fillings in open_.values() for f in fillings]


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """How to fill sequences with ``counts`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    return [*_reduce(left, capacity), *_best_fit(left, capacity)]


def _places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Runs of equal-length pieces by rank: where the first goes and how the rest follow."""
    rows, ranks, sequence = [], {}, 0
    for times, held in fillings:
        offset = 0
        for size, each in held:
            first = ranks.get(size, 0)
            rows.append((size, first, each, sequence, offset))
            ranks[size] = first + times * each
            offset += size * each
        sequence += times
    rows.sort()
    table = np.array(rows or [(0, 0, 1, 0, 0)], np.int64).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), table))


def token_pieces(docs: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids_crc32``. A null text is the end id alone; repeated rows and null
    ids are documents of their own; other columns are left out.
    """
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField(doc_id, kind), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whose = [], []
            for i, ids in enumerate(encoder(tokenizer).encode(utf8(batch.column(1)))):
                ids += end
                for k in range(0, len(ids), 4 * capacity):
                    part = ids[k:k + 4 * capacity]
                    rows.append((k // (4 * capacity), k // 4, len(part) // 4, zlib.crc32(part)))
                    whose.append(i)
            piece, start, length, crc = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(whose, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                [doc_id, "piece", "start", "length", "ids_crc32"])

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def pack(pieces: DataFrame, *, capacity: int = 4096) -> DataFrame:
    """Give every row of ``pieces`` a sequence and its offset there, leaving no gaps.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; all its columns are kept, and
    ``sequence_id`` and ``offset`` are added. Equal lengths are ranked in as many lanes as
    there are shuffle partitions, so a length that a third of all pieces share is no
    bottleneck. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = written(pieces.withColumn(
        "_lane", F.monotonically_increasing_id() % lanes), "pieces")
    cells = pieces.groupBy("length", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    cells = written(cells.select("length", "_lane", "_n", F.coalesce(
        F.sum("_n").over(before), F.lit(0)).alias("_before")), "piece-counts")
    counts = {r[0]: r[1] for r in cells.groupBy("length").agg(F.sum("_n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_fillings(counts, capacity)))

    names = [c for c in pieces.columns if c != "_lane"]
    within = Window.partitionBy("length", "_lane").orderBy(*names)
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(cells.drop("_n"), ["length", "_lane"])
              .select(*names, (F.col("_rank") + F.col("_before")).alias("_rank")))
    schema = T.StructType([*(ranked.schema[c] for c in names), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = places.value
        keys = (runs["length"] << 48) + runs["first"]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            turn, nth = np.divmod(rank - runs["first"][run], runs["each"][run])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(runs["sequence"][run] + turn),
                 pa.array(runs["offset"][run] + nth * length)], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)
