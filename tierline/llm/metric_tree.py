"""Exact search for the vectors with the highest inner product, by best-first walks of M-trees.

One more coordinate gives all vectors the same length, sqrt(greatest norm^2 - norm^2), and a
query zero there. Then the highest inner product is the smallest Euclidean distance, a metric,
and an M-tree applies. Its pages hold vectors around a routing vector with their distances
to it and the radius that covers them; inner nodes hold such pages or nodes in the same way.
A walk takes the node next that can hold the nearest vector. By the triangle inequality it
skips whole nodes, and within one all entries whose distance to the routing vector differs too
much from the query's, before it works out any distance to them.

The table is dealt into many trees of bounded size. Blocks of queries, of bounded size too,
go to every tree one after another, and the trees' best results are merged.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.common import written

#: Vectors in a tree and in a page on average, queries in a block, vectors tried for a first bound.
TREE_ROWS, PAGE_ROWS, QUERY_BLOCK, TRIED = 8_192, 96, 4_096, 2_048
#: Entries of an inner node on average.
FAN_OUT = 12
#: Rounding of a distance, relative to the greatest one.
MARGIN = 1e-9

FOUND = "query_id long, vec_id long, score long"


class MTree:
    """Vectors in pages under inner nodes, each with a routing vector, covering radius and parent distances.

    ``worked_out`` counts the distances and products that searches have needed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float):
        """``reach`` is the greatest squared norm of all vectors, in this tree or not."""
        draw = np.random.default_rng(len(ids))
        extra = np.sqrt(np.maximum(reach - (vectors**2).sum(1), 0))
        lifted = np.column_stack([vectors, extra])
        routes = lifted[draw.permutation(len(ids))[:-(-len(ids) // PAGE_ROWS)]]
        page = np.maximum((lifted**2).sum(1)[:, None] + (routes**2).sum(1) - 2 * lifted @ routes.T, 0).argmin(1)
        used, page = np.unique(page, return_inverse=True)
        # The product above is rounded; distances that bounds rely on are taken from differences.
        apart = np.sqrt(((lifted - routes[used][page])**2).sum(1))
        order = np.lexsort((apart, page))
        self.cuts = np.searchsorted(page[order], np.arange(len(used) + 1)).tolist()
        self.ids, self.vectors, self.apart, self.reach = ids[order], vectors[order], apart[order], reach
        self.worked_out = 0

        # Pages come first among the nodes, then each level of inner nodes over the one below.
        nodes, radius = list(routes[used]), [float(self.apart[stop - 1]) for stop in self.cuts[1:]]
        self.entries: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # of inner nodes, with their parent distances
        level = np.arange(len(used))
        while len(level) > FAN_OUT:
            below = np.array([nodes[i] for i in level])
            chosen = below[draw.permutation(len(level))[:-(-len(level) // FAN_OUT)]]
            away = np.sqrt(np.array([((below - c)**2).sum(1) for c in chosen]))
            nearest, above = away.argmin(0), []
            for i, route in enumerate(chosen):
                held = np.flatnonzero(nearest == i)
                if len(held):
                    above.append(len(nodes))
                    self.entries[len(nodes)] = level[held], away[i, held]
                    nodes.append(route)
                    radius.append(max(away[i, j] + radius[level[j]] for j in held))
            level = np.array(above)
        self.top, self.routes, self.radius = level, np.array(nodes), np.array(radius)

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score ``least`` or more."""
        norm = float(query @ query)
        limit = 2 * np.sqrt(norm + self.reach) * MARGIN
        lifted = np.append(query, 0)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        bound = np.sqrt(max(norm + self.reach - 2 * least, 0)) + limit if least > -np.inf else np.inf
        ahead: list[tuple[float, int, float]] = []  # least possible distance within a node, the node, distance to its route

        def look_at(nodes: np.ndarray) -> None:
            self.worked_out += len(nodes)
            away = np.sqrt(((self.routes[nodes] - lifted)**2).sum(1))
            for least_away, node, distance in zip((away - self.radius[nodes]).tolist(), nodes.tolist(), away.tolist()):
                if least_away <= bound:
                    heappush(ahead, (least_away, node, distance))

        look_at(self.top)
        while ahead and ahead[0][0] <= bound:
            _, node, distance = heappop(ahead)
            if node in self.entries:
                held, apart = self.entries[node]
                look_at(held[np.abs(distance - apart) - self.radius[held] <= bound])
                continue
            first, stop = self.cuts[node], self.cuts[node + 1]
            if bound < np.inf:
                low, high = np.searchsorted(self.apart[first:stop], (distance - bound, distance + bound))
                first, stop = first + int(low), first + int(high)
            if first == stop:
                continue
            self.worked_out += stop - first
            found = self.vectors[first:stop] @ query
            keep = (found >= least) & (self.ids[first:stop] != query_id)
            if not keep.any():
                continue
            ids = np.concatenate([ids, self.ids[first:stop][keep]])
            scores = np.concatenate([scores, found[keep]])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least = scores[-1]
                bound = np.sqrt(max(norm + self.reach - 2 * least, 0)) + limit
        return ids, scores


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def top_k(vectors: DataFrame, *, k: int = 10, every: int = 100, scale: float = 1024.0, vec_id: str = "vec_id",
          embedding: str = "embedding") -> DataFrame:
    """For every vector whose id ``every`` divides: the ``k`` others with the highest scores.

    Components become ``floor(scale * x)``; the score is their inner product, exact below
    2^53. Ties go to the smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer ranks where there are fewer candidates. Null vectors, empty ones, those
    with null or non-finite components and rows without an id take no part. Vectors of
    different lengths are not compared. Of repeated rows, each is a candidate of its own, but
    never of a query with its id.
    """
    spark = vectors.sparkSession
    x = F.col(embedding)
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # Casting to double first keeps the product from being rounded to single precision.
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    rows = written(vectors.where(fine & (F.size(x) > 0) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("_id"), whole.alias("_x"), F.size(x).alias("_n"),
        F.monotonically_increasing_id().alias("_row")), "vectors")
    kinds = rows.groupBy("_n").agg(F.count(F.lit(1)), F.max(F.aggregate("_x", F.lit(0.0), lambda s, c: s + c * c))).collect()
    found = []
    for size, count, reach in kinds:
        same = rows.where(F.col("_n") == size)
        trees = same.withColumn("_tree", F.col("_row") % -(-count // TREE_ROWS))
        tried = same.orderBy(F.xxhash64("_row"), "_row").limit(TRIED).select("_id", "_x").toArrow()
        queries = same.where(F.col("_id") % every == 0).dropDuplicates(["_id"])
        blocks = max(1, -(-queries.count() // QUERY_BLOCK))
        for block in range(blocks):
            asked = queries.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block).select("_id", "_x").toArrow()
            if len(asked):
                ids, q = asked["_id"].to_numpy(), _matrix(asked["_x"])
                scores = q @ _matrix(tried["_x"]).T
                scores[ids[:, None] == tried["_id"].to_numpy()] = -np.inf
                least = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                sent = spark.sparkContext.broadcast((ids, q, least))
                found.append(written(trees.groupBy("_tree").applyInArrow(_searcher(sent, k, reach), FOUND), "found"))
                sent.destroy()  # one block at a time is held, however many there are
    merged = spark.createDataFrame([], FOUND) if not found else found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _searcher(block, k: int, reach: float):
    """Search one tree for all queries of a block."""
    def search(rows: pa.Table) -> pa.Table:
        tree = MTree(rows["_id"].to_numpy(), _matrix(rows["_x"]), reach)
        got = [(i, *tree.search(i, q, k, least)) for i, q, least in zip(*block.value)]
        return pa.table([np.repeat([i for i, _, _ in got], [len(x) for _, x, _ in got]).astype(np.int64),
                         np.concatenate([x for _, x, _ in got]), np.concatenate([s for _, _, s in got]).astype(np.int64)],
                        ["query_id", "vec_id", "score"])
    return search
