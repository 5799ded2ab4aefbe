"""Previous and next row within a key, without putting a hot key into one task.

A plain ``lead``/``lag`` window sends every row of a key to one task, so a key that
holds a third of all rows becomes one third of the job on one core. Here rows are
range-partitioned on ``(key, order)`` instead, which splits a hot key across several
partitions; the window runs within each (partition, key) piece, and only the first and
last row of each piece are patched from the neighbouring pieces of the same key. The
range-partitioned rows are checkpointed to the shared folder so that every branch (and a
recomputed task) sees the same pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import checkpoint_dir

_PART = "_piece"


def neighbours(df: DataFrame, key: str, order: str, columns: Sequence[str],
               buckets: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each column: its value in the row before and
    after within ``key`` by ``order`` (null at the key's first and last row).

    ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key, order).withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy(_PART, key).orderBy(order)
    local = ranged.withColumns({
        "_first": F.lag(F.lit(1)).over(w).isNull(),
        "_last": F.lead(F.lit(1)).over(w).isNull(),
        **{f"prev_{c}": F.lag(c).over(w) for c in columns},
        **{f"next_{c}": F.lead(c).over(w) for c in columns}})
    # One row per piece; a key spans at most a few pieces unless it is hot, and even a hot
    # key has at most one piece per partition.
    vals = F.struct(*[F.col(c) for c in columns])
    pieces = ranged.groupBy(_PART, key).agg(F.min_by(vals, F.col(order)).alias("_head"),
                                            F.max_by(vals, F.col(order)).alias("_tail"))
    wp = Window.partitionBy(key).orderBy(_PART)
    edges = pieces.select(_PART, key, F.lead("_head").over(wp).alias("_after"),
                          F.lag("_tail").over(wp).alias("_before"))
    edge_rows = local.where(F.col("_first") | F.col("_last")).join(edges, [_PART, key], "left")
    patched = edge_rows.withColumns({
        **{f"prev_{c}": F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(
            F.col(f"prev_{c}")) for c in columns},
        **{f"next_{c}": F.when(F.col("_last"), F.col(f"_after.{c}")).otherwise(
            F.col(f"next_{c}")) for c in columns}}).drop("_before", "_after")
    inner = local.where(~(F.col("_first") | F.col("_last")))
    return inner.unionByName(patched).drop(_PART, "_first", "_last")
