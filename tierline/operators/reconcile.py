"""Comparing a lake table with its source, and repairing it.

Both sides are summed up into a tree of checksums over key ranges. Only ranges whose checksums
differ are cut further, and only the rows of the last differing ranges are compared one by
one, so what is equal is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.latest import current_rows, without_deleted
from tierline.operators.ranges import balanced_cuts, in_ranges, range_number
from tierline.sources.lake import Lake
from tierline.specs import BATCH_COLUMN, TABLES

MISSING, DELETED, CHANGED = "missing", "deleted", "changed"
#: Ranges per level of the tree, and rows that are compared one by one without cutting further.
FAN_OUT, FEW_ROWS = 256, 1_000_000


def with_checksum(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``_sum``, a hash of ``columns`` in which nulls count too."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return df.select(key, F.xxhash64(*columns, nulls).alias("_sum"))


def _per_range(df: DataFrame, key: str, cuts: list[int]) -> DataFrame:
    return df.groupBy(range_number(key, cuts).alias("_range")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_xor(F.xxhash64(key, "_sum")).alias("_check"))


def differing_rows(source: DataFrame, lake: DataFrame, key: str, columns: Sequence[str],
                   fan_out: int = FAN_OUT, few_rows: int = FEW_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides' keys and checksums, narrowed down to the key ranges in which they differ.

    ``key`` must be a whole number, unique and not null on either side.
    """
    source, lake = (with_checksum(df, key, columns) for df in (source, lake))
    left = None
    while True:
        cuts = balanced_cuts(source, key, fan_out)
        ours, theirs = _per_range(lake, key, cuts), _per_range(source, key, cuts)
        sums = ours.join(theirs.toDF("_range", "_n", "_c"), "_range", "full_outer").where(
            ~(F.col("_rows").eqNullSafe(F.col("_n")) & F.col("_check").eqNullSafe(F.col("_c")))).select(
            "_range", (F.coalesce("_rows", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("_all")).collect()  # one row per range
        where = in_ranges(key, cuts, [r["_range"] for r in sums])
        source, lake = source.where(where), lake.where(where)
        rows = sum(r["_all"] for r in sums)
        if rows <= few_rows or left is not None and 2 * rows > left:  # cutting further would not narrow it down
            return source, lake
        left = rows


def compare(source: DataFrame, lake: DataFrame, key: str, columns: Sequence[str], **tree: int) -> DataFrame:
    """``key, difference`` of every key that is missing or changed in the lake, or deleted in the source.

    Nulls are equal to each other and text is compared exactly, by a 64-bit hash of the row.
    """
    theirs, ours = differing_rows(source, lake, key, columns, **tree)
    both = theirs.withColumnRenamed("_sum", "_theirs").join(ours.withColumnRenamed("_sum", "_ours"), key, "full_outer")
    difference = (F.when(F.col("_ours").isNull(), MISSING).when(F.col("_theirs").isNull(), DELETED)
                  .when(F.col("_ours") != F.col("_theirs"), CHANGED))
    return both.select(key, difference.alias("difference")).where("difference IS NOT NULL")


def reconcile(lake: Lake, table: str, source: DataFrame, run_ts: datetime) -> DataFrame:
    """Compare the lake with ``source`` and land what makes them equal; returns ``compare``'s rows.

    Missing and changed rows land as a batch of their own. Deleted keys are recorded, and so are
    changed ones, in case the source went back to an older version: silver leaves out what
    landed for them before ``run_ts``. Silver itself is not rebuilt here.
    """
    spec = TABLES[table]
    known = current_rows(without_deleted(lake.bronze(table), lake.deletes(table), spec.key), spec)
    found = lake.write_snapshot("differences", table, compare(source, known, spec.key, spec.columns))
    wanted = found.where(F.col("difference") != DELETED).select(spec.key)
    rows = source.select(*spec.columns).join(wanted, spec.key, "left_semi").withColumn(BATCH_COLUMN, F.lit(run_ts))
    lake.append_batch(table, rows, run_ts)
    lake.record_deletes(table, found.where(F.col("difference") != MISSING), run_ts)
    return found
