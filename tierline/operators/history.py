"""Time travel and changelog analysis over bronze tables.

A bronze table is a changelog: every batch (rows sharing one ``extracted_at``) holds the
source rows as they were at that run. These operators read the history back: the table
as of a past moment, incremental snapshot merges, per-version histories, and audits of
batches, repeats, ties and late rows.

Batch-level tables (one row per ``extracted_at``) grow with the number of runs, not with
the data, so windows over them are cheap; row-level work stays key-partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.expressions import batch_label, seconds_between
from tierline.operators.latest import latest_per_key
from tierline.operators.sequence import neighbours
from tierline.session import checkpoint_dir
from tierline.specs import BATCH_COLUMN, VERSION_COLUMN, TableSpec


def _lit_ts(ts: datetime) -> Column:
    return F.lit(ts)


def as_of(bronze: DataFrame, spec: TableSpec, ts: datetime) -> DataFrame:
    """The table as the lake knew it at ``ts``: only batches landed at or before it count."""
    seen = bronze.where(F.col(BATCH_COLUMN) <= _lit_ts(ts))
    return latest_per_key(seen, spec.key).drop(BATCH_COLUMN)


def merge_snapshot(previous: DataFrame, new_batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Refresh a snapshot that kept ``extracted_at`` with only the batches landed since.

    Latest-per-key is associative, so the result equals a rebuild over all batches,
    including late rows and ties on ``updated_at``.
    """
    return latest_per_key(previous.unionByName(new_batches), spec.key)


def versions(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (key, updated_at): the copy from the latest batch."""
    return latest_per_key(bronze, [spec.key, VERSION_COLUMN], [BATCH_COLUMN])


def validity_intervals(vers: DataFrame, spec: TableSpec) -> DataFrame:
    """Type-2 history: ``valid_from`` is the version, ``valid_to`` the next one's.

    The next version comes from ``neighbours``, which splits a key with very many
    versions across tasks instead of sorting all of them in one.
    """
    nxt = neighbours(vers, spec.key, VERSION_COLUMN, [VERSION_COLUMN])
    return (nxt.withColumn("valid_from", F.col(VERSION_COLUMN))
            .withColumn("valid_to", F.col(f"next_{VERSION_COLUMN}"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop(f"next_{VERSION_COLUMN}", f"prev_{VERSION_COLUMN}"))


def value_periods(vers: DataFrame, key: str, value: str) -> DataFrame:
    """Runs of consecutive versions with an equal ``value`` merged into periods.

    A period starts at a key's first version and at every version whose value differs
    from the version before it (a value returning to an earlier one starts a new
    period); it lasts until the next start. Both steps use ``neighbours``, so no key's
    whole history is sorted in one task.
    """
    near = neighbours(vers.select(key, VERSION_COLUMN, value), key, VERSION_COLUMN,
                      [VERSION_COLUMN, value])
    starts = near.where(F.col(f"prev_{VERSION_COLUMN}").isNull()
                        | ~F.col(f"prev_{value}").eqNullSafe(F.col(value))).select(
        key, VERSION_COLUMN, value)
    periods = neighbours(starts, key, VERSION_COLUMN, [VERSION_COLUMN])
    return periods.select(key, value, F.col(VERSION_COLUMN).alias("valid_from"),
                          F.col(f"next_{VERSION_COLUMN}").alias("valid_to"))


def snapshot_diff(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of ``new`` absent from ``old`` (insert) or differing in any column (update).

    Nulls compare equal. Keys only in ``old`` are not reported.
    """
    cols = [c for c in spec.columns if c != spec.key]
    o = old.select(spec.key, *[F.col(c).alias(f"_old_{c}") for c in cols],
                   F.lit(True).alias("_had"))
    j = new.join(o, spec.key, "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    kind = F.when(F.col("_had").isNull(), "insert").when(differs, "update")
    return j.withColumn("change_type", kind).where(F.col("change_type").isNotNull())


# ---- batch audits ----------------------------------------------------------------

def batches(bronze: DataFrame) -> DataFrame:
    """One row per batch: ``extracted_at`` with the previous batch's time and the cursor.

    ``cursor_before`` is the greatest ``updated_at`` over all earlier batches.
    """
    per_batch = bronze.groupBy(BATCH_COLUMN).agg(F.max(VERSION_COLUMN).alias("_max_version"))
    w = Window.orderBy(BATCH_COLUMN)  # one row per run: bounded by the number of runs
    return per_batch.select(
        BATCH_COLUMN, F.lag(BATCH_COLUMN).over(w).alias("previous_extracted_at"),
        F.max("_max_version").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "cursor_before"))


#: Runs up to which the table of batches is broadcast: under 10 MB.
MOST_RUNS = 100_000


def _with_batches(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``batches(bronze)``, without moving the rows.

    The first load puts a large share of all rows into one batch, so a shuffle on
    ``extracted_at`` would pile them into one task. The batches are written first and
    counted; only beyond MOST_RUNS is the join left to Spark.
    """
    checkpoint_dir(bronze.sparkSession)
    runs = batches(bronze).checkpoint(eager=True)
    return rows.join(F.broadcast(runs) if runs.count() <= MOST_RUNS else runs, BATCH_COLUMN)


def batch_summary(bronze: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """Label, size, distinct keys and version range of every landed batch."""
    return bronze.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.key).alias("distinct_keys"),
        F.min(VERSION_COLUMN).alias("min_updated_at"),
        F.max(VERSION_COLUMN).alias("max_updated_at")).select(
        F.lit(table).alias("table_name"), batch_label(table, F.col(BATCH_COLUMN)).alias(
            "batch_label"), BATCH_COLUMN, "rows", "distinct_keys", "min_updated_at",
        "max_updated_at")


def exact_duplicates(bronze: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """Groups of rows identical in every column, batch included; nulls compare equal."""
    groups = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        F.lit(table).alias("table_name"), F.col(spec.key).alias("key_value"), BATCH_COLUMN,
        "copies")


def _value_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c != BATCH_COLUMN]


def boundary_repeats(bronze: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """Rows landed again unchanged by the very next batch (inclusive cursor bound).

    Only keys, times and two 64-bit hashes of each row's values travel. The hashes also cover
    which values are null, and are compared between rows of one key in neighbouring batches.
    """
    values = [*(F.col(c) for c in _value_columns(bronze)), *(F.col(c).isNull() for c in _value_columns(bronze))]
    rows = bronze.select(F.col(spec.key).alias("key_value"), VERSION_COLUMN, BATCH_COLUMN,
                         F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b"))
    later = _with_batches(rows, bronze).where(F.col("previous_extracted_at").isNotNull())
    earlier = rows.select("key_value", F.col(BATCH_COLUMN).alias("previous_extracted_at"), "_a", "_b")
    hit = later.join(earlier, ["key_value", "previous_extracted_at", "_a", "_b"], "left_semi")
    return hit.select(F.lit(table).alias("table_name"), "key_value", VERSION_COLUMN, BATCH_COLUMN,
                      "previous_extracted_at").dropDuplicates(["key_value", BATCH_COLUMN])


def version_ties(bronze: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """(key, updated_at) pairs carried by two or more different rows, and the winning batch."""
    cols = _value_columns(bronze)
    distinct_rows = bronze.groupBy(*cols).agg(F.max(BATCH_COLUMN).alias("_last"))
    per_version = distinct_rows.groupBy(spec.key, VERSION_COLUMN).agg(
        F.count(F.lit(1)).alias("variants"), F.max("_last").alias("winner_extracted_at"))
    return per_version.where(F.col("variants") >= 2).select(
        F.lit(table).alias("table_name"), F.col(spec.key).alias("key_value"), VERSION_COLUMN,
        "variants", "winner_extracted_at")


def late_rows(bronze: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """Rows whose version lies behind the cursor of their batch: missed by a zero lookback."""
    rows = _with_batches(bronze.select(spec.key, VERSION_COLUMN, BATCH_COLUMN), bronze)
    late = rows.where(F.col(VERSION_COLUMN) < F.col("cursor_before")).dropDuplicates(
        [spec.key, BATCH_COLUMN])
    return late.select(F.lit(table).alias("table_name"), F.col(spec.key).alias("key_value"),
                       VERSION_COLUMN, BATCH_COLUMN, "cursor_before",
                       seconds_between(F.col(VERSION_COLUMN), F.col("cursor_before")).alias(
                           "lag_seconds"))


def status_history(bronze: DataFrame, key: str, status: str,
                   milestones: Sequence[str]) -> DataFrame:
    """First landed time of each milestone status per key, with the current row's status.

    One aggregation over all landed rows: each milestone is a conditional minimum.
    """
    current = F.struct(VERSION_COLUMN, BATCH_COLUMN)
    aggs = [F.min(F.when(F.col(status) == m, F.col(VERSION_COLUMN))).alias(m) for m in milestones]
    return bronze.groupBy(key).agg(
        *aggs, F.max_by(F.struct("created_at", F.col(status).alias("s")), current).alias("_cur"))
