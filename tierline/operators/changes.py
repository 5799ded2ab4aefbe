"""Keyed table changes as joins: ``(target snapshot, incoming changes) -> new snapshot``.

A DataFrame has no arrival order, so "first" and "last" incoming rows follow order
columns that the caller names. Every change is a join on the key, never a per-row loop,
and the incoming rows are reduced to one row per key before they meet the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.latest import first_per_key, latest_per_key
from tierline.session import checkpoint_dir
from tierline.specs import BATCH_COLUMN, NOW, VERSION_COLUMN, TableSpec

_T, _C = "_in_target", "_in_changes"


def insert_if_absent(target: DataFrame, changes: DataFrame, key: str,
                     first: Sequence[str] = (BATCH_COLUMN, VERSION_COLUMN)) -> DataFrame:
    """Add the first incoming row of every key the target lacks; existing rows win.

    Applying the same changes twice gives the same result.
    """
    cols = target.columns
    new = first_per_key(changes, key, first).join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*cols))


def _prefixed(df: DataFrame, prefix: str, keep: str) -> DataFrame:
    return df.select(F.col(keep), *[F.col(c).alias(prefix + c) for c in df.columns if c != keep])


def upsert(target: DataFrame, changes: DataFrame, match_on: str, set_columns: Sequence[str],
           stamp: tuple[str, datetime] | None = None,
           last: Sequence[str] = (BATCH_COLUMN, VERSION_COLUMN)) -> DataFrame:
    """Insert new keys and overwrite ``set_columns`` of matched ones; the last change wins.

    A matched row keeps every other column (its surrogate key among them); an incoming
    null overwrites a value. With ``stamp = (column, ts)`` matched rows get ``ts`` there
    even when nothing changed, while inserted rows keep the value they came with.
    """
    cols = target.columns
    winner = latest_per_key(changes, match_on, last).select(*cols).withColumn(_C, F.lit(True))
    t = _prefixed(target.withColumn(_T, F.lit(True)), "t.", match_on)
    c = _prefixed(winner, "c.", match_on)
    j = t.join(c, match_on, "full_outer")
    in_t, in_c = F.col(f"`t.{_T}`").isNotNull(), F.col(f"`c.{_C}`").isNotNull()
    out = []
    for col in cols:
        tv, cv = F.col(f"`t.{col}`"), F.col(f"`c.{col}`")
        if col == match_on:
            v = F.col(match_on)
        elif stamp and col == stamp[0]:
            v = F.when(in_t & in_c, F.lit(stamp[1])).when(in_t, tv).otherwise(cv)
        elif col in set_columns:
            v = F.when(in_c, cv).otherwise(tv)
        else:
            v = F.when(in_t, tv).otherwise(cv)
        out.append(v.cast(target.schema[col].dataType).alias(col))
    return j.select(*out)


def update_by_key(target: DataFrame, changes: DataFrame, key: str, set_columns: Sequence[str],
                  stamp: tuple[str, datetime] | None = None,
                  last: Sequence[str] = (BATCH_COLUMN, VERSION_COLUMN)) -> DataFrame:
    """Set ``set_columns`` on target rows with a change; changes to unknown keys are ignored."""
    cols = target.columns
    winner = latest_per_key(changes, key, last).select(key, *set_columns).withColumn(_C, F.lit(True))
    j = target.join(_prefixed(winner, "c.", key), key, "left")
    hit = F.col(f"`c.{_C}`").isNotNull()
    out = []
    for col in cols:
        if col in set_columns:
            v = F.when(hit, F.col(f"`c.{col}`")).otherwise(F.col(col))
        elif stamp and col == stamp[0]:
            v = F.when(hit, F.lit(stamp[1])).otherwise(F.col(col))
        else:
            v = F.col(col)
        out.append(v.cast(target.schema[col].dataType).alias(col))
    return j.select(*out)


def assign_dense_keys(df: DataFrame, order: Sequence[str], offset: int, out: str,
                      buckets: int | None = None) -> DataFrame:
    """Number rows ``offset + 1, offset + 2, ...`` in ``order`` without a global window.

    Rows are range-partitioned into ordered buckets and sorted inside each; a reliable
    checkpoint fixes the buckets so that a recomputed task sees the same rows. Each row's
    key is its bucket's start (the sizes of all earlier buckets) plus its position in the
    bucket. Only one row per bucket reaches the small offsets table.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_pos").alias("_first"))
    # One row per bucket: the window runs over at most ``n`` rows.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    keyed = ranged.join(F.broadcast(starts.select("_bucket", "_first", "_before")), "_bucket")
    number = F.lit(offset) + F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return keyed.withColumn(out, number.cast("bigint")).drop("_bucket", "_pos", "_first", "_before")


def apply_defaults(df: DataFrame, spec: TableSpec, run_ts: datetime) -> DataFrame:
    """Complete rows to the declared columns; omitted columns take their declared default.

    Only columns absent from ``df`` are filled: a supplied null stays null.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            v = F.col(f.name)
        elif f.name in spec.defaults:
            d = spec.defaults[f.name]
            v = F.lit(run_ts) if d == NOW else F.lit(d)
        else:
            v = F.lit(None)
        cols.append(v.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Child:
    """A table referring to the parent: ``rule`` is restrict, cascade or set_null."""

    name: str
    df: DataFrame
    column: str
    rule: str


def delete_with_references(parent: DataFrame, key: str, requested: DataFrame,
                           children: Sequence[Child],
                           materialize: Callable[[DataFrame], DataFrame] | None = None
                           ) -> tuple[DataFrame, DataFrame, dict]:
    """Decide each requested delete against the references to it.

    A request is refused when any restricting child refers to the key; otherwise the
    parent row goes, cascading children go with it and set-null children lose the link.
    Returns ``(report, new parent, {child name: new child})``. The report has the key,
    ``outcome``, ``blocked_by`` (restricting children, comma-joined, null when deleted)
    and ``removed_<child>`` counts of cascaded rows (0 when refused). Children are cut
    to the rows naming a requested key, then reduced to one row per key. ``materialize``
    (for example a write and read-back) is applied to the requested keys and to the report,
    so that every child meets one computed copy of the keys, and the new snapshots and the
    returned report derive from one copy of the report.
    """
    keys = requested.select(key).distinct()
    if materialize is not None:
        keys = materialize(keys)
    req = keys
    blockers: list[Column] = []
    for ch in children:
        # Only child rows that name a requested key matter: a semi join against the
        # (usually small) requests runs before any child aggregation.
        hits = (ch.df.select(F.col(ch.column).alias(key)).where(F.col(key).isNotNull())
                .join(keys, key, "left_semi"))
        if ch.rule == "restrict":
            req_flags = hits.groupBy(key).agg(F.lit(True).alias(f"_by_{ch.name}"))
            blockers.append(F.when(F.col(f"_by_{ch.name}").isNotNull(), F.lit(ch.name)))
        else:
            req_flags = hits.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{ch.name}"))
        req = req.join(req_flags, key, "left")
    blocked = F.concat_ws(",", *blockers) if blockers else F.lit("")
    report = req.withColumn("blocked_by", F.when(blocked != "", blocked)).withColumn(
        "outcome", F.when(F.col("blocked_by").isNull(), "deleted").otherwise("refused"))
    for ch in children:
        if ch.rule != "restrict":
            report = report.withColumn(f"removed_{ch.name}", F.when(
                F.col("outcome") == "deleted", F.coalesce(F.col(f"_n_{ch.name}"), F.lit(0))
            ).otherwise(F.lit(0)).cast("bigint"))
    report = report.select(key, "outcome", "blocked_by",
                           *[c for c in report.columns if c.startswith("removed_")])
    if materialize is not None:
        report = materialize(report)
    deleted = report.where(F.col("outcome") == "deleted").select(key)
    new_parent = parent.join(deleted, key, "left_anti")
    new_children = {}
    for ch in children:
        gone = deleted.withColumnRenamed(key, ch.column)
        if ch.rule == "cascade":
            new_children[ch.name] = ch.df.join(gone, ch.column, "left_anti")
        elif ch.rule == "set_null":
            hit = gone.withColumn("_gone", F.lit(True))
            j = ch.df.join(hit, ch.column, "left")
            new_children[ch.name] = j.select(*[
                F.when(F.col("_gone").isNull(), F.col(c)).cast(ch.df.schema[c].dataType).alias(c)
                if c == ch.column else F.col(c) for c in ch.df.columns])
    return report, new_parent, new_children
