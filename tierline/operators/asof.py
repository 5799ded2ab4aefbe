"""As-of join: each event with the version of its key that held at that moment.

Events and versions are sorted together by key and time, and every event takes the last version
before it. The rows are dealt out by ranges of key and time, so a key with a third of all events
is spread over many tasks; a version is carried on into the next range by one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.latest import latest_per_key
from tierline.session import checkpoint_dir


def as_of(events: DataFrame, versions: DataFrame, key: str, moment: str, columns: Sequence[str],
          since: str = "updated_at", ties: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Add ``columns`` of the version of ``key`` with the greatest ``since`` at or before ``moment``.

    Of versions that start together, the one with the greatest ``ties`` counts. Events without
    such a version, without a key or without a moment stay, with nulls. Event columns must not
    be named like ``columns``.
    """
    spark = events.sparkSession
    checkpoint_dir(spark)
    held = latest_per_key(versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()), [key, since], ties)
    rows = events.select(F.col(key).alias("_key"), F.col(moment).alias("_at"), F.struct("*").alias("_event")).unionByName(
        held.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*columns).alias("_version")), allowMissingColumns=True)
    kind = F.col("_event").isNotNull()  # at the same moment, versions come first
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that all that follows, and a repeated task, sees the same ranges.
    rows = rows.withColumn("_kind", kind).repartitionByRange(parts, "_key", "_at", "_kind").withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_range", "_key").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("_found", F.last("_version", ignorenulls=True).over(before)).where("_kind")

    # One row per range: the version in force at its end, handed on to the ranges after it.
    ends = rows.groupBy("_range").agg(F.max(F.when(~F.col("_kind"), F.struct("_key", "_at", "_version"))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_end")).select(
        "_range", F.col("_end._key").alias("_key"), F.col("_end._version").alias("_handed"))
    joined = carried.join(F.broadcast(handed), ["_range", "_key"], "left")
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_handed"))
    return joined.select("_event.*", *(found[c].alias(c) for c in columns))
