"""Snapshots in key buckets, of which a change replaces only those that it touches.

A bucket holds the rows of ``width`` consecutive keys. Each version of the table writes the
buckets that changed and notes, for every bucket, which version has its rows. The note appears
with the version, so readers see all of a change or nothing of it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators.latest import latest_per_key
from tierline.sources.lake import Lake
from tierline.sources.tables import empty

BUCKET = "bucket"


def _bucket(key: str, width: int) -> Column:
    return ((F.col(key) - F.pmod(F.col(key), F.lit(width))) / width).cast("long")


def _paths(lake: Lake, layer: str, table: str) -> tuple[int | None, dict[int, str]]:
    """The buckets' width, and each bucket's folder as of the newest published version."""
    note = lake.published_note(layer, table)
    if note is None:
        return None, {}
    known = json.loads(note.partition(",")[2])
    return known["width"], {int(b): path for b, path in known["buckets"].items()}


def read_buckets(lake: Lake, layer: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest published version; no rows before the first."""
    paths = _paths(lake, layer, table)[1]
    return lake.spark.read.schema(schema).parquet(*paths.values()) if paths else empty(lake.spark, schema)


def upsert_buckets(lake: Lake, layer: str, table: str, changes: DataFrame, key: str, width: int = 1 << 20, note: str = "") -> list[int]:
    """Merge ``changes`` into the table, the latest version per ``key`` wins; returns the buckets written.

    Unique keys bound a bucket to ``width`` rows, and new keys open new buckets. The first call
    fixes the width. ``key`` must be a whole number; rows without one are left out. ``note`` is
    kept with the version, before the first comma.
    """
    known, paths = _paths(lake, layer, table)
    width = known or width
    changes = changes.where(F.col(key).isNotNull())
    touched = sorted(r[0] for r in changes.select(_bucket(key, width)).distinct().collect())  # one number per bucket
    if paths.keys() & set(touched):
        old = lake.spark.read.schema(changes.schema).parquet(*(paths[b] for b in touched if b in paths))
        changes = old.unionByName(changes)
    merged = latest_per_key(changes, key).withColumn(BUCKET, _bucket(key, width))
    path = lake.write_version(layer, table, merged.repartition(BUCKET), partition_by=[BUCKET])
    written = {b: f"{path}/{BUCKET}={b}" for b in touched}
    lake.publish(path, note=f"{note}," + json.dumps({"width": width, "buckets": paths | written}))
    return touched
