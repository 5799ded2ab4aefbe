"""Latest and first row per key.

Both are a ``row_number`` filter over a key-partitioned window. Catalyst plans the
``rn = 1`` filter as a ``WindowGroupLimit`` on both sides of the shuffle, so each map
task already keeps a single row per key before anything is exchanged: a key that holds
a third of all rows still sends one row per map task, not its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.specs import BATCH_COLUMN, VERSION_COLUMN, TableSpec

_RN = "__rn"


def _ordering(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        elif descending:
            out.append(F.col(c).desc_nulls_last())
        else:
            out.append(F.col(c).asc_nulls_last())
    return out


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; the schema is unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str,
                   versions: Sequence[str | Column] = (VERSION_COLUMN, BATCH_COLUMN)) -> DataFrame:
    """Whole row with the greatest version per key; null versions lose.

    ``versions`` are compared in turn, so the default picks the greatest ``updated_at``
    and, among rows tied on it, the one from the latest batch.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return top_per_key(df, keys, _ordering(versions, descending=True))


def first_per_key(df: DataFrame, keys: Sequence[str] | str,
                  versions: Sequence[str | Column] = (BATCH_COLUMN, VERSION_COLUMN)) -> DataFrame:
    """Whole row with the smallest version per key: the first incoming change."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return top_per_key(df, keys, _ordering(versions, descending=False))


def current_rows(bronze: DataFrame, spec: TableSpec, keep_batch: bool = False) -> DataFrame:
    """Silver view of a bronze changelog: the latest landed version of every key."""
    latest = latest_per_key(bronze, spec.key)
    return latest if keep_batch else latest.drop(BATCH_COLUMN)


def without_deleted(landed: DataFrame, deletes: DataFrame | None, key: str) -> DataFrame:
    """Landed rows without those of keys deleted since; what landed at that moment or later stays."""
    if deletes is None:
        return landed
    known = landed.join(deletes, key, "left")
    return known.where(F.col("deleted_since").isNull() | (F.col(BATCH_COLUMN) >= F.col("deleted_since"))).drop("deleted_since")
