"""Laws of the extract and merge: batch splits, reruns and cutoffs do not change silver."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from pyspark.sql import functions as F

from compare import spark_rows
from tierline.operators.extract import extract_table, lookup_cursor
from tierline.operators.history import merge_snapshot
from tierline.operators.latest import current_rows
from tierline.plans import history
from tierline.plans.common import current
from tierline.sources import tables
from tierline.sources.lake import Lake
from tierline.specs import BATCH_COLUMN, TABLES

UTC = timezone.utc


@pytest.mark.parametrize("cuts", [[], [10], [3, 17], [1, 2, 25]])
def test_any_split_into_runs_gives_the_full_load(spark, small, work, cuts):
    """A source that only gains versions, extracted in runs at any days, ends as one load."""
    source = current(spark, small, "orders")
    span = source.agg(F.min("updated_at"), F.max("updated_at")).first()
    start = span[0].astimezone(UTC)
    end = span[1].astimezone(UTC)
    lake = Lake(spark, work)
    seen = []
    for d in cuts + [None]:
        run_ts = end + timedelta(seconds=1) if d is None else start + timedelta(days=d)
        visible = source.where(F.col("updated_at") <= F.lit(run_ts))
        extract_table(lake, "orders", visible, run_ts)
        cursor = lookup_cursor(lake.cursors(), "orders")
        if cursor is not None:
            seen.append(cursor)
    assert seen == sorted(seen), "the cursor never decreases"
    silver = current_rows(lake.bronze("orders"), TABLES["orders"])
    assert sorted(spark_rows(silver)) == sorted(spark_rows(source))


def test_rerun_repeats_rows_but_not_silver(spark, small, work):
    source = current(spark, small, "orders")
    lake = Lake(spark, work)
    t1 = datetime(2026, 5, 2, 2, tzinfo=UTC)
    first = extract_table(lake, "orders", source, t1)
    again = extract_table(lake, "orders", source, t1 + timedelta(days=1))
    assert again.rows >= 1 and again.watermark == first.watermark
    silver = current_rows(lake.bronze("orders"), TABLES["orders"])
    assert sorted(spark_rows(silver)) == sorted(spark_rows(source))


@pytest.mark.parametrize("cutoff", ["2026-02-01 00:00:00", "2026-02-15 12:00:00",
                                    "2026-04-01 00:00:00", "2026-06-01 00:00:00"])
def test_incremental_merge_equals_rebuild_for_every_cutoff(spark, odd, cutoff):
    c = datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
    landed = tables.bronze(spark, odd, "orders")
    spec = TABLES["orders"]
    previous = current_rows(landed.where(F.col(BATCH_COLUMN) < F.lit(c)), spec, keep_batch=True)
    merged = merge_snapshot(previous, landed.where(F.col(BATCH_COLUMN) >= F.lit(c)), spec)
    rebuilt = current_rows(landed, spec, keep_batch=True)
    assert sorted(spark_rows(merged)) == sorted(spark_rows(rebuilt))
    job = history.silver_incremental_merge(spark, odd, c)
    assert sorted(spark_rows(job)) == sorted(spark_rows(rebuilt.drop(BATCH_COLUMN)))


def test_later_as_of_never_loses_a_key(spark, odd):
    spec = TABLES["orders"]
    landed = tables.bronze(spark, odd, "orders")
    from tierline.operators.history import as_of
    early = {r.order_id for r in as_of(landed, spec, datetime(2026, 3, 1, tzinfo=UTC)).collect()}
    late = {r.order_id for r in as_of(landed, spec, datetime(2026, 4, 1, tzinfo=UTC)).collect()}
    assert early <= late
