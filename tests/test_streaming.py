"""Streams over runs whose batches lie in several files, or are missing for some tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tierline.sources.lake import Lake
from tierline.specs import TABLES

START = datetime(2026, 3, 1, 2, tzinfo=timezone.utc)


def _land(lake: Lake, table: str, day: int, rows: list[dict]) -> None:
    """Land made-up rows as one batch of a file per row; columns not given are null."""
    run_ts = START + timedelta(days=day)
    schema = TABLES[table].bronze_schema()
    for field in schema:
        field.nullable = True
    full = [tuple(run_ts if f.name == "extracted_at" else r.get(f.name) for f in schema) for r in rows]
    frame = lake.spark.createDataFrame(full, schema)
    key = TABLES[table].key
    lake.append_batch(table, frame.repartitionByRange(max(1, len(rows)), key), run_ts)


def _order(order_id: int, created: float, updated: float, status: str = "DELIVERED") -> dict:
    return {"order_id": order_id, "order_status": status, "created_at": START + timedelta(hours=created),
            "updated_at": START + timedelta(hours=updated)}


def _files(spark, lake: Lake, table: str) -> int:
    return spark.read.parquet(lake.landed_dir(table)).select(F.input_file_name()).distinct().count()


def test_runs_finish_in_order(spark, work):
    lake = Lake(spark, work)
    lake.finish_run(START)
    with pytest.raises(ValueError):
        lake.finish_run(START)
