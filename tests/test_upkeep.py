"""Feeds of text values, tables published together, and rewritten history."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tierline.operators.text_feed import with_typed_values
from tierline.plans.upkeep import without_repeats
from tierline.sources import storage
from tierline.sources.lake import Lake
from tierline.specs import TABLES

#: A line that fits, made up for the tests.
FITS = dict(order_id="9223372036854775807", customer_id="-1", order_status="", total_amount="9999999999.99", discount_amount="-0.5",
            tax_amount="007", shipping_address="", created_at="2024-02-29 23:59:59.123456", updated_at="0001-01-01 00:00:00")


def test_text_values_fit_exactly_or_are_named(spark):
    changed = [
        {}, {"order_id": "9223372036854775808"}, {"order_id": " 1"}, {"order_id": "1\n"}, {"order_id": "+1"}, {"order_id": "1.0"},
        {"order_id": "٣"}, {"total_amount": "10000000000.00"}, {"total_amount": "1.005"}, {"total_amount": "1e3"}, {"total_amount": ".5"},
        {"total_amount": "5."}, {"total_amount": "1,5"}, {"discount_amount": "100000000"}, {"order_status": "x" * 31},
        {"shipping_address": None}, {"created_at": "2023-02-29 00:00:00"}, {"created_at": "2024-01-01T00:00:00"}, {"created_at": "2024-01-01"},
        {"created_at": "2024-01-01 24:00:00"}, {"updated_at": "0000-01-01 00:00:00"}, {"updated_at": "2024-01-01 00:00:00Z"},
        {"updated_at": "2024-01-01 00:00:00."}, {"updated_at": "2024-1-01 00:00:00"}, {"tax_amount": "", "customer_id": "1_0"}]
    spec = TABLES["orders"]
    rows = [(i, *((FITS | c)[name] for name in spec.columns)) for i, c in enumerate(changed)]
    feed = spark.createDataFrame(rows, "line_id long, " + ", ".join(f"{c} string" for c in spec.columns))
    got = {r.line_id: r for r in with_typed_values(feed, spec).drop("updated_at").collect()}
    assert [got[i].rejected_columns for i in range(len(rows))] == [sorted(c) for c in changed]
    first = got[0]
    assert (first.order_id, first.total_amount, first.tax_amount) == (2**63 - 1, Decimal("9999999999.99"), Decimal(7))
    assert first.created_at.astimezone(timezone.utc) == datetime(2024, 2, 29, 23, 59, 59, 123456, timezone.utc)
    assert got[1].order_id is None and got[1].customer_id == -1


def test_tables_published_together_appear_at_one_moment(spark, work, monkeypatch):
    lake = Lake(spark, work)
    names = ("orders", "order_items")
    lake.publish(*(lake.write_version("silver", n, spark.range(1)) for n in names))
    paths = [lake.write_version("silver", n, spark.range(2)) for n in names]
    made, touch = [], storage.touch

    def until_cut_off(spark, path, text=""):
        if len(made) == cut:
            raise OSError("cut off")
        made.append(path)
        touch(spark, path, text)

    cut = 2  # both versions are prepared, but not yet published
    monkeypatch.setattr(storage, "touch", until_cut_off)
    with pytest.raises(OSError):
        lake.publish(*paths, note="7")
    assert [lake.read("silver", n).count() for n in names] == [1, 1]
    monkeypatch.undo()
    lake.publish(*(lake.write_version("silver", n, spark.range(3)) for n in names), note="8")
    assert [lake.read("silver", n).count() for n in names] == [3, 3] and lake.published_note("silver", "orders") == "8"


def test_compaction_keeps_returning_versions_and_is_stable(spark):
    rows = [(1, None, 1), (1, None, 1), (1, None, 2), (1, "b", 3), (1, None, 4), (1, "B", 5), (2, "b", 5), (2, "b", 9)]
    landed = spark.createDataFrame(rows, "id long, name string, extracted_at long")
    kept = without_repeats(landed, "id")
    assert sorted((r.id, r.extracted_at) for r in kept.collect()) == [(1, 1), (1, 3), (1, 4), (1, 5), (2, 5)]
    assert without_repeats(kept, "id").count() == 5
