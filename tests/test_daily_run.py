"""Two daily runs over a tiny shop: extract, silver, gate and gold at every layer."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from tierline.operators import quality
from tierline.operators.extract import EPOCH, extract_table, lookup_cursor
from tierline.operators.history import late_rows
from tierline.operators.quality import orphans
from tierline.plans.daily import daily_run
from tierline.sources.lake import Lake
from tierline.specs import TABLES

UTC = timezone.utc
RUN1 = datetime(2026, 1, 1, 23, 0, tzinfo=UTC)
RUN2 = datetime(2026, 1, 2, 23, 0, tzinfo=UTC)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


def _orders(spark, rows):
    full = [(i, 100, st, D("10.00"), D("0.00"), D("0.80"), "1 Main St", ts(u), ts(u))
            for i, st, u in rows]
    return spark.createDataFrame(full, TABLES["orders"].schema)


def _items(spark, rows):
    full = [(i, o, p, q, D(t), D(t), ts(u), ts(u)) for i, o, p, q, t, u in rows]
    return spark.createDataFrame(full, TABLES["order_items"].schema)


def _products(spark, rows):
    full = [(p, f"SKU-{p}", n, None, 1, None, D("1.00"), None, a, ts(u), ts(u), None)
            for p, n, a, u in rows]
    return spark.createDataFrame(full, TABLES["products"].schema)


def _sources(spark, run):
    orders = [(1, "PENDING", "2026-01-01 10:00:00"), (2, "DELIVERED", "2026-01-01 11:00:00"),
              (3, "DELIVERED", "2026-01-01 12:00:00")]
    items = [(1, 1, 10, 2, "20.00", "2026-01-01 10:00:00"), (2, 1, 11, 1, "99.99", "2026-01-01 10:00:00"),
             (3, 2, 10, 4, "40.00", "2026-01-01 11:00:00"), (4, 3, 10, 1, "12.50", "2026-01-01 12:00:00"),
             (5, 3, 10, 3, "30.00", "2026-01-01 12:00:00")]
    products = [(10, "Kettle", True, "2026-01-01 08:00:00"), (11, "Lamp", True, "2026-01-01 08:00:00"),
                (12, "Mug", True, "2026-01-01 08:00:00")]
    if run == 2:
        orders = [(1, "DELIVERED", "2026-01-02 09:00:00"), (2, "RETURNED", "2026-01-02 10:00:00"),
                  orders[2], (4, "CANCELLED", "2026-01-02 11:00:00"),
                  (5, "PENDING", "2025-12-20 08:00:00")]
        items += [(6, 4, 12, 1, "5.00", "2026-01-02 11:00:00"), (7, 5, 11, 1, "99.99", "2026-01-02 12:00:00")]
        products = [(10, "Kettle XL", True, "2026-01-02 08:00:00"), (11, "Lamp", False, "2026-01-02 08:00:00"),
                    products[2]]
    return {"orders": _orders(spark, orders), "order_items": _items(spark, items),
            "products": _products(spark, products),
            "customers": spark.createDataFrame([], TABLES["customers"].schema)}


def _gold(df):
    return [(r.product_id, r.name, r.total_units_sold, r.total_revenue) for r in df.collect()]


def test_two_runs(spark, work):
    lake = Lake(spark, work)
    out1, _, gold1 = daily_run(lake, _sources(spark, 1), RUN1)
    rows1 = {o.table_name: o.rows for o in out1}
    assert (rows1["orders"], rows1["order_items"], rows1["products"]) == (3, 5, 3)
    assert lookup_cursor(lake.cursors(), "orders") == ts("2026-01-01 12:00:00")
    assert _gold(gold1.orderBy(F.desc("total_revenue"))) == [(10, "Kettle", 8, D("82.50"))]

    out2, silver2, gold2 = daily_run(lake, _sources(spark, 2), RUN2)
    rows2 = {o.table_name: o.rows for o in out2}
    assert (rows2["orders"], rows2["order_items"], rows2["products"]) == (4, 4, 3)
    assert lookup_cursor(lake.cursors(), "orders") == ts("2026-01-02 11:00:00")
    assert {s.table: s.silver_rows for s in silver2}["orders"] == 4
    assert {s.table: s.silver_rows for s in silver2}["order_items"] == 7
    got = _gold(gold2.orderBy(F.desc("total_revenue")))
    assert got == [(11, "Lamp", 1, D("99.99")), (10, "Kettle XL", 6, D("62.50"))]

    # Order 5 never landed (its version lies behind the cursor), so item 7 is orphaned.
    silver_orders = lake.read("silver", "orders")
    assert sorted(r.order_id for r in silver_orders.collect()) == [1, 2, 3, 4]
    orphan_ids = [r.order_item_id for r in orphans(lake.read("silver", "order_items"), "order_id",
                                                   silver_orders, "order_id").collect()]
    assert orphan_ids == [7]


def test_rerun_changes_neither_silver_nor_gold(spark, work):
    lake = Lake(spark, work)
    daily_run(lake, _sources(spark, 2), RUN1)
    first = sorted(_gold(lake.read("gold", "product_performance")))
    daily_run(lake, _sources(spark, 2), RUN2)
    assert sorted(_gold(lake.read("gold", "product_performance"))) == first
    assert lake.read("silver", "orders").count() == 5


def test_lookback_recovers_late_order(spark, work):
    lake = Lake(spark, work)
    daily_run(lake, _sources(spark, 1), RUN1)
    daily_run(lake, _sources(spark, 2), RUN2, lookback=timedelta(days=30))
    assert lake.read("silver", "orders").count() == 5
    items = lake.read("silver", "order_items")
    assert orphans(items, "order_id", lake.read("silver", "orders"), "order_id").count() == 0
    got = sorted(_gold(lake.read("gold", "product_performance")))
    assert got == [(10, "Kettle XL", 6, D("62.50")), (11, "Lamp", 1, D("99.99"))]


def test_late_rows_found_in_bronze(spark, work):
    lake = Lake(spark, work)
    daily_run(lake, _sources(spark, 1), RUN1)
    daily_run(lake, _sources(spark, 2), RUN2, lookback=timedelta(days=30))
    late = late_rows(lake.bronze("orders"), TABLES["orders"], "orders").collect()
    assert [(r.key_value, r.cursor_before.astimezone(UTC)) for r in late] == [
        (5, ts("2026-01-01 12:00:00"))]


def test_no_cursor_is_full_load_and_empty_batch_keeps_state(spark, work):
    lake = Lake(spark, work)
    src = _sources(spark, 1)["orders"]
    first = extract_table(lake, "orders", src, RUN1)
    assert first.rows == 3 and first.watermark == ts("2026-01-01 12:00:00")
    state_before = sorted(map(tuple, lake.cursors().collect()))
    empty = extract_table(lake, "orders", src.where(F.lit(False)), RUN2)
    assert empty.rows == 0 and empty.watermark == ts("2026-01-01 12:00:00")
    assert sorted(map(tuple, lake.cursors().collect())) == state_before
    assert lookup_cursor(lake.cursors(), "payments") is None
    assert EPOCH.year == 1970


def test_failed_write_leaves_cursor(spark, work):
    lake = Lake(spark, work)
    src = _sources(spark, 1)["orders"]
    extract_table(lake, "orders", src, RUN1)
    # A key that cannot be cast fails the batch while it is written (ANSI casts).
    bad = src.withColumn("order_id", F.expr("cast('x' as bigint)"))
    with pytest.raises(Exception):
        extract_table(lake, "orders", bad, RUN2)
    assert lookup_cursor(lake.cursors(), "orders") == ts("2026-01-01 12:00:00")


def test_failed_gate_leaves_gold(spark, work):
    lake = Lake(spark, work)
    daily_run(lake, _sources(spark, 1), RUN1)
    before = _gold(lake.read("gold", "product_performance"))
    twice = _sources(spark, 2)
    twice["orders"] = twice["orders"].unionByName(twice["orders"].where("order_id = 1")
                                                  .withColumn("order_id", F.lit(None).cast("bigint")))
    twice["orders"] = twice["orders"].unionByName(twice["orders"].where("order_id is null"))
    with pytest.raises(quality.QualityGateFailed):
        daily_run(lake, twice, RUN2)
    assert _gold(lake.read("gold", "product_performance")) == before


def test_one_failing_table_does_not_stop_the_others(spark, work):
    from tierline.operators.extract import ExtractFailed, extract_tables
    lake = Lake(spark, work)
    sources = _sources(spark, 1)
    # A source whose key cannot be cast fails while its batch is written.
    sources["customers"] = spark.createDataFrame([], TABLES["customers"].schema).unionByName(
        _orders(spark, [(1, "PENDING", "2026-01-01 10:00:00")]).select(
            F.expr("cast('x' as bigint)").alias("customer_id")), allowMissingColumns=True)
    with pytest.raises(ExtractFailed) as err:
        extract_tables(lake, sources, RUN1)
    status = {o.table_name: o.status for o in err.value.outcomes}
    assert status == {"orders": "OK", "order_items": "OK", "products": "OK", "customers": "FAILED"}
    assert lookup_cursor(lake.cursors(), "orders") == ts("2026-01-01 12:00:00")
    assert lookup_cursor(lake.cursors(), "customers") is None


def test_silver_refresh_reports_and_raises_on_an_unreadable_table(spark, work):
    from tierline.plans.silver import TableFailures, refresh_silver

    class Unreadable(Lake):
        def bronze(self, table):
            if table == "products":
                raise OSError("unreadable")
            return super().bronze(table)

    extract_table(Lake(spark, work), "orders", _sources(spark, 1)["orders"], RUN1)
    lake = Unreadable(spark, work)
    with pytest.raises(TableFailures) as err:
        refresh_silver(lake, ("orders", "products"))
    assert [r[-1] for r in err.value.report] == ["OK", "FAILED"]
    assert lake.read("silver", "orders").count() == 3


def test_gate_stops_when_silver_is_missing(spark, work):
    lake = Lake(spark, work)
    with pytest.raises(FileNotFoundError):
        quality.quality_gate(quality.check_key_gate(lake.read("silver", "orders"), "orders",
                                                    "order_id"))


def test_batches_are_cast_to_the_declared_schema(spark, work):
    lake = Lake(spark, work)
    narrow = spark.createDataFrame(
        [(1, 100, "PENDING", D("9.99"), D("0.00"), D("0.80"), "x", ts("2026-01-01 10:00:00"),
          ts("2026-01-01 10:00:00"))],
        "order_id int, customer_id int, order_status string, total_amount decimal(3,2), "
        "discount_amount decimal(3,2), tax_amount decimal(3,2), shipping_address string, "
        "created_at timestamp, updated_at timestamp")
    extract_table(lake, "orders", narrow, RUN1)
    wide = _sources(spark, 2)["orders"]
    extract_table(lake, "orders", wide, RUN2)
    landed = lake.bronze("orders")
    assert dict(landed.dtypes)["total_amount"] == "decimal(12,2)"
    assert dict(landed.dtypes)["order_id"] == "bigint"
    # The second run lands orders 1 to 4; order 5 lies behind the cursor.
    assert landed.count() == 1 + 4


def test_missing_history_is_no_empty_table(spark, work, tmp_path):
    from tierline.plans.checks import orders_quality_gate
    with pytest.raises(FileNotFoundError):
        orders_quality_gate(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Lake(spark, work, history=str(tmp_path)).bronze("orders")


def test_unreadable_values_and_sources_fail_their_own_table(spark, work):
    from tierline.operators.extract import extract_tables
    lake = Lake(spark, work)
    sources = _sources(spark, 1)
    # Made up for the test: an amount that the declared type cannot hold.
    sources["orders"] = sources["orders"].withColumn("total_amount", F.lit("99999999999999.00"))
    sources["customers"] = lambda: spark.read.parquet(f"{work}/none")
    outcomes = {o.table_name: o for o in extract_tables(lake, sources, RUN1, raise_on_failure=False)}
    assert {t for t, o in outcomes.items() if o.status == "FAILED"} == {"orders", "customers"}
    assert "total_amount" in outcomes["orders"].error and "none" in outcomes["customers"].error
    assert lookup_cursor(lake.cursors(), "orders") is None and lake.bronze("orders").isEmpty()
