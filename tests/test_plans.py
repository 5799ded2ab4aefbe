"""Physical plans: filters reach the scan, latest-per-key limits before the shuffle, and
no job evaluates Python row by row."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from tierline.operators.extract import filter_changed_since
from tierline.operators.purge import plan_deletes
from tierline.plans import analytics, checks, gold, history
from tierline.plans.common import current
from tierline.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_shuffle(spark, small):
    plan = _plan(current(spark, small, "orders"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cursor_filter_is_pushed_to_the_scan(spark, small):
    cursor = datetime(2026, 4, 1, tzinfo=timezone.utc)
    df = filter_changed_since(tables.bronze(spark, small, "orders"), cursor)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_gold_reads_only_needed_columns(spark, small):
    plan = _plan(gold.product_performance_frame(spark, small))
    assert "ReadSchema: struct<order_id:bigint,order_status:string,updated_at:timestamp," \
           "extracted_at:timestamp>" in plan


@pytest.mark.parametrize("job", [gold.product_performance_frame, analytics.customer_revenue,
                                 analytics.basket_pairs, checks.check_foreign_keys,
                                 history.boundary_repeats, analytics.carrier_performance])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_keys_are_not_shuffled_row_by_row(spark, small):
    """With broadcast by size off: no shuffle on the batch time, customers summed before they move."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (history.late_arrivals, history.boundary_repeats):
            assert not re.search(r"hashpartitioning\(extracted_at#\d+L?,", _plan(job(spark, small)))
        plan = _plan(analytics.revenue_by_country(spark, small))
        moved = re.findall(r"hashpartitioning\(customer_id#\d+L?, .*\n[^\w]*(\w+)", plan)
        assert moved and all(node in ("HashAggregate", "WindowGroupLimit", "SortAggregate") for node in moved), moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_offending_rows_are_looked_up_by_known_values(spark, small):
    found = _plan(checks.constraint_violation_rows(spark, small))
    assert "LeftSemi" in found
    assert "LeftAnti" not in found and "Aggregate" not in found, "repeated and missing values are found before"


def test_purge_reads_its_steps_from_files(spark):
    link = "child_table string, child_key long, parent_table string, parent_key long, cascade boolean"
    requested = spark.createDataFrame([("orders", 1), ("orders", 2)], "table_name string, key_value long")
    links = spark.createDataFrame([("payments", 5, "orders", 1, True), ("payments", 6, "orders", 2, True)], link)
    kept = spark.createDataFrame([("payments", 6)], requested.schema)
    going, refused = plan_deletes(requested, links, kept)
    assert sorted(map(tuple, going.collect())) == [("orders", 1), ("payments", 5)]
    assert [tuple(r) for r in refused.collect()] == [("orders", 2, "payments")]
    assert "ExistingRDD" not in _plan(going) + _plan(refused), "Spark would not know their sizes"
