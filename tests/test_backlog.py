"""References that wait for their parent, followed from run to run."""

from __future__ import annotations

from datetime import timedelta

import pytest

from compare import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F
from tierline.functions.expressions import utc_date
from tierline.plans import backlog
from tierline.plans.checks import check_foreign_keys
from tierline.plans.common import fresh_lake


@pytest.mark.parametrize("which", ["small", "odd"])
def test_backlog_equals_sql_and_the_full_check(spark, request, which):
    folder = request.getfixturevalue(which)
    found = backlog.reference_backlog(spark, folder)
    assert assert_same_rows(found, duck(folder), backlog.REFERENCE_BACKLOG_SQL) > 0
    last = found.agg(F.max("day")).first()[0]
    full = {(r.child_table, r.column_name): r.violations for r in check_foreign_keys(spark, folder).collect()}
    for r in found.where(F.col("day") == last).collect():
        assert r.waiting == full[r.child_table, r.column_name]


def test_runs_of_any_length_give_the_same_backlog(spark, small):
    whole, parts = fresh_lake(spark, small), fresh_lake(spark, small)
    last = whole.bronze("orders").agg(F.max(utc_date("extracted_at"))).first()[0]
    backlog.follow_references(whole, last)
    for days in (60, 31, 30, 2, 2, 0):  # a repeated run adds nothing
        backlog.follow_references(parts, last - timedelta(days=days))
    assert sorted(spark_rows(backlog.read_backlog(parts))) == sorted(spark_rows(backlog.read_backlog(whole)))
