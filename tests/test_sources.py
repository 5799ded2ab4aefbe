"""Differing batch types, even key ranges, comparison with the source, key buckets and as-of joins."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import reduce

import pytest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.asof import as_of
from tierline.operators.extract import ExtractFailed, extract_tables, load_in_parts, lookup_cursor
from tierline.operators.purge import plan_deletes
from tierline.operators.ranges import balanced_cuts, in_ranges, range_number, range_predicates
from tierline.operators.reconcile import compare, reconcile
from tierline.plans import upkeep
from tierline.plans.feeds import append_changes, read_changes
from tierline.plans.gold import product_performance_frame
from tierline.plans.silver import rebuild_silver
from tierline.sources.buckets import read_buckets, upsert_buckets
from tierline.sources.lake import Lake
from tierline.sources.merge import import_batches
from tierline.specs import TABLES

NOW = datetime(2026, 5, 2, 2, tzinfo=timezone.utc)


def inventory(spark, rows):
    """Made-up stock rows: id, quantity and day of the version."""
    return spark.createDataFrame([(i, i * 10, q, 0, None, NOW + timedelta(days=d), NOW + timedelta(days=d)) for i, q, d in rows],
                                 TABLES["inventory"].bronze_schema())


def test_batches_of_differing_types_load_whole(spark, work):
    stored = ["1 AS inventory_id, 5.0D AS quantity, CAST(NULL AS int) AS reorder_level",
              "2L AS inventory_id, 7 AS quantity", "3.0D AS inventory_id, 7.5D AS quantity, 2 AS reorder_level",
              "4L AS inventory_id, 99999999999L AS quantity", "5L AS inventory_id, '12' AS quantity, 'x' AS reorder_level"]
    paths = [f"{work}/guessed/{i}" for i in range(len(stored))]
    for path, columns in zip(paths, stored):
        spark.sql(f"SELECT {columns}, timestamp'2026-01-01 00:00:00' AS extracted_at").write.parquet(path)
    lake = Lake(spark, f"{work}/lake")
    lake.append_batch("inventory", inventory(spark, [(9, 1, 0)]), NOW)
    rejects = import_batches(lake, "inventory", paths)
    assert sorted((r.key_value, r.column_name, r.value) for r in rejects.collect()) == [
        (3, "quantity", "7.5"), (4, "quantity", "99999999999"), (5, "reorder_level", "x")]
    assert sorted((r.inventory_id, r.quantity or -1, r.reorder_level or -1) for r in lake.bronze("inventory").collect()) == [
        (1, 5, -1), (2, 7, -1), (3, -1, 2), (4, -1, -1), (5, 12, -1), (9, 1, -1)]


def test_amounts_stored_as_doubles_are_the_nearest_cent(spark, work):
    spark.sql("SELECT 1L AS product_id, 0.1D + 0.2D AS price, 19.99D AS cost_price").write.parquet(f"{work}/a")
    spark.sql("SELECT 2L AS product_id, 1.005D AS price, 3.5BD AS cost_price").write.parquet(f"{work}/b")
    lake = Lake(spark, f"{work}/lake")
    rejects = import_batches(lake, "products", [f"{work}/a", f"{work}/b"]).collect()
    assert [(r.key_value, r.column_name) for r in rejects] == [(2, "price")]
    got = {r.product_id: (str(r.price), str(r.cost_price)) for r in lake.bronze("products").collect()}
    assert got == {1: ("0.30", "19.99"), 2: ("None", "3.50")}


def test_an_unreadable_source_value_fails_its_table(spark, work):
    source = inventory(spark, [(1, 5, 0)]).drop("extracted_at").withColumn("quantity", F.lit("five"))
    lake = Lake(spark, work)
    with pytest.raises(ExtractFailed, match="inventory.quantity cannot hold five"):
        extract_tables(lake, {"inventory": source}, NOW)
    assert lookup_cursor(lake.cursors(), "inventory") is None


def test_key_ranges_are_even_and_complete(spark):
    draw = random.Random(2)
    keys = [draw.randrange(100) if draw.random() < 0.9 else draw.randrange(10**15) for _ in range(200)] + list(range(1000, 1900))
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k long")
    cuts = balanced_cuts(df, "k", 16)
    parts = [df.where(p).count() for p in range_predicates("k", cuts)]
    assert sum(parts) == len(keys) + 1 and max(parts) <= 2 * -(-sum(parts) // 16)
    numbered = df.groupBy(range_number("k", cuts).alias("n")).count().collect()
    assert {r.n: r["count"] for r in numbered} == {n: c for n, c in enumerate(parts) if c}
    for chosen in ([], [0], [1, 2, 5], list(range(len(parts)))):
        assert df.where(in_ranges("k", cuts, chosen)).count() == sum(parts[n] for n in chosen)
        assert df.where(in_ranges("k", cuts, chosen, most=1)).count() >= sum(parts[n] for n in chosen)
    assert balanced_cuts(df.where("false"), "k", 16) == [] and range_predicates("k", []) == ["1 = 1"]


def test_a_load_in_parts_moves_the_cursor_once_all_have_landed(spark, work):
    rows = inventory(spark, [(i if i % 10 else i + 10**12, 1, i % 3) for i in range(1, 400)]).drop("extracted_at").checkpoint()
    lake = Lake(spark, work)

    def read(conditions):
        return reduce(DataFrame.unionByName, [rows.where(c) for c in conditions])

    with pytest.raises(Exception, match="lost"):
        load_in_parts(lake, "inventory", rows, lambda c: read(c).withColumn("quantity", F.raise_error(F.lit("lost")).cast("int")), NOW)
    assert lookup_cursor(lake.cursors(), "inventory") is None and lake.bronze("inventory").isEmpty()
    parts = load_in_parts(lake, "inventory", rows, read, NOW).orderBy("part").collect()
    assert sum(p.rows for p in parts) == 399 and max(p.rows for p in parts) <= 50
    assert [p.part for p in parts] == list(range(1, 17)) and all(a.last_key < b.first_key for a, b in zip(parts, parts[1:]))
    assert lookup_cursor(lake.cursors(), "inventory") == NOW + timedelta(days=2)


def test_comparison_finds_every_difference_and_repairs_it(spark, work):
    source = {i: 5 for i in range(0, 4000, 2)}
    lake_rows = {k: v for k, v in source.items() if k not in (0, 400, 3998)} | {7: 1, 8: 6, 9001: 1, -3: 1}
    lake = Lake(spark, work)
    lake.append_batch("inventory", inventory(spark, [(k, v, 0) for k, v in lake_rows.items()]), NOW)
    # The source went back to an older version of item 8.
    theirs = inventory(spark, [(k, v, -1 if k == 8 else 0) for k, v in source.items()]).drop("extracted_at").checkpoint()
    want = {0: "missing", 400: "missing", 3998: "missing", 7: "deleted", 9001: "deleted", -3: "deleted", 8: "changed"}
    ours = lake.bronze("inventory").drop("extracted_at")
    columns = TABLES["inventory"].columns
    for fan_out, few in ((4, 1), (16, 10), (256, 10**6)):
        found = compare(theirs, ours, "inventory_id", columns, fan_out=fan_out, few_rows=few)
        assert {r.inventory_id: r.difference for r in found.collect()} == want
    assert reconcile(lake, "inventory", theirs, NOW + timedelta(days=1)).count() == 7
    rebuild_silver(lake, "inventory")
    assert compare(theirs, lake.read("silver", "inventory"), "inventory_id", columns).isEmpty()
    assert compare(theirs.where("false"), theirs.where("false"), "inventory_id", columns).isEmpty()


def test_a_change_writes_only_its_buckets(spark, work):
    lake, schema = Lake(spark, work), TABLES["inventory"].bronze_schema()
    assert read_buckets(lake, "silver", "stock", schema).isEmpty()
    assert len(upsert_buckets(lake, "silver", "stock", inventory(spark, [(i, 1, 0) for i in range(-5, 1000)]), "inventory_id", width=10)) == 101
    changes = inventory(spark, [(55, 2, 1), (57, 3, -1), (5000, 4, 0)])
    before = read_buckets(lake, "silver", "stock", schema)
    assert upsert_buckets(lake, "silver", "stock", changes, "inventory_id") == [5, 500]
    newest = spark.read.parquet(lake.published_path("silver", "stock"))
    assert newest.count() == 11 and before.count() == 1005  # who began to read before sees the old version
    got = {r.inventory_id: r.quantity for r in read_buckets(lake, "silver", "stock", schema).collect()}
    assert got == {i: 1 for i in range(-5, 1000)} | {55: 2, 5000: 4}
    lake.write_version("silver", "stock", changes)  # never published
    assert read_buckets(lake, "silver", "stock", schema).count() == 1006


def test_as_of_join_carries_versions_across_tasks(spark):
    draw = random.Random(4)
    at = [NOW + timedelta(minutes=m) for m in range(300)]
    versions = [(draw.choice([7, 7, 7, 8, None]), draw.choice(at[100:]), e, v) for v, e in enumerate(range(60))]
    events = [(i, draw.choice([7, 7, 7, 8, 9, None]), draw.choice([*at, None])) for i in range(2_000)]
    got = as_of(spark.createDataFrame(events, "id long, k long, t timestamp"),
                spark.createDataFrame(versions, "k long, updated_at timestamp, extracted_at long, v long"), "k", "t", ["v"]).collect()

    def held(k, t):
        return max(((u, e, v) for j, u, e, v in versions if k is not None and t is not None and j == k and u <= t), default=(None,))[-1]

    assert {r.id: r.v for r in got} == {i: held(k, t) for i, k, t in events} and len(got) == len(events)


def test_erased_data_is_gone_from_bronze_and_silver(spark, small, work):
    lake = Lake(spark, work, history=small)
    gone = {r.customer_id for r in lake.bronze("customers").where("deleted_at IS NOT NULL").collect()}
    upkeep.erase_customers(lake)
    rebuild_silver(lake, "customers")
    silver = {r.customer_id: r for r in lake.read("silver", "customers").where("deleted_at IS NOT NULL").collect()}
    assert silver and silver.keys() <= gone
    for r in [*silver.values(), *lake.bronze("customers").where(F.col("customer_id").isin(list(silver))).collect()]:
        assert (r.first_name, r.email, r.phone, r.city) == ("erased", f"erased-{r.customer_id}", None, None)
    orders = lake.bronze("orders").where(F.col("customer_id").isin(list(silver)))
    assert {r.shipping_address for r in orders.collect()} <= {"erased"}
    # Later batches still land, and compaction keeps what was erased.
    before, newcomer = lake.bronze("customers").count(), lake.bronze("customers").limit(1).withColumn("customer_id", F.lit(-1).cast("long"))
    lake.append_batch("customers", newcomer, NOW)
    upkeep.compact(lake, "customers")
    assert lake.bronze("customers").where("customer_id = -1").count() == 1 and lake.bronze("customers").count() <= before + 1
    assert lake.bronze("customers").where(F.col("customer_id").isin(list(silver)) & (F.col("first_name") != "erased")).isEmpty()
    assert os.path.join(small, "bronze_customers.parquet") in lake.replaced_paths("customers")
    with pytest.raises(ValueError, match="rewritten"):
        lake.append_batch("customers", newcomer, NOW)


def test_changes_add_up_to_gold_after_every_run(spark, small, work):
    lake = Lake(spark, work, history=small)
    days = [datetime(2026, m, d).date() for m, d in ((2, 1), (2, 20), (2, 20), (3, 15), (5, 1))]
    for day in days:
        append_changes(lake, day)
    whole = Lake(spark, f"{work}/whole", history=small)
    append_changes(whole, days[-1])
    one, other = (sorted(map(tuple, read_changes(x).collect())) for x in (lake, whole))
    assert one == other
    total = read_changes(lake).groupBy("product_id").agg(F.sum("units_change").alias("u"), F.sum("revenue_change").alias("r"))
    gold = product_performance_frame(spark, small)
    assert {(r.product_id, r.u, r.r) for r in total.collect()} == {(r.product_id, r.total_units_sold, r.total_revenue) for r in gold.collect()}


def test_deletes_travel_down_and_refusals_up(spark):
    """Made-up chains a - b - c of cascading rows; in chain 2 a row of d refers to the bottom, in chain 3 a kept row."""
    links = [(*child, *parent, goes) for n in (1, 2, 3) for child, parent, goes in (
        (("b", n), ("a", n), True), (("c", n), ("b", n), True), (("c", 10 + n), ("b", n), True))]
    links += [("d", 1, "c", 2, False), ("c", 9, "b", 3, True), ("c", 12, "e", 1, False), ("f", 1, "f", 1, True)]

    def nodes(*named):
        return spark.createDataFrame(list(named), "table_name string, key_value long")

    going, refused = plan_deletes(nodes(("a", 1), ("a", 2), ("a", 3), ("e", 1), ("f", 1), ("a", 1)), spark.createDataFrame(
        links, "child_table string, child_key long, parent_table string, parent_key long, cascade boolean"), nodes(("c", 9)))
    assert sorted(map(tuple, going.collect())) == [("a", 1), ("b", 1), ("c", 1), ("c", 11), ("f", 1)]
    assert sorted(map(tuple, refused.collect())) == [("a", 2, "b"), ("a", 3, "b"), ("e", 1, "c")]


def test_clustered_lines_lie_in_few_files(spark, small):
    files = upkeep.cluster_order_lines(spark, small).collect()
    lines = spark.read.parquet(f"{small}/bronze_order_items.parquet").select("product_id", "updated_at").collect()
    assert sum(f.rows for f in files) == len(lines) and len(files) <= 64 and max(f.rows for f in files) <= 2 * -(-len(lines) // 64)
    for column in ("product_id", "updated_at"):
        often = {v for v, n in Counter(x[column] for x in lines).items() if 20 * n > len(lines)}
        opened = [sum(f[f"first_{column}"] <= x[column] <= f[f"last_{column}"] for f in files) for x in lines if x[column] not in often]
        assert sum(opened) / len(opened) <= 24
