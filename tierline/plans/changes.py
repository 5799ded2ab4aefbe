"""Keyed change jobs: changes landed since a cutoff applied to the snapshot as of it,
and deletes decided against the references to the deleted rows.

Every job writes its new snapshot to a new version and publishes it afterwards; jobs
that change several tables publish them together once all are written.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import changes as M
from tierline.operators.graph import ROOT, parent_chains
from tierline.operators.latest import current_rows, first_per_key
from tierline.plans.common import current, current_sql, fresh_lake
from tierline.plans.tree import CATEGORY_CHAINS_SQL
from tierline.sources import tables
from tierline.specs import BATCH_COLUMN, TABLES

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
RUN_TS = datetime(2026, 5, 2, 2, 0, tzinfo=timezone.utc)
STALE_AFTER = timedelta(days=30)


def split_at(spark: SparkSession, folder: str, table: str, cutoff: datetime
             ) -> tuple[DataFrame, DataFrame]:
    """The snapshot as of ``cutoff`` (without batch time) and the rows landed since."""
    landed = tables.bronze(spark, folder, table)
    target = current_rows(landed.where(F.col(BATCH_COLUMN) < F.lit(cutoff)), TABLES[table])
    return target, landed.where(F.col(BATCH_COLUMN) >= F.lit(cutoff))


def insert_new_customers(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Insert-if-absent of the customers landed since the cutoff."""
    target, incoming = split_at(spark, folder, "customers", cutoff)
    merged = M.insert_if_absent(target, incoming, "customer_id")
    return fresh_lake(spark, folder).write_snapshot("silver", "customers", merged)


def upsert_inventory(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF,
                     run_ts: datetime = RUN_TS) -> DataFrame:
    """Upsert stock by product: the last incoming row per product wins."""
    target, incoming = split_at(spark, folder, "inventory", cutoff)
    merged = M.upsert(target, incoming, "product_id",
                      ["quantity", "reserved_quantity", "reorder_level"], ("updated_at", run_ts))
    return fresh_lake(spark, folder).write_snapshot("silver", "inventory", merged)


def update_order_status(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF,
                        run_ts: datetime = RUN_TS) -> DataFrame:
    """Set the status of known orders from the last incoming change and stamp updated_at."""
    target, incoming = split_at(spark, folder, "orders", cutoff)
    merged = M.update_by_key(target, incoming, "order_id", ["order_status"], ("updated_at", run_ts))
    return fresh_lake(spark, folder).write_snapshot("silver", "orders", merged)


def _new_orders(spark: SparkSession, folder: str, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Keys known at the cutoff, and the first incoming row of every order new since.

    Which keys a snapshot holds does not depend on which version of each is current, so
    the known keys come straight from the rows landed before the cutoff (one narrow
    column), with no latest-per-key shuffle of the wide table.
    """
    landed = tables.bronze(spark, folder, "orders")
    known = landed.where(F.col(BATCH_COLUMN) < F.lit(cutoff)).select("order_id")
    incoming = landed.where(F.col(BATCH_COLUMN) >= F.lit(cutoff))
    first = first_per_key(incoming, "order_id").join(known, "order_id", "left_anti")
    return known, first


def assign_order_keys(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Dense new keys above the current maximum for orders new since the cutoff."""
    known, first = _new_orders(spark, folder, cutoff)
    top = known.agg(F.max("order_id")).first()[0] or 0
    keyed = M.assign_dense_keys(first.select("order_id", "created_at"),
                                ["created_at", "order_id"], int(top), "new_order_id")
    return keyed.select(F.col("order_id").alias("original_order_id"), "new_order_id", "created_at")


def apply_order_defaults(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF,
                         run_ts: datetime = RUN_TS) -> DataFrame:
    """Complete inserted orders, given only the columns an insert supplies, with defaults."""
    _, first = _new_orders(spark, folder, cutoff)
    supplied = first.select("order_id", "customer_id", "total_amount", "shipping_address")
    return M.apply_defaults(supplied, TABLES["orders"], run_ts)


def delete_stale_orders(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Delete pending orders untouched for 30 days with their lines, unless paid or shipped."""
    orders = current(spark, folder, "orders")
    items = current(spark, folder, "order_items")
    requested = orders.where((F.col("order_status") == "PENDING")
                             & (F.col("updated_at") < F.lit(run_ts - STALE_AFTER)))
    lake = fresh_lake(spark, folder)
    report, new_orders, new_children = M.delete_with_references(
        orders, "order_id", requested, [
            M.Child("order_items", items, "order_id", "cascade"),
            M.Child("payments", current(spark, folder, "payments"), "order_id", "restrict"),
            M.Child("shipping", current(spark, folder, "shipping"), "order_id", "restrict")],
        materialize=lambda df: lake.write_snapshot("work", "order_deletes", df))
    paths = [lake.write_version("silver", "orders", new_orders),
             lake.write_version("silver", "order_items", new_children["order_items"])]
    lake.publish(*paths)
    return report.select("order_id", "outcome",
                         F.col("removed_order_items").alias("items_removed"), "blocked_by")


def purge_deleted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-delete soft-deleted products with their stock rows, unless sold or reviewed."""
    products = current(spark, folder, "products")
    requested = products.where(F.col("deleted_at").isNotNull())
    lake = fresh_lake(spark, folder)
    report, new_products, new_children = M.delete_with_references(
        products, "product_id", requested, [
            M.Child("inventory", current(spark, folder, "inventory"), "product_id", "cascade"),
            M.Child("order_items", current(spark, folder, "order_items"), "product_id", "restrict"),
            M.Child("reviews", current(spark, folder, "reviews"), "product_id", "restrict")],
        materialize=lambda df: lake.write_snapshot("work", "product_deletes", df))
    paths = [lake.write_version("silver", "products", new_products),
             lake.write_version("silver", "inventory", new_children["inventory"])]
    lake.publish(*paths)
    return report.select("product_id", "outcome",
                         F.col("removed_inventory").alias("inventory_removed"), "blocked_by")


def retire_broken_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Delete categories whose parent chain is broken unless products use them; children of
    a deleted category lose their parent link."""
    cats = tables.given(spark, folder, "categories")
    chains = parent_chains(cats, "category_id", "parent_id")
    requested = chains.where(F.col("stop") != ROOT).select(F.col("node").alias("category_id"))
    lake = fresh_lake(spark, folder)
    report, kept, _ = M.delete_with_references(
        cats, "category_id", requested,
        [M.Child("products", current(spark, folder, "products"), "category_id", "restrict")],
        materialize=lambda df: lake.write_snapshot("work", "category_deletes", df))
    deleted = report.where(F.col("outcome") == "deleted").select(
        F.col("category_id").alias("parent_id")).withColumn("_gone", F.lit(True))
    marked = kept.join(deleted, "parent_id", "left")
    detached = marked.where(F.col("_gone").isNotNull()).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("children_detached"))
    new_cats = marked.select(*[
        F.when(F.col("_gone").isNull(), F.col("parent_id")).cast("bigint").alias("parent_id")
        if c == "parent_id" else F.col(c) for c in cats.columns])
    lake.write_snapshot("silver", "categories", new_cats)
    out = report.join(detached.withColumnRenamed("parent_id", "category_id"), "category_id", "left")
    return out.select("category_id", "outcome", F.when(
        F.col("outcome") == "deleted", F.coalesce(F.col("children_detached"), F.lit(0))
    ).otherwise(F.lit(0)).cast("bigint").alias("children_detached"))


# ---- DuckDB oracles ------------------------------------------------------------

def _split_sql(t: str) -> tuple[str, str]:
    key = TABLES[t].key
    target = (f"(SELECT * EXCLUDE (extracted_at) FROM bronze_{t} WHERE extracted_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' "
              f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, extracted_at DESC) = 1)")
    changes = f"(SELECT * FROM bronze_{t} WHERE extracted_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00')"
    return target, changes


_CT, _CC = _split_sql("customers")
INSERT_NEW_CUSTOMERS_SQL = f"""
WITH t AS {_CT}, c AS {_CC},
f AS (SELECT * EXCLUDE (extracted_at) FROM c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at, updated_at) = 1)
SELECT * FROM t UNION ALL SELECT * FROM f WHERE customer_id NOT IN (SELECT customer_id FROM t)
"""

_IT, _IC = _split_sql("inventory")
UPSERT_INVENTORY_SQL = f"""
WITH t AS {_IT}, c AS {_IC},
w AS (SELECT * EXCLUDE (extracted_at) FROM c QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC, updated_at DESC) = 1)
SELECT COALESCE(t.inventory_id, w.inventory_id) AS inventory_id, COALESCE(t.product_id, w.product_id) AS product_id,
       CASE WHEN w.product_id IS NOT NULL THEN w.quantity ELSE t.quantity END AS quantity,
       CASE WHEN w.product_id IS NOT NULL THEN w.reserved_quantity ELSE t.reserved_quantity END AS reserved_quantity,
       CASE WHEN w.product_id IS NOT NULL THEN w.reorder_level ELSE t.reorder_level END AS reorder_level,
       CASE WHEN t.product_id IS NOT NULL AND w.product_id IS NOT NULL THEN TIMESTAMPTZ '2026-05-02 02:00:00+00'
            WHEN t.product_id IS NOT NULL THEN t.updated_at ELSE w.updated_at END AS updated_at
FROM t FULL OUTER JOIN w ON t.product_id = w.product_id
"""

_OT, _OC = _split_sql("orders")
UPDATE_ORDER_STATUS_SQL = f"""
WITH t AS {_OT}, c AS {_OC},
w AS (SELECT order_id, order_status FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, updated_at DESC) = 1)
SELECT t.order_id, t.customer_id, CASE WHEN w.order_id IS NOT NULL THEN w.order_status ELSE t.order_status END AS order_status,
       t.total_amount, t.discount_amount, t.tax_amount, t.shipping_address, t.created_at,
       CASE WHEN w.order_id IS NOT NULL THEN TIMESTAMPTZ '2026-05-02 02:00:00+00' ELSE t.updated_at END AS updated_at
FROM t LEFT JOIN w ON w.order_id = t.order_id
"""

_NEW_ORDERS = f"""
WITH t AS {_OT}, c AS {_OC},
f AS (SELECT * FROM c WHERE order_id NOT IN (SELECT order_id FROM t)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at, updated_at) = 1)
"""

ASSIGN_ORDER_KEYS_SQL = _NEW_ORDERS + """
SELECT order_id AS original_order_id,
       (COALESCE((SELECT MAX(order_id) FROM t), 0) + row_number() OVER (ORDER BY created_at, order_id))::BIGINT AS new_order_id,
       created_at
FROM f
"""

APPLY_ORDER_DEFAULTS_SQL = _NEW_ORDERS + """
SELECT order_id, customer_id, 'PENDING' AS order_status, total_amount, CAST(0 AS DECIMAL(10,2)) AS discount_amount,
       CAST(0 AS DECIMAL(10,2)) AS tax_amount, shipping_address,
       TIMESTAMPTZ '2026-05-02 02:00:00+00' AS created_at, TIMESTAMPTZ '2026-05-02 02:00:00+00' AS updated_at
FROM f
"""

DELETE_STALE_ORDERS_SQL = f"""
WITH o AS {current_sql('orders')}, i AS {current_sql('order_items')},
p AS {current_sql('payments')}, s AS {current_sql('shipping')},
r AS (SELECT order_id,
             EXISTS (SELECT 1 FROM p WHERE p.order_id = o.order_id) AS bp,
             EXISTS (SELECT 1 FROM s WHERE s.order_id = o.order_id) AS bs
      FROM o WHERE order_status = 'PENDING' AND updated_at < TIMESTAMPTZ '2026-04-02 02:00:00+00')
SELECT order_id, CASE WHEN bp OR bs THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN bp OR bs THEN 0 ELSE (SELECT COUNT(*) FROM i WHERE i.order_id = r.order_id) END::BIGINT AS items_removed,
       CASE WHEN bp AND bs THEN 'payments,shipping' WHEN bp THEN 'payments' WHEN bs THEN 'shipping' END AS blocked_by
FROM r
"""

PURGE_DELETED_PRODUCTS_SQL = f"""
WITH p AS {current_sql('products')}, v AS {current_sql('inventory')},
i AS {current_sql('order_items')}, w AS {current_sql('reviews')},
r AS (SELECT product_id,
             EXISTS (SELECT 1 FROM i WHERE i.product_id = p.product_id) AS bi,
             EXISTS (SELECT 1 FROM w WHERE w.product_id = p.product_id) AS bw
      FROM p WHERE deleted_at IS NOT NULL)
SELECT product_id, CASE WHEN bi OR bw THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN bi OR bw THEN 0 ELSE (SELECT COUNT(*) FROM v WHERE v.product_id = r.product_id) END::BIGINT AS inventory_removed,
       CASE WHEN bi AND bw THEN 'order_items,reviews' WHEN bi THEN 'order_items' WHEN bw THEN 'reviews' END AS blocked_by
FROM r
"""

RETIRE_BROKEN_CATEGORIES_SQL = CATEGORY_CHAINS_SQL + f""",
r AS (SELECT category_id, EXISTS (SELECT 1 FROM {current_sql('products')} p WHERE p.category_id = chains.category_id) AS used
      FROM chains WHERE stop <> 'root'),
gone AS (SELECT category_id FROM r WHERE NOT used)
SELECT r.category_id, CASE WHEN used THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN used THEN 0 ELSE (SELECT COUNT(*) FROM categories c WHERE c.parent_id = r.category_id
                                   AND c.category_id NOT IN (SELECT category_id FROM gone)) END::BIGINT AS children_detached
FROM r
"""
