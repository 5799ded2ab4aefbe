"""Hard-deleting expired orders and deleted customers and products across all linked tables."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.purge import plan_deletes
from tierline.plans.common import current, current_sql, fresh_lake
from tierline.specs import LANDED_TABLES, REFERENCES, TABLES

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
#: An order takes its lines, payments and shipments along, a product its stock record.
GO_ALONG = {("order_items", "order_id"), ("payments", "order_id"), ("shipping", "order_id"), ("inventory", "product_id")}


def retention_purge(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Delete orders untouched since ``cutoff`` and soft-deleted customers and products.

    Payments and shipments touched since then keep their order, and whatever remains keeps what
    it refers to. New silver snapshots of all tables appear together. Returns each requested
    row with its outcome and the tables that refused it.
    """
    rows = {t: current(spark, folder, t) for t in LANDED_TABLES}
    old = F.col("updated_at") < F.lit(cutoff)

    def named(table: str, chosen: DataFrame) -> DataFrame:
        return chosen.select(F.lit(table).alias("table_name"), F.col(TABLES[table].key).alias("key_value"))

    requested = named("orders", rows["orders"].where(old)).unionByName(
        named("customers", rows["customers"].where("deleted_at IS NOT NULL"))).unionByName(
        named("products", rows["products"].where("deleted_at IS NOT NULL")))
    kept = named("payments", rows["payments"].where(~old)).unionByName(named("shipping", rows["shipping"].where(~old)))
    links = reduce(DataFrame.unionByName, [rows[r.child].where(F.col(r.column).isNotNull()).select(
        F.lit(r.child).alias("child_table"), F.col(TABLES[r.child].key).alias("child_key"), F.lit(r.parent).alias("parent_table"),
        F.col(r.column).alias("parent_key"), F.lit((r.child, r.column) in GO_ALONG).alias("cascade"))
        for r in REFERENCES if r.child in rows and r.parent in rows])
    going, refused = plan_deletes(requested, links, kept)
    lake = fresh_lake(spark, folder)
    lake.publish(*(lake.write_version("silver", t, df.join(
        going.where(F.col("table_name") == t).select(F.col("key_value").alias(TABLES[t].key)), TABLES[t].key, "left_anti"))
        for t, df in rows.items()))
    deleted = going.join(requested, ["table_name", "key_value"], "left_semi")
    return deleted.select("*", F.lit("deleted").alias("outcome"), F.lit(None).cast("string").alias("blocked_by")).unionByName(
        refused.select("table_name", "key_value", F.lit("refused").alias("outcome"), "blocked_by"))


RETENTION_PURGE_SQL = f"""
WITH o AS (SELECT order_id, customer_id, updated_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS asked FROM {current_sql('orders')} s),
     b AS (SELECT order_id, 'payments' AS t FROM {current_sql('payments')} s WHERE updated_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
           UNION SELECT order_id, 'shipping' FROM {current_sql('shipping')} s WHERE updated_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     gone AS (SELECT order_id FROM o WHERE asked AND order_id NOT IN (SELECT order_id FROM b WHERE order_id IS NOT NULL)),
     refs AS (SELECT 'orders' AS p, order_id AS k, t FROM b
              UNION SELECT 'customers', customer_id, 'orders' FROM o WHERE order_id NOT IN (SELECT order_id FROM gone)
              UNION SELECT 'customers', customer_id, 'reviews' FROM {current_sql('reviews')} s
              UNION SELECT 'products', product_id, 'reviews' FROM {current_sql('reviews')} s
              UNION SELECT 'products', product_id, 'order_items' FROM {current_sql('order_items')} s
                    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)),
     asked AS (SELECT 'orders' AS table_name, order_id AS key_value FROM o WHERE asked
               UNION ALL SELECT 'customers', customer_id FROM {current_sql('customers')} s WHERE deleted_at IS NOT NULL
               UNION ALL SELECT 'products', product_id FROM {current_sql('products')} s WHERE deleted_at IS NOT NULL)
SELECT table_name, key_value, CASE WHEN COUNT(t) = 0 THEN 'deleted' ELSE 'refused' END AS outcome, string_agg(t, ',' ORDER BY t) AS blocked_by
FROM asked LEFT JOIN refs ON p = table_name AND k = key_value GROUP BY 1, 2
"""
