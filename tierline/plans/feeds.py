"""The change feed of gold: what each day's landed batches added to or took from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.expressions import utc_date
from tierline.operators.signed import signed_lines, touching
from tierline.plans.common import current_sql, fresh_lake
from tierline.sources.lake import Lake
from tierline.sources.tables import empty
from tierline.specs import BATCH_COLUMN

CHANGES_SCHEMA = "day date, product_id long, units_change long, revenue_change decimal(20,2)"


def signed_changes(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and product, how units and revenue of delivered orders changed, from the landed rows."""
    signed = signed_lines(orders, items, products, utc_date(BATCH_COLUMN))
    return signed.groupBy(F.col("moment").alias("day"), "product_id").agg(
        F.coalesce(F.sum(F.col("sign") * F.col("quantity")), F.lit(0)).cast("long").alias("units_change"),
        F.coalesce(F.sum(F.col("sign") * F.col("total_price")), F.lit(0)).cast("decimal(20,2)").alias("revenue_change")).where(
        "units_change <> 0 OR revenue_change <> 0")


def append_changes(lake: Lake, through: date) -> None:
    """Append the changes of all days up to ``through`` that the gold change table does not hold yet.

    A repeated run for a day finds it covered and adds nothing. Only orders that landed since,
    by themselves or through a line or a new product, are worked out.
    """
    done = lake.published_note("gold", "product_changes")
    if done and through.isoformat() <= done:
        return
    orders, items, products = (lake.bronze(t).where(utc_date(BATCH_COLUMN) <= F.lit(through)) for t in ("orders", "order_items", "products"))
    if done:
        orders, items = touching(orders, items, products, utc_date(BATCH_COLUMN) > F.lit(done).cast("date"))
    changes = signed_changes(orders, items, products)
    if done:
        changes = changes.where(F.col("day") > F.lit(done).cast("date"))
    lake.publish(lake.write_version("gold", "product_changes", changes), note=through.isoformat())


def read_changes(lake: Lake) -> DataFrame:
    """Every change appended so far."""
    paths = lake.published_paths("gold", "product_changes")
    return lake.spark.read.schema(CHANGES_SCHEMA).parquet(*paths) if paths else empty(lake.spark, CHANGES_SCHEMA)


def gold_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's batches changed in gold product performance; sums up to it over all days."""
    lake = fresh_lake(spark, folder)
    last = lake.bronze("orders").select(BATCH_COLUMN).union(lake.bronze("order_items").select(BATCH_COLUMN)).union(
        lake.bronze("products").select(BATCH_COLUMN)).agg(F.max(utc_date(BATCH_COLUMN))).first()[0]
    if last:
        append_changes(lake, last)
    return read_changes(lake)


GOLD_DAILY_CHANGES_SQL = """
WITH days AS (SELECT DISTINCT (extracted_at AT TIME ZONE 'UTC')::DATE AS day FROM (SELECT extracted_at FROM bronze_orders
              UNION SELECT extracted_at FROM bronze_order_items UNION SELECT extracted_at FROM bronze_products)),
     o AS (SELECT day, order_id, arg_max(order_status, struct_pack(u := updated_at, e := extracted_at)) AS s
           FROM days JOIN bronze_orders ON (extracted_at AT TIME ZONE 'UTC')::DATE <= day GROUP BY 1, 2),
     i AS (SELECT day, order_item_id, arg_max(struct_pack(o := order_id, p := product_id, q := quantity, t := total_price),
                  struct_pack(u := updated_at, e := extracted_at)) AS v
           FROM days JOIN bronze_order_items ON (extracted_at AT TIME ZONE 'UTC')::DATE <= day GROUP BY 1, 2),
     p AS (SELECT DISTINCT day, product_id FROM days JOIN bronze_products ON (extracted_at AT TIME ZONE 'UTC')::DATE <= day),
     g AS (SELECT i.day, i.v.p AS product_id, SUM(i.v.q) AS units, SUM(i.v.t) AS revenue
           FROM i JOIN o ON o.day = i.day AND o.order_id = i.v.o AND o.s = 'DELIVERED' JOIN p ON p.day = i.day AND p.product_id = i.v.p
           GROUP BY 1, 2),
     a AS (SELECT d.day, k.product_id, COALESCE(units, 0) AS units, COALESCE(revenue, 0) AS revenue
           FROM days d CROSS JOIN (SELECT DISTINCT product_id FROM g) k LEFT JOIN g ON g.day = d.day AND g.product_id = k.product_id),
     c AS (SELECT day, product_id, units - COALESCE(LAG(units) OVER w, 0) AS units_change, revenue - COALESCE(LAG(revenue) OVER w, 0) AS revenue_change
           FROM a WINDOW w AS (PARTITION BY product_id ORDER BY day))
SELECT day, product_id, units_change::BIGINT AS units_change, revenue_change::DECIMAL(20,2) AS revenue_change FROM c
WHERE units_change <> 0 OR revenue_change <> 0
"""
