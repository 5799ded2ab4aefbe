"""Sales per order line and product: facts as of the order, and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.expressions import utc_date
from tierline.operators.asof import as_of
from tierline.operators.metrics import DELIVERED, filter_status
from tierline.plans.common import current, current_sql, fresh_lake
from tierline.sources import tables


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its product and customer as they were when the order was made.

    Renames, new prices and moves after the order leave its facts alone. Lines whose order
    never landed are left out. The gold table is overwritten in full.
    """
    orders = current(spark, folder, "orders").select(
        "order_id", "customer_id", "order_status", F.col("created_at").alias("ordered_at"))
    items = current(spark, folder, "order_items").select("order_item_id", "order_id", "product_id", "quantity", "total_price")
    bought = as_of(orders, tables.bronze(spark, folder, "customers"), "customer_id", "ordered_at", ["country"])
    facts = as_of(items.join(bought, "order_id"), tables.bronze(spark, folder, "products"), "product_id", "ordered_at",
                  ["name", "category_id", "cost_price"]).select(
        "order_item_id", "order_id", "customer_id", "product_id", "ordered_at", "order_status", "quantity", "total_price",
        F.col("name").alias("product_name"), "category_id", "cost_price", "country",
        (F.col("total_price") - F.col("quantity").cast("decimal(10,0)") * F.col("cost_price")).cast("decimal(22,2)").alias("margin"))
    return fresh_lake(spark, folder).write_snapshot("gold", "sales_facts", facts)


def oversold_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that ask for more than was available of their product when the order was made.

    Available is what was in stock less what was reserved. Each line is judged alone, and lines
    of products without a stock record by then are left out.
    """
    orders = current(spark, folder, "orders").select("order_id", F.col("created_at").alias("ordered_at"))
    lines = current(spark, folder, "order_items").select("order_item_id", "order_id", "product_id", "quantity").join(orders, "order_id")
    available = (F.col("quantity").cast("long") - F.col("reserved_quantity")).alias("available")
    stock = tables.bronze(spark, folder, "inventory").select("product_id", "updated_at", "extracted_at", "inventory_id", available)
    found = as_of(lines, stock, "product_id", "ordered_at", ["available"], ties=["extracted_at", "inventory_id"])
    return found.where(F.col("quantity") > F.col("available")).select(
        "order_item_id", "order_id", "product_id", "ordered_at", "quantity", "available",
        (F.col("quantity") - F.col("available")).alias("shortfall"))


CUBE = ("month", "country", "category_id")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales by month, country and category, with every subtotal and exact numbers of buyers.

    Lines are first summed per order and category, so the eight groupings work on fewer rows.
    The gold table is overwritten in full.
    """
    orders = filter_status(current(spark, folder, "orders"), DELIVERED).select(
        "order_id", "customer_id", F.trunc(utc_date("created_at"), "month").alias("month"))
    countries = current(spark, folder, "customers").select("customer_id", "country")
    categories = current(spark, folder, "products").select("product_id", "category_id")
    lines = current(spark, folder, "order_items").join(categories, "product_id", "left").groupBy("order_id", "category_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    sales = lines.join(orders, "order_id").join(countries, "customer_id", "left")
    kept = [F.when(F.grouping(c) == 0, c) for c in CUBE]
    cube = sales.cube(*CUBE).agg(
        F.concat_ws(",", *kept).alias("grouped_by"), F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("buyers"),
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")).where("orders > 0")
    return fresh_lake(spark, folder).write_snapshot("gold", "sales_cube", cube.select(
        "grouped_by", *CUBE, "orders", "buyers", "units", "revenue"))


def refund_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded payments against delivered revenue per product.

    A refund is spread over its order's lines in proportion to their totals. Refunds without
    lines to carry them form a row without a product, so that all refunds add up.
    """
    delivered = filter_status(current(spark, folder, "orders"), DELIVERED).select("order_id", F.lit(True).alias("_delivered"))
    refunds = current(spark, folder, "payments").where(F.col("payment_status") == "REFUNDED").groupBy("order_id").agg(
        F.sum("amount").cast("double").alias("_refund"))
    of_order = Window.partitionBy("order_id")
    lines = current(spark, folder, "order_items").select(
        "order_id", "product_id", "total_price", F.sum("total_price").over(of_order).alias("_order_total"))
    known = lines.join(delivered, "order_id", "left").join(refunds, "order_id", "left").where("_delivered OR _refund IS NOT NULL")
    price = F.col("total_price").cast("double")
    carried = F.when(F.col("_order_total") != 0, F.col("_refund") * price / F.col("_order_total").cast("double"))
    shares = known.select("product_id", F.when(F.col("_delivered"), F.col("total_price")).alias("_revenue"), carried.alias("_share"))
    totals = lines.groupBy("order_id").agg(F.first("_order_total").alias("_total")).where("_total != 0")
    stray = refunds.join(totals, "order_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("decimal(10,2)").alias("_revenue"), F.col("_refund").alias("_share"))
    summed = shares.unionByName(stray).groupBy("product_id").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("delivered_revenue"),
        F.coalesce(F.sum("_share"), F.lit(0.0)).alias("refunded_amount"))
    return summed.withColumn("refund_rate", F.when(
        F.col("delivered_revenue") != 0, F.col("refunded_amount") / F.col("delivered_revenue").cast("double")))


SALES_FACT_TABLE_SQL = f"""
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.created_at AS ordered_at, o.order_status, i.quantity,
       i.total_price, p.v.name AS product_name, p.v.category_id AS category_id, p.v.cost_price AS cost_price, c.country,
       (i.total_price - i.quantity * p.v.cost_price)::DECIMAL(22,2) AS margin
FROM {current_sql('order_items')} i JOIN {current_sql('orders')} o USING (order_id)
LEFT JOIN (SELECT x.order_item_id, arg_max(struct_pack(name := v.name, category_id := v.category_id, cost_price := v.cost_price),
                  struct_pack(u := v.updated_at, e := v.extracted_at)) AS v
           FROM {current_sql('order_items')} x JOIN {current_sql('orders')} y USING (order_id)
           JOIN bronze_products v ON v.product_id = x.product_id AND v.updated_at <= y.created_at GROUP BY 1) p
  ON p.order_item_id = i.order_item_id
LEFT JOIN (SELECT y.order_id, arg_max(struct_pack(country := v.country), struct_pack(u := v.updated_at, e := v.extracted_at)).country AS country
           FROM {current_sql('orders')} y JOIN bronze_customers v ON v.customer_id = y.customer_id AND v.updated_at <= y.created_at
           GROUP BY 1) c ON c.order_id = i.order_id
"""

REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH i AS (SELECT *, SUM(total_price) OVER (PARTITION BY order_id) AS whole FROM {current_sql('order_items')} s),
     r AS (SELECT order_id, SUM(amount) AS refund FROM {current_sql('payments')} s WHERE payment_status = 'REFUNDED' GROUP BY 1),
     d AS (SELECT order_id FROM {current_sql('orders')} s WHERE order_status = 'DELIVERED'),
     a AS (SELECT product_id, CASE WHEN d.order_id IS NOT NULL THEN total_price END AS revenue,
                  CASE WHEN whole <> 0 THEN refund::DOUBLE * total_price::DOUBLE / whole::DOUBLE END AS share
           FROM i LEFT JOIN d USING (order_id) LEFT JOIN r ON r.order_id = i.order_id
           WHERE d.order_id IS NOT NULL OR r.order_id IS NOT NULL
           UNION ALL
           SELECT NULL, NULL, refund::DOUBLE FROM r WHERE order_id NOT IN (SELECT order_id FROM i WHERE whole <> 0)),
     s AS (SELECT product_id, COALESCE(SUM(revenue), 0)::DECIMAL(20,2) AS delivered_revenue, COALESCE(SUM(share), 0) AS refunded_amount
           FROM a GROUP BY 1)
SELECT *, CASE WHEN delivered_revenue <> 0 THEN refunded_amount / delivered_revenue::DOUBLE END AS refund_rate FROM s
"""

OVERSOLD_ORDER_LINES_SQL = f"""
SELECT order_item_id, order_id, product_id, ordered_at, quantity, available, quantity - available AS shortfall
FROM (SELECT i.order_item_id, i.order_id, i.product_id, o.created_at AS ordered_at, i.quantity,
             arg_max(v.quantity::BIGINT - v.reserved_quantity, struct_pack(u := v.updated_at, e := v.extracted_at, i := v.inventory_id)) AS available
      FROM {current_sql('order_items')} i JOIN {current_sql('orders')} o USING (order_id)
      JOIN bronze_inventory v ON v.product_id = i.product_id AND v.updated_at <= o.created_at GROUP BY ALL)
WHERE quantity > available
"""

SALES_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(category_id) = 0 THEN 'category_id' END) AS grouped_by, month, country, category_id,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS buyers, SUM(quantity)::BIGINT AS units,
       SUM(total_price)::DECIMAL(20,2) AS revenue
FROM (SELECT date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month, c.country, p.category_id, i.order_id, o.customer_id,
             i.quantity, i.total_price
      FROM {current_sql('order_items')} i JOIN {current_sql('orders')} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'
      LEFT JOIN {current_sql('customers')} c ON c.customer_id = o.customer_id LEFT JOIN {current_sql('products')} p ON p.product_id = i.product_id)
GROUP BY CUBE (month, country, category_id) HAVING COUNT(*) > 0
"""
