"""Business checks and metrics over the current shop tables.

All inputs are current rows (latest landed version per key). Aggregations run before
joins wherever the grain allows, so skewed keys (the guest customer, the best-selling
product) are reduced by map-side partial aggregation before any shuffle or join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions import expressions as X
from tierline.operators import metrics
from tierline.operators.metrics import DELIVERED, delivered_items, filter_status
from tierline.plans.common import NEXT_RUN, current, current_sql
from tierline.plans.gold import PRODUCT_PERFORMANCE_SQL, product_performance_frame
from tierline.session import checkpoint_dir
from tierline.sources import tables

MONEY20 = "decimal(20,2)"


def _per_order_items(items: DataFrame) -> DataFrame:
    """Units, revenue and line count per order id."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"),
        F.sum("total_price").alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"))


def _delivered_orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered current orders with the units and revenue of their current items."""
    orders = filter_status(current(spark, folder, "orders"), DELIVERED)
    per_order = _per_order_items(current(spark, folder, "order_items"))
    return orders.join(per_order, "order_id", "left")


def order_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total differs from the sum of their line totals, orders without lines too."""
    orders = current(spark, folder, "orders")
    per_order = _per_order_items(current(spark, folder, "order_items"))
    joined = orders.join(per_order, "order_id", "left")
    bad = F.col("_revenue").isNull() | (F.col("total_amount") != F.col("_revenue"))
    return joined.where(bad).select(
        "order_id", "total_amount", F.col("_revenue").cast(MONEY20).alias("line_total"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("item_count"))


def line_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's total against quantity times unit price."""
    items = current(spark, folder, "order_items")
    expected = X.line_total(F.col("quantity"), F.col("unit_price"))
    return items.select("order_item_id", "quantity", "unit_price", "total_price",
                        expected.alias("expected_total")).withColumn(
        "matches", F.col("total_price") == F.col("expected_total"))


def order_tax_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's tax against 8% of total less discount; negative tax is kept and flagged."""
    orders = current(spark, folder, "orders")
    expected = X.order_tax(F.col("total_amount"), F.col("discount_amount"))
    return orders.select("order_id", "total_amount", "discount_amount", "tax_amount",
                         expected.alias("expected_tax")).select(
        "*", (F.col("tax_amount") == F.col("expected_tax")).alias("matches"),
        (F.col("expected_tax") < 0).alias("negative"))


def flatten_shipping_address(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's shipping address on one line."""
    orders = current(spark, folder, "orders")
    return orders.select("order_id", X.flatten_address(F.col("shipping_address")).alias(
        "address_line"))


def shipping_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Promised window and actual delay of every shipped shipment."""
    ship = current(spark, folder, "shipping").where(F.col("shipped_at").isNotNull())
    promised_us = F.unix_micros("estimated_delivery") - F.unix_micros("shipped_at")
    return ship.select(
        "shipping_id", "order_id", "shipped_at", "estimated_delivery", "delivered_at",
        (promised_us / F.lit(86_400_000_000)).cast("int").alias("promised_days"),
        X.seconds_between(F.col("estimated_delivery"), F.col("delivered_at")).alias(
            "delay_seconds"),
        (F.col("delivered_at") > F.col("estimated_delivery")).alias("is_late"))


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines whose order is not current, whatever its status."""
    items = current(spark, folder, "order_items")
    orders = current(spark, folder, "orders").select("order_id")
    return items.join(orders, "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "quantity", "total_price", "created_at")


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime delivered orders, units, revenue and order dates per customer."""
    d = _delivered_orders_with_items(spark, folder)
    return d.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY20).alias("revenue"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))


def daily_delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, units and revenue per UTC day of order creation."""
    d = _delivered_orders_with_items(spark, folder)
    return d.groupBy(X.utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY20).alias("revenue"))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and their value per raw status value, dirty values included."""
    per_status = current(spark, folder, "orders").groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_amount"))
    # The share divides by a total over the few status groups, not over the orders.
    everything = F.sum("orders").over(Window.partitionBy())
    return per_status.withColumn("share", F.col("orders") / everything)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order should cost against what its payments completed or refunded."""
    orders = current(spark, folder, "orders")
    pay = current(spark, folder, "payments")
    completed = F.col("payment_status") == "COMPLETED"
    refunded = F.col("payment_status") == "REFUNDED"
    per_order = pay.groupBy("order_id").agg(
        F.sum(F.when(completed, F.col("amount"))).alias("_completed"),
        F.sum(F.when(refunded, F.col("amount"))).alias("_refunded"),
        F.count_if(completed | refunded).alias("_settled"))
    j = orders.join(per_order, "order_id", "left")
    zero = F.lit(0).cast("decimal(22,2)")
    comp = F.coalesce(F.col("_completed"), zero)
    ref = F.coalesce(F.col("_refunded"), zero)
    outcome = (F.when(F.coalesce(F.col("_settled"), F.lit(0)) == 0, "unpaid")
               .when(ref > 0, "refunded").when(comp == F.col("total_amount"), "paid")
               .otherwise("mismatch"))
    return j.select("order_id", "total_amount", comp.alias("completed_amount"),
                    ref.alias("refunded_amount"), outcome.alias("outcome"))


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Review count, mean rating, five-star and with-text counts per product."""
    reviews = current(spark, folder, "reviews").where(F.col("rating").between(1, 5))
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
        F.count_if(~X.is_blank(F.col("review_text"))).alias("with_text"))
    names = current(spark, folder, "products").select("product_id", "name")
    return per_product.join(names, "product_id", "left").select(
        "product_id", "name", "reviews", "avg_rating", "five_star", "with_text")


def inventory_reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows whose available quantity is at or below a set reorder level."""
    inv = current(spark, folder, "inventory")
    available = F.col("quantity") - F.col("reserved_quantity")
    return inv.where(F.col("reorder_level").isNotNull() & (available <= F.col("reorder_level"))
                     ).select("inventory_id", "product_id", "quantity", "reserved_quantity",
                              available.alias("available"), "reorder_level",
                              (F.col("reorder_level") - available).alias("shortfall"))


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units and revenue per supplier of the products sold."""
    items = delivered_items(current(spark, folder, "orders"), current(spark, folder, "order_items"))
    per_product = metrics.units_and_revenue(items, "product_id")
    products = current(spark, folder, "products").select("product_id", "supplier_id")
    per_supplier = per_product.join(products, "product_id", "inner").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_units_sold").cast("bigint").alias("units"),
        F.sum("total_revenue").cast(MONEY20).alias("revenue"))
    names = tables.given(spark, folder, "suppliers").select("supplier_id", "company_name")
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "company_name", "products", "units", "revenue")


def retired_products_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows of products that are inactive or soft-deleted."""
    gold = product_performance_frame(spark, folder)
    products = current(spark, folder, "products").select("product_id", "is_active", "deleted_at")
    retired = (~F.col("is_active")) | F.col("deleted_at").isNotNull()
    return gold.join(products, "product_id", "inner").where(retired).select(
        "product_id", "name", "is_active", "deleted_at", "total_units_sold", "total_revenue")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts by first order and how many order again in later months."""
    active = current(spark, folder, "orders").select(
        "customer_id", X.utc_month(F.col("created_at")).alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    grid = active.join(cohort, "customer_id").groupBy(
        "cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    return grid.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue by the buying customer's current country.

    Orders are summed per customer first, so the shared guest account joins as one row.
    """
    per_customer = _delivered_orders_with_items(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"))
    countries = current(spark, folder, "customers").select("customer_id", "country")
    return per_customer.join(countries, "customer_id", "left").groupBy("country").agg(
        F.count("customer_id").alias("customers"),
        F.sum("_orders").alias("delivered_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY20).alias("revenue"))


def basket_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought in the same delivered orders, with support.

    A pair can reach ``min_orders`` only if both products do, so lines of products sold
    in fewer orders are pruned before the self join (exact, not a sample). The join is
    on order id; adaptive execution splits an oversized order across tasks.
    """
    items = delivered_items(current(spark, folder, "orders"), current(spark, folder, "order_items"))
    # The (order, product) set feeds both the order count and the pairs: computed once.
    checkpoint_dir(spark)
    baskets = items.select("order_id", "product_id").distinct().checkpoint(eager=True)
    n_orders = baskets.select("order_id").distinct().count()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders).withColumn(
        "support", F.col("orders") / F.lit(float(max(n_orders, 1))))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payments per method: attempts, completions, failures and completed amount."""
    pay = current(spark, folder, "payments")
    completed = F.col("payment_status") == "COMPLETED"
    return pay.groupBy(X.utc_date(F.col("payment_date")).alias("day"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(completed).alias("completed"),
        F.count_if(F.col("payment_status") == "FAILED").alias("failed"),
        F.coalesce(F.sum(F.when(completed, F.col("amount"))),
                   F.lit(0).cast("decimal(22,2)")).alias("completed_amount"))


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery and on-time rates per carrier, carrier names normalised."""
    ship = current(spark, folder, "shipping")
    delivered = F.col("shipping_status") == "DELIVERED"
    timed = delivered & F.col("delivered_at").isNotNull() & F.col("estimated_delivery").isNotNull()
    per = ship.groupBy(X.normalise_name(F.col("carrier")).alias("carrier_key")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(delivered).alias("delivered"),
        F.count_if(F.col("shipping_status") == "FAILED").alias("failed"),
        F.count_if(timed & (F.col("delivered_at") <= F.col("estimated_delivery"))).alias("on_time"),
        F.avg(F.when(timed, X.hours_between(F.col("estimated_delivery"),
                                            F.col("delivered_at")))).alias("avg_delay_hours"))
    rate = F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered"))
    return per.select("carrier_key", "shipments", "delivered", "failed", "on_time",
                      rate.alias("on_time_rate"), "avg_delay_hours")


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Customers sharing an email once case and surrounding spaces are ignored."""
    cust = current(spark, folder, "customers").select(
        "customer_id", X.normalise_email(F.col("email")).alias("normalised_email"))
    groups = cust.where(F.col("normalised_email").isNotNull()).groupBy("normalised_email").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return groups.where(F.col("customers") >= 2)


# ---- DuckDB oracles ------------------------------------------------------------

_O, _I = current_sql("orders"), current_sql("order_items")
_DELIVERED = f"""
WITH o AS (SELECT * FROM {_O} x WHERE order_status = 'DELIVERED'),
     t AS (SELECT order_id, SUM(quantity) AS u, SUM(total_price) AS r FROM {_I} y GROUP BY order_id),
     d AS (SELECT o.*, t.u, t.r FROM o LEFT JOIN t USING (order_id))
"""

ORDER_TOTALS_CHECK_SQL = f"""
WITH t AS (SELECT order_id, SUM(total_price) AS s, COUNT(*) AS n FROM {_I} y GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(t.s AS DECIMAL(20,2)) AS line_total,
       COALESCE(t.n, 0)::BIGINT AS item_count
FROM {_O} o LEFT JOIN t USING (order_id)
WHERE t.s IS NULL OR t.s <> o.total_amount
"""

LINE_TOTAL_CHECK_SQL = f"""
SELECT order_item_id, quantity, unit_price, total_price,
       CAST(quantity * unit_price AS DECIMAL(10,2)) AS expected_total,
       total_price = CAST(quantity * unit_price AS DECIMAL(10,2)) AS matches
FROM {_I} i
"""

ORDER_TAX_CHECK_SQL = f"""
SELECT order_id, total_amount, discount_amount, tax_amount,
       CAST(ROUND((total_amount - discount_amount) * 0.08, 2) AS DECIMAL(10,2)) AS expected_tax,
       tax_amount = CAST(ROUND((total_amount - discount_amount) * 0.08, 2) AS DECIMAL(10,2)) AS matches,
       CAST(ROUND((total_amount - discount_amount) * 0.08, 2) AS DECIMAL(10,2)) < 0 AS negative
FROM {_O} o
"""

FLATTEN_SHIPPING_ADDRESS_SQL = f"""
SELECT order_id, regexp_replace(shipping_address, '\\r\\n|\\n|\\r', ', ', 'g') AS address_line FROM {_O} o
"""

SHIPPING_DELAYS_SQL = f"""
SELECT shipping_id, order_id, shipped_at, estimated_delivery, delivered_at,
       CAST(trunc((epoch_us(estimated_delivery) - epoch_us(shipped_at)) / 86400000000.0) AS INTEGER) AS promised_days,
       CAST(trunc((epoch_us(delivered_at) - epoch_us(estimated_delivery)) / 1000000.0) AS BIGINT) AS delay_seconds,
       delivered_at > estimated_delivery AS is_late
FROM {current_sql('shipping')} s WHERE shipped_at IS NOT NULL
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, total_price, created_at FROM {_I} i
WHERE NOT EXISTS (SELECT 1 FROM {_O} o WHERE o.order_id = i.order_id)
"""

CUSTOMER_REVENUE_SQL = _DELIVERED + """
SELECT customer_id, COUNT(*)::BIGINT AS delivered_orders, COALESCE(SUM(u), 0)::BIGINT AS units,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(20,2)) AS revenue,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM d GROUP BY customer_id
"""

DAILY_DELIVERED_REVENUE_SQL = _DELIVERED + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, COUNT(*)::BIGINT AS delivered_orders,
       COALESCE(SUM(u), 0)::BIGINT AS units, CAST(COALESCE(SUM(r), 0) AS DECIMAL(20,2)) AS revenue
FROM d GROUP BY 1
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT order_status, COUNT(*)::BIGINT AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_amount,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {_O} o GROUP BY order_status
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH p AS (SELECT order_id,
             SUM(amount) FILTER (WHERE payment_status = 'COMPLETED') AS c,
             SUM(amount) FILTER (WHERE payment_status = 'REFUNDED') AS r,
             COUNT(*) FILTER (WHERE payment_status IN ('COMPLETED', 'REFUNDED')) AS n
           FROM {current_sql('payments')} x GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(p.c, 0) AS DECIMAL(22,2)) AS completed_amount,
       CAST(COALESCE(p.r, 0) AS DECIMAL(22,2)) AS refunded_amount,
       CASE WHEN COALESCE(p.n, 0) = 0 THEN 'unpaid' WHEN COALESCE(p.r, 0) > 0 THEN 'refunded'
            WHEN COALESCE(p.c, 0) = o.total_amount THEN 'paid' ELSE 'mismatch' END AS outcome
FROM {_O} o LEFT JOIN p USING (order_id)
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT r.product_id, p.name, COUNT(*)::BIGINT AS reviews, AVG(rating)::DOUBLE AS avg_rating,
       COUNT(*) FILTER (WHERE rating = 5)::BIGINT AS five_star,
       COUNT(*) FILTER (WHERE review_text IS NOT NULL
                         AND regexp_replace(review_text, '^\\s+|\\s+$', '', 'g') <> '')::BIGINT AS with_text
FROM {current_sql('reviews')} r LEFT JOIN {current_sql('products')} p USING (product_id)
WHERE rating BETWEEN 1 AND 5 GROUP BY r.product_id, p.name
"""

INVENTORY_REORDER_ALERTS_SQL = f"""
SELECT inventory_id, product_id, quantity, reserved_quantity, quantity - reserved_quantity AS available,
       reorder_level, reorder_level - (quantity - reserved_quantity) AS shortfall
FROM {current_sql('inventory')} i
WHERE reorder_level IS NOT NULL AND quantity - reserved_quantity <= reorder_level
"""

SUPPLIER_PERFORMANCE_SQL = f"""
WITH i AS (SELECT i.* FROM {_I} i JOIN {_O} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'),
     j AS (SELECT p.supplier_id, i.* FROM i JOIN {current_sql('products')} p ON p.product_id = i.product_id)
SELECT j.supplier_id, s.company_name, COUNT(DISTINCT product_id)::BIGINT AS products,
       SUM(quantity)::BIGINT AS units, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM j LEFT JOIN suppliers s ON s.supplier_id = j.supplier_id
GROUP BY j.supplier_id, s.company_name
"""

RETIRED_PRODUCTS_WITH_SALES_SQL = f"""
SELECT g.product_id, g.name, p.is_active, p.deleted_at, g.total_units_sold, g.total_revenue
FROM ({PRODUCT_PERFORMANCE_SQL}) g JOIN {current_sql('products')} p USING (product_id)
WHERE NOT p.is_active OR p.deleted_at IS NOT NULL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS m FROM {_O} o),
     c AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
     g AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
                  COUNT(*) AS active FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, g.active::BIGINT AS active, s.cohort_size::BIGINT AS cohort_size,
       g.active / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""

REVENUE_BY_COUNTRY_SQL = _DELIVERED + f"""
SELECT c.country, COUNT(DISTINCT d.customer_id)::BIGINT AS customers, COUNT(*)::BIGINT AS delivered_orders,
       COALESCE(SUM(u), 0)::BIGINT AS units, CAST(COALESCE(SUM(r), 0) AS DECIMAL(20,2)) AS revenue
FROM d LEFT JOIN {current_sql('customers')} c USING (customer_id) GROUP BY c.country
"""

BASKET_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM {_I} i
           JOIN {_O} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'),
     n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*)::BIGINT AS orders,
       COUNT(*) / (SELECT n FROM n) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT CAST(timezone('UTC', payment_date) AS DATE) AS day, payment_method, COUNT(*)::BIGINT AS payments,
       COUNT(*) FILTER (WHERE payment_status = 'COMPLETED')::BIGINT AS completed,
       COUNT(*) FILTER (WHERE payment_status = 'FAILED')::BIGINT AS failed,
       CAST(COALESCE(SUM(amount) FILTER (WHERE payment_status = 'COMPLETED'), 0) AS DECIMAL(22,2)) AS completed_amount
FROM {current_sql('payments')} p GROUP BY 1, 2
"""

CARRIER_PERFORMANCE_SQL = f"""
WITH s AS (SELECT *, lower(regexp_replace(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS k,
                  shipping_status = 'DELIVERED' AND delivered_at IS NOT NULL AND estimated_delivery IS NOT NULL AS timed
           FROM {current_sql('shipping')} x)
SELECT k AS carrier_key, COUNT(*)::BIGINT AS shipments,
       COUNT(*) FILTER (WHERE shipping_status = 'DELIVERED')::BIGINT AS delivered,
       COUNT(*) FILTER (WHERE shipping_status = 'FAILED')::BIGINT AS failed,
       COUNT(*) FILTER (WHERE timed AND delivered_at <= estimated_delivery)::BIGINT AS on_time,
       CASE WHEN COUNT(*) FILTER (WHERE shipping_status = 'DELIVERED') > 0 THEN
         (COUNT(*) FILTER (WHERE timed AND delivered_at <= estimated_delivery))
         / (COUNT(*) FILTER (WHERE shipping_status = 'DELIVERED')) END AS on_time_rate,
       AVG((epoch_us(delivered_at) - epoch_us(estimated_delivery)) / 3600000000.0) FILTER (WHERE timed) AS avg_delay_hours
FROM s GROUP BY k
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalised_email, COUNT(*)::BIGINT AS customers,
       list_sort(list(customer_id)) AS customer_ids
FROM {current_sql('customers')} c WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


# ---- further shop metrics ------------------------------------------------------

def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue against cost at the product's current cost price.

    ``cost`` is units times the current ``cost_price`` (null when it is unknown); margin
    and margin rate follow from it. Items are summed per product before the join.
    """
    items = delivered_items(current(spark, folder, "orders"), current(spark, folder, "order_items"))
    per_product = metrics.units_and_revenue(items, "product_id")
    products = current(spark, folder, "products").select("product_id", "name", "cost_price")
    cost = (F.col("total_units_sold").cast("decimal(20,0)") * F.col("cost_price")).cast(MONEY20)
    j = per_product.join(products, "product_id", "inner").withColumn("cost", cost)
    margin = (F.col("total_revenue") - F.col("cost")).cast(MONEY20)
    rate = F.when(F.col("total_revenue") != 0, margin.cast("double") / F.col("total_revenue").cast("double"))
    return j.select("product_id", "name", "total_units_sold", "total_revenue", "cost",
                    margin.alias("margin"), rate.alias("margin_rate"))


def verified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: reviews, and how many come from a customer with a delivered purchase of it.

    Delivered (customer, product) pairs are made distinct before the semi join, so a
    best-selling product contributes one row per buyer, not one per line.
    """
    orders = filter_status(current(spark, folder, "orders"), DELIVERED).select("order_id", "customer_id")
    bought = current(spark, folder, "order_items").select("order_id", "product_id").join(
        orders, "order_id").select("customer_id", "product_id").distinct().withColumn("_b", F.lit(True))
    reviews = current(spark, folder, "reviews").select("review_id", "product_id", "customer_id", "rating")
    j = reviews.join(bought, ["customer_id", "product_id"], "left")
    verified = F.col("_b").isNotNull()
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(verified).alias("verified"),
        F.avg(F.when(verified, F.col("rating"))).alias("verified_avg_rating"),
        F.avg(F.when(~verified, F.col("rating"))).alias("unverified_avg_rating"))


PRODUCT_MARGIN_SQL = f"""
WITH g AS ({PRODUCT_PERFORMANCE_SQL}),
     p AS {current_sql('products')}
SELECT g.product_id, g.name, g.total_units_sold, g.total_revenue,
       CAST(g.total_units_sold * p.cost_price AS DECIMAL(20,2)) AS cost,
       CAST(g.total_revenue - g.total_units_sold * p.cost_price AS DECIMAL(20,2)) AS margin,
       CASE WHEN g.total_revenue <> 0 THEN
            CAST(g.total_revenue - g.total_units_sold * p.cost_price AS DOUBLE) / CAST(g.total_revenue AS DOUBLE) END AS margin_rate
FROM g JOIN p USING (product_id)
"""

VERIFIED_REVIEWS_SQL = f"""
WITH b AS (SELECT DISTINCT o.customer_id, i.product_id FROM {_I} i
           JOIN {_O} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'),
     r AS (SELECT r.*, b.customer_id IS NOT NULL AS v FROM {current_sql('reviews')} r
           LEFT JOIN b ON b.customer_id = r.customer_id AND b.product_id = r.product_id)
SELECT product_id, COUNT(*)::BIGINT AS reviews, COUNT(*) FILTER (WHERE v)::BIGINT AS verified,
       AVG(rating) FILTER (WHERE v)::DOUBLE AS verified_avg_rating,
       AVG(rating) FILTER (WHERE NOT v)::DOUBLE AS unverified_avg_rating
FROM r GROUP BY product_id
"""


def overdue_shipments(spark: SparkSession, folder: str, as_of: datetime = NEXT_RUN, promised_days: int = 7) -> DataFrame:
    """Parcels shipped but neither delivered nor failed ``promised_days`` later, as of ``as_of``.

    Seven days is the longest delivery promise, so these are for the carrier to trace whatever
    their own estimate says.
    """
    now = F.lit(as_of.astimezone(timezone.utc))
    due = current(spark, folder, "shipping").where(~F.col("shipping_status").isin("DELIVERED", "FAILED")).withColumn(
        "due_at", X.shift_timestamp(F.col("shipped_at"), hours=24 * promised_days))
    return due.where(F.col("due_at") < now).select(
        "shipping_id", "order_id", "carrier", "tracking_number", "shipped_at", "due_at",
        F.floor(X.seconds_between(F.col("due_at"), now) / 3600).alias("overdue_hours"))


OVERDUE_SHIPMENTS_SQL = f"""
SELECT shipping_id, order_id, carrier, tracking_number, shipped_at, shipped_at + INTERVAL 168 HOUR AS due_at,
       (epoch_us(TIMESTAMPTZ '2026-05-02 02:00:00+00') - epoch_us(shipped_at + INTERVAL 168 HOUR)) // 3600000000 AS overdue_hours
FROM {current_sql('shipping')} s
WHERE shipping_status NOT IN ('DELIVERED', 'FAILED') AND shipped_at + INTERVAL 168 HOUR < TIMESTAMPTZ '2026-05-02 02:00:00+00'
"""
