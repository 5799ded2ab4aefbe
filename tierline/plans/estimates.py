"""Approximate aggregates and the demand forecast.

Sketches keep one small mergeable state per group and task (HyperLogLog++ for distinct
counts, a quantile summary for percentiles), so the shuffle carries sketches rather
than values. Heavy hitters over products are summed exactly: a per-product partial sum
is already a bounded map per task, and an exact count meets any error bound.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import expressions as X
from tierline.operators.metrics import DELIVERED, delivered_items, filter_status
from tierline.plans.common import current
from tierline.session import checkpoint_dir
from tierline.sources import tables
from tierline.specs import LANDED_TABLES, ORDER_STATUSES, TABLES

DISTINCT_LOG_K = 16  # sketches of 2^16 registers: about 0.4% standard error
QUANTILE_ACCURACY = 10_000  # rank error of percentile_approx is about 1 / accuracy


def approx_distinct(column: str) -> Column:
    """Estimated number of distinct values, from one mergeable sketch per group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(DISTINCT_LOG_K))).cast("double")


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and estimated distinct ordering customers per UTC day."""
    orders = current(spark, folder, "orders")
    return orders.groupBy(X.utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        approx_distinct("customer_id").alias("approx_customers"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of order value per allowed status."""
    orders = current(spark, folder, "orders").where(F.col("order_status").isin(*ORDER_STATUSES))
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")
                                              ).select("order_status", "orders",
                                                       F.col("q")[0].alias("p50"),
                                                       F.col("q")[1].alias("p95"))


def approx_top_sellers(spark: SparkSession, folder: str, support: float = 0.01,
                       error: float = 0.005) -> DataFrame:
    """Products selling at least ``support`` of all delivered units.

    Per-product sums are exact, so every product at or above ``support`` is reported and
    none below ``support - error``: the cut sits halfway between the two.
    """
    items = delivered_items(current(spark, folder, "orders"), current(spark, folder, "order_items"))
    # One row per product, used for the total and the cut: computed once.
    checkpoint_dir(spark)
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").cast("double").alias("u")).checkpoint(eager=True)
    total = per_product.agg(F.sum("u")).first()[0] or 0.0
    cut = (support - error / 2) * total
    return per_product.where(F.col("u") >= F.lit(cut)).select(
        "product_id", F.col("u").alias("approx_units"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and estimated distinct keys of every landed table."""
    parts = [tables.bronze(spark, folder, t).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"),
        approx_distinct(TABLES[t].key).alias("approx_keys"))
        for t in LANDED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stock_demand_forecast(spark: SparkSession, folder: str, alpha: float = 0.3,
                          lead_time_days: int = 7, service_z: float = 1.65) -> DataFrame:
    """Daily demand per product from delivered sales, and a reorder level to cover it.

    See ``demand_forecast``. The last day that counts is the one before the newest landing,
    whose own day had only begun.
    """
    landed = tables.bronze(spark, folder, "orders").agg(
        F.date_sub(X.utc_date(F.max("extracted_at")), 1)).first()[0]
    return demand_forecast(*(current(spark, folder, t) for t in ("orders", "order_items", "inventory")), landed,
                           alpha, lead_time_days, service_z)


def demand_forecast(orders: DataFrame, items: DataFrame, inventory: DataFrame, last_day: date | None,
                    alpha: float = 0.3, lead_time_days: int = 7, service_z: float = 1.65) -> DataFrame:
    """Forecast units per product and day from deliveries up to ``last_day``.

    Units count on the UTC day on which their order became delivered. By day of creation, the
    latest days would look empty, since most of their orders are still on the way. Every day
    from the first delivery to ``last_day`` counts, days without sales as zero. The forecast
    is an exponentially weighted mean, ``sum((1 - alpha) ** age * units)`` over the sum of all
    weights, which needs no per-day series. The suggested reorder level covers forecast
    demand over the lead time plus a safety stock of ``service_z`` standard deviations.
    """
    day = X.utc_date(F.col("updated_at")).alias("day")
    delivered = filter_status(orders, DELIVERED).select("order_id", day).where(F.col("day") <= F.lit(last_day))
    checkpoint_dir(orders.sparkSession)
    daily = items.select("order_id", "product_id", "quantity").join(delivered, "order_id").groupBy(
        "product_id", "day").agg(F.sum("quantity").cast("double").alias("units")).checkpoint(eager=True)
    first_day = daily.agg(F.min("day")).first()[0]
    n_days = (last_day - first_day).days + 1 if first_day else 1
    age = F.datediff(F.lit(last_day), F.col("day"))
    per = daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_days"), F.sum("units").alias("total"),
        F.sum(F.col("units") * F.col("units")).alias("sq"),
        F.sum(F.col("units") * F.pow(F.lit(1 - alpha), age)).alias("weighted"))
    mean = F.col("total") / F.lit(n_days)
    std = F.sqrt(F.greatest(F.col("sq") / F.lit(n_days) - mean * mean, F.lit(0.0)))
    forecast = F.col("weighted") * F.lit(alpha / (1 - (1 - alpha) ** n_days))
    suggested = F.ceil(forecast * F.lit(lead_time_days)
                       + F.lit(service_z) * std * F.lit(math.sqrt(lead_time_days)))
    return per.join(inventory.select("product_id", "reorder_level"), "product_id", "left").select(
        "product_id", F.lit(n_days).cast("int").alias("days_observed"),
        F.col("sales_days").cast("int"), F.col("total").cast("bigint").alias("total_units"),
        mean.alias("mean_daily_units"), std.alias("std_daily_units"),
        forecast.alias("forecast_daily_units"),
        F.col("reorder_level").alias("current_reorder_level"),
        suggested.cast("int").alias("suggested_reorder_level"))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer with delivered orders.

    A score is one plus the number of approximate quintile breakpoints below the customer's
    value, so equal values score alike. ``segment`` joins the three scores, such as ``543``.
    """
    orders = filter_status(current(spark, folder, "orders"), DELIVERED).select("order_id", "customer_id", "created_at")
    spent = current(spark, folder, "order_items").groupBy("order_id").agg(F.sum("total_price").alias("_spent"))
    checkpoint_dir(spark)
    found = orders.join(spent, "order_id", "left").groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(20,2)").alias("revenue")).checkpoint(eager=True)
    measures = {"recency": F.unix_micros("last_order_at"), "frequency": F.col("orders"), "monetary": F.col("revenue")}
    marks = found.agg(*(F.percentile_approx(v, [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY).alias(n)
                        for n, v in measures.items())).first()
    scores = {n: sum((F.when(v > F.lit(m), 1).otherwise(0) for m in marks[n] or []), F.lit(1)) for n, v in measures.items()}
    return found.select("*", *(s.alias(n) for n, s in scores.items())).withColumn("segment", F.concat(*scores))


def carrier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of delivery delay in hours per carrier.

    Carriers are normalised (trimmed, inner spaces collapsed, lower case); the delay is
    ``delivered_at - estimated_delivery`` over delivered shipments with both times set.
    The quantile sketch keeps the rank error near ``1 / QUANTILE_ACCURACY``.
    """
    ship = current(spark, folder, "shipping").where(
        (F.col("shipping_status") == "DELIVERED") & F.col("delivered_at").isNotNull()
        & F.col("estimated_delivery").isNotNull())
    delay = X.hours_between(F.col("estimated_delivery"), F.col("delivered_at"))
    q = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY)
    return ship.groupBy(X.normalise_name(F.col("carrier")).alias("carrier_key")).agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("q")).select(
        "carrier_key", "delivered", F.col("q")[0].alias("p50_delay_hours"),
        F.col("q")[1].alias("p95_delay_hours"))
