"""Gold product performance and the top sellers, over current orders, items and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import metrics
from tierline.plans.common import current, current_sql, fresh_lake


def product_performance_frame(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_performance(current(spark, folder, "orders"),
                                       current(spark, folder, "order_items"),
                                       current(spark, folder, "products"))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product over delivered orders, published as the gold table."""
    lake = fresh_lake(spark, folder)
    gold = lake.write_snapshot("gold", "product_performance",
                               product_performance_frame(spark, folder))
    return gold.orderBy(*metrics.revenue_order("product_id"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the highest delivered revenue, ranked."""
    return metrics.top_products(product_performance_frame(spark, folder), 5)


PRODUCT_PERFORMANCE_SQL = f"""
SELECT i.product_id, p.name,
       CAST(SUM(i.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(i.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM {current_sql('order_items')} i
JOIN {current_sql('orders')} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'
JOIN {current_sql('products')} p ON p.product_id = i.product_id
GROUP BY i.product_id, p.name
ORDER BY total_revenue DESC, i.product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, total_units_sold, total_revenue
FROM ({PRODUCT_PERFORMANCE_SQL}) q
ORDER BY total_revenue DESC, product_id
LIMIT 5
"""
