"""Gold metrics over current orders, items and products.

Every metric aggregates before it joins a dimension: items are reduced to one row per
product (map-side partial sums, so a best-selling product that holds a tenth of all
lines costs one row per map task), and only then meet the product table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERED = "DELIVERED"


def filter_status(df: DataFrame, *statuses: str, column: str = "order_status") -> DataFrame:
    """Rows whose status is exactly one of ``statuses``; case and spaces matter, null drops."""
    return df.where(F.col(column).isin(*statuses))


def delivered_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose order is current and exactly ``DELIVERED``; other items drop.

    Order keys of current rows are unique, so the semi join equals the inner join and
    needs no order columns on the build side.
    """
    delivered = filter_status(orders, DELIVERED).select("order_id")
    return items.join(delivered, "order_id", "left_semi")


def units_and_revenue(items: DataFrame, *keys: str) -> DataFrame:
    """``total_units_sold`` and ``total_revenue`` per key; decimal sums stay exact."""
    return items.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("total_price").alias("total_revenue"),
    )


def revenue_order(*tie_breakers: str) -> list[Column]:
    return [F.col("total_revenue").desc()] + [F.col(c).asc() for c in tie_breakers]


def product_performance(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product over delivered orders, highest revenue first.

    Products missing from ``products`` drop; inactive and deleted ones stay.
    """
    per_product = units_and_revenue(delivered_items(orders, items), "product_id")
    return (per_product.join(products.select("product_id", "name"), "product_id", "inner")
            .select("product_id", "name", "total_units_sold", "total_revenue")
            .orderBy(*revenue_order("product_id")))


def top_products(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue rows with their rank; ties go to the smaller product id.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those meet in the final merge.
    """
    top = performance.orderBy(*revenue_order("product_id")).limit(k)
    # The window runs over the k rows left after the limit, never over the data.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*revenue_order("product_id"))))
    return ranked.select(F.col("rank").cast("int"), "product_id", "name", "total_units_sold",
                         "total_revenue").orderBy("rank")
