"""Delivered order lines as signed changes: what each moment of landing added to gold or took from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.expressions import utc_date
from tierline.operators.latest import latest_per_key
from tierline.operators.metrics import DELIVERED
from tierline.specs import BATCH_COLUMN, VERSION_COLUMN


def known_periods(landed: DataFrame, key: str, columns: list[str], moment: Column | None = None) -> DataFrame:
    """``key``, ``columns`` and the moments (``_from`` up to ``_until``) at which a row was the latest one landed.

    ``moment`` tells when a row landed, by default its UTC day; no key has more rows than there are moments.
    """
    moment = utc_date(BATCH_COLUMN) if moment is None else moment
    each = latest_per_key(landed.select(key, VERSION_COLUMN, BATCH_COLUMN, *columns).withColumn("_from", moment), [key, "_from"])
    so_far = Window.partitionBy(key).orderBy("_from")
    latest = F.max(F.struct(VERSION_COLUMN, BATCH_COLUMN, *columns)).over(so_far)  # a late row never replaces a newer one
    return each.select(key, latest.alias("_row"), "_from", F.lead("_from").over(so_far).alias("_until")).select(
        key, *(F.col(f"_row.{c}").alias(c) for c in columns), "_from", "_until")


def signed_lines(orders: DataFrame, items: DataFrame, products: DataFrame, moment: Column) -> DataFrame:
    """``moment, product_id, sign, quantity, total_price`` of every line that starts or ends to count.

    A line counts while its order is delivered and its product is known. It comes in with sign 1
    at the first such moment and leaves with sign -1 after the last.
    """
    delivered = known_periods(orders, "order_id", ["order_status"], moment).where(F.col("order_status") == DELIVERED).select(
        "order_id", F.col("_from").alias("_since"), F.col("_until").alias("_to"))
    lines = known_periods(items, "order_item_id", ["order_id", "product_id", "quantity", "total_price"], moment)
    first = products.groupBy("product_id").agg(F.min(moment).alias("_first"))
    start, end = F.greatest("_from", "_since", "_first"), F.least("_until", "_to")
    counted = lines.join(delivered, "order_id").join(first, "product_id").where(end.isNull() | (start < end))
    sides = F.array(*(F.struct(at.alias("moment"), F.lit(sign).alias("sign")) for at, sign in ((start, 1), (end, -1))))
    return counted.select("product_id", "quantity", "total_price", F.explode(sides).alias("_side")).select(
        "_side.moment", "product_id", "_side.sign", "quantity", "total_price").where("moment IS NOT NULL")


def touching(orders: DataFrame, items: DataFrame, products: DataFrame, new: Column) -> tuple[DataFrame, DataFrame]:
    """Orders and lines, in all versions, whose part in gold ``new`` rows can change."""
    # All versions of a touched line are needed, and lines may have moved between orders.
    moved = items.join(products.where(new).select("product_id").distinct(), "product_id", "left_semi").select("order_id")
    touched = orders.where(new).select("order_id").union(items.where(new).select("order_id")).union(moved).distinct()
    lines = items.join(touched, "order_id", "left_semi").select("order_item_id").distinct()
    items = items.join(lines, "order_item_id", "left_semi")
    return orders.join(items.select("order_id").distinct(), "order_id", "left_semi"), items
