"""Loading a partner's orders, delivered as text, into the landed history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.text_feed import with_typed_values
from tierline.plans.common import NEXT_RUN, fresh_lake
from tierline.sources.tables import read_table
from tierline.specs import BATCH_COLUMN, TABLES


def load_order_feed(spark: SparkSession, folder: str, run_ts: datetime = NEXT_RUN) -> DataFrame:
    """Land the feed's lines that fit the declared types in full; keep the others as rejects.

    Lines that fit become one batch of orders. The others go to ``rejects/order_feed`` with
    their raw text and the names of the columns that do not fit. Returns every line with its
    typed values and ``rejected_columns``.
    """
    spec, lake = TABLES["orders"], fresh_lake(spark, folder)
    feed = read_table(spark, folder, "order_feed")
    raw = F.struct(*spec.columns)
    # Parsed once; what is landed, rejected and returned all comes from this copy.
    parsed = lake.write_snapshot("work", "order_feed", with_typed_values(feed.withColumn("_raw", raw), spec).select(
        "line_id", *spec.columns, "rejected_columns", F.when(F.size("rejected_columns") > 0, F.col("_raw")).alias("_raw")))
    fits = F.size("rejected_columns") == 0
    lake.write_snapshot("rejects", "order_feed", parsed.where(~fits).select("line_id", "_raw.*", "rejected_columns"))
    landed = lake.append_batch("orders", parsed.where(fits).withColumn(BATCH_COLUMN, F.lit(run_ts)), run_ts)
    if landed.rows:
        lake.finish_run(run_ts)
    return parsed.drop("_raw")


#: Amounts and times by notation, then by value, for each column of its type.
_ID = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_MONEY = "CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9][0-9]?)?') THEN TRY_CAST({c} AS DECIMAL({p},2)) END"
_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
         "AND {c} NOT LIKE '0000%' THEN TRY_CAST({c} || '+00' AS TIMESTAMPTZ) END")
_TYPED = {"order_id": _ID.format(c="order_id"), "customer_id": _ID.format(c="customer_id"),
          "order_status": "CASE WHEN length(order_status) <= 30 THEN order_status END",
          "total_amount": _MONEY.format(c="total_amount", p=12), "discount_amount": _MONEY.format(c="discount_amount", p=10),
          "tax_amount": _MONEY.format(c="tax_amount", p=10), "shipping_address": "shipping_address",
          "created_at": _TIME.format(c="created_at"), "updated_at": _TIME.format(c="updated_at")}

LOAD_ORDER_FEED_SQL = f"""
WITH t AS (SELECT line_id, {', '.join(f'{v} AS {c}' for c, v in _TYPED.items())} FROM order_feed)
SELECT *, list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in sorted(_TYPED))}], lambda x: x IS NOT NULL) AS rejected_columns
FROM t
"""
