"""History jobs: time travel, incremental merges, type-2 histories and changelog audits."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import expressions as X
from tierline.operators import history as H
from tierline.operators.latest import current_rows
from tierline.operators.sequence import neighbours
from tierline.plans.common import current_sql, fresh_lake
from tierline.sources import tables
from tierline.specs import BATCH_COLUMN, LANDED_TABLES, TABLES

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)
DIFF_FROM = datetime(2026, 3, 15, tzinfo=timezone.utc)
DIFF_TO = datetime(2026, 4, 15, tzinfo=timezone.utc)
PERIOD_START = date(2026, 2, 1)
PERIOD_END = date(2026, 5, 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_incremental_merge(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
                             ) -> DataFrame:
    """Refresh silver orders from the previous snapshot plus only batches since ``cutoff``."""
    spec = TABLES["orders"]
    lake = fresh_lake(spark, folder)
    landed = tables.bronze(spark, folder, "orders")
    # The snapshot a run at the cutoff would have left, keeping each row's batch time.
    lake.write_snapshot("silver", "orders_with_batch", current_rows(
        landed.where(F.col(BATCH_COLUMN) < F.lit(cutoff)), spec, keep_batch=True))
    previous = lake.read("silver", "orders_with_batch")
    new_batches = landed.where(F.col(BATCH_COLUMN) >= F.lit(cutoff))
    merged = H.merge_snapshot(previous, new_batches, spec)
    lake.write_snapshot("silver", "orders_with_batch", merged)
    return lake.read("silver", "orders_with_batch").drop(BATCH_COLUMN)


def silver_orders_as_of(spark: SparkSession, folder: str, ts: datetime = AS_OF) -> DataFrame:
    """Orders as the lake knew them at ``ts``."""
    return H.as_of(tables.bronze(spark, folder, "orders"), TABLES["orders"], ts)


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed customer version with its validity interval, written as a table."""
    spec = TABLES["customers"]
    hist = H.validity_intervals(H.versions(tables.bronze(spark, folder, "customers"), spec), spec)
    cols = [c for c in spec.columns if c != "updated_at"]
    out = hist.select(*cols, "valid_from", "valid_to", "is_current")
    return fresh_lake(spark, folder).write_snapshot("silver", "customer_history", out)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods per product from consecutive landed versions."""
    spec = TABLES["products"]
    vers = H.versions(tables.bronze(spark, folder, "products"), spec)
    return H.value_periods(vers, "product_id", "price")


def snapshot_diff_orders(spark: SparkSession, folder: str, t1: datetime = DIFF_FROM,
                         t2: datetime = DIFF_TO) -> DataFrame:
    """Orders inserted or changed between the lake snapshots at ``t1`` and ``t2``."""
    spec = TABLES["orders"]
    landed = tables.bronze(spark, folder, "orders")
    diff = H.snapshot_diff(H.as_of(landed, spec, t1), H.as_of(landed, spec, t2), spec)
    return diff.select("order_id", "change_type", F.col("_old_order_status").alias("old_status"),
                       F.col("order_status").alias("new_status"),
                       F.col("_old_updated_at").alias("old_updated_at"),
                       F.col("updated_at").alias("new_updated_at"))


def _per_table(spark: SparkSession, folder: str, audit) -> DataFrame:
    return _union([audit(tables.bronze(spark, folder, t), TABLES[t], t) for t in LANDED_TABLES])


def bronze_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per landed batch: label, size and version range."""
    return _per_table(spark, folder, H.batch_summary)


def bronze_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than once in one batch, identical in every column."""
    return _per_table(spark, folder, H.exact_duplicates)


def boundary_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the next run landed again unchanged because the cursor bound is inclusive."""
    return _per_table(spark, folder, H.boundary_repeats)


def version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with different rows under one version stamp, and the batch silver keeps."""
    return _per_table(spark, folder, H.version_ties)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose version lies behind their batch's cursor."""
    return _per_table(spark, folder, H.late_rows)


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from creation to first shipped and first delivered status, from landed history."""
    hist = H.status_history(tables.bronze(spark, folder, "orders"), "order_id", "order_status",
                            ["SHIPPED", "DELIVERED"])
    done = hist.where(F.col("DELIVERED").isNotNull())
    created = F.col("_cur.created_at")
    return done.select(
        "order_id", created.alias("created_at"), F.col("SHIPPED").alias("first_shipped_at"),
        F.col("DELIVERED").alias("delivered_at"),
        X.hours_between(created, F.col("SHIPPED")).alias("hours_to_ship"),
        X.hours_between(created, F.col("DELIVERED")).alias("hours_to_deliver"),
        F.col("_cur.s").alias("final_status"))


def daily_stock_levels(spark: SparkSession, folder: str, start: date = PERIOD_START,
                       end: date = PERIOD_END) -> DataFrame:
    """End-of-day stock per product for every day from its first known level to ``end``.

    Each product's versions are first reduced to the last one per day, then every level
    is repeated over the days until the next change.
    """
    inv = tables.bronze(spark, folder, "inventory")
    day = F.greatest(X.utc_date(F.col("updated_at")), F.lit(start))
    last_per_day = inv.where(X.utc_date(F.col("updated_at")) <= F.lit(end)).groupBy(
        "product_id", day.alias("day")).agg(
        F.max_by(F.struct("quantity", "reserved_quantity"),
                 F.struct("updated_at", BATCH_COLUMN)).alias("lvl"))
    with_next = neighbours(last_per_day, "product_id", "day", ["day"])
    until = F.coalesce(F.date_sub(F.col("next_day"), 1), F.lit(end))
    spans = with_next.select("product_id", "lvl", F.sequence("day", until).alias("days"))
    return spans.select("product_id", F.explode("days").alias("day"), "lvl").select(
        "product_id", "day", F.col("lvl.quantity").alias("quantity"),
        F.col("lvl.reserved_quantity").alias("reserved_quantity"),
        (F.col("lvl.quantity") - F.col("lvl.reserved_quantity")).alias("available"))


# ---- DuckDB oracles ------------------------------------------------------------

def _as_of_sql(ts: str) -> str:
    return (f"(SELECT * EXCLUDE (extracted_at) FROM bronze_orders WHERE extracted_at <= TIMESTAMPTZ '{ts}' "
            f"QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, extracted_at DESC) = 1)")


SILVER_INCREMENTAL_MERGE_SQL = f"SELECT * FROM {current_sql('orders')} s"
SILVER_ORDERS_AS_OF_SQL = f"SELECT * FROM {_as_of_sql('2026-03-15 00:00:00+00')} s"

CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (SELECT * FROM bronze_customers
           QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY extracted_at DESC) = 1)
SELECT customer_id, first_name, last_name, email, phone, city, state, country, postal_code, created_at,
       deleted_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH v AS (SELECT * FROM bronze_products
           QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY extracted_at DESC) = 1),
     s AS (SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS n
           FROM v WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)),
     p AS (SELECT *, SUM(n) OVER (PARTITION BY product_id ORDER BY updated_at) AS g FROM s),
     q AS (SELECT product_id, g, MIN(updated_at) AS valid_from, arg_min(price, updated_at) AS price
           FROM p GROUP BY product_id, g)
SELECT product_id, price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM q
"""

SNAPSHOT_DIFF_ORDERS_SQL = f"""
WITH a AS {_as_of_sql('2026-03-15 00:00:00+00')}, b AS {_as_of_sql('2026-04-15 00:00:00+00')}
SELECT b.order_id, CASE WHEN a.order_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       a.order_status AS old_status, b.order_status AS new_status,
       a.updated_at AS old_updated_at, b.updated_at AS new_updated_at
FROM b LEFT JOIN a ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR a.customer_id IS DISTINCT FROM b.customer_id
   OR a.order_status IS DISTINCT FROM b.order_status OR a.total_amount IS DISTINCT FROM b.total_amount
   OR a.discount_amount IS DISTINCT FROM b.discount_amount OR a.tax_amount IS DISTINCT FROM b.tax_amount
   OR a.shipping_address IS DISTINCT FROM b.shipping_address OR a.created_at IS DISTINCT FROM b.created_at
   OR a.updated_at IS DISTINCT FROM b.updated_at
"""

BRONZE_BATCH_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{t}_' || strftime(timezone('UTC', extracted_at), '%Y%m%d_%H%M%S') AS batch_label, "
    f"extracted_at, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT {TABLES[t].key})::BIGINT AS distinct_keys, "
    f"MIN(updated_at) AS min_updated_at, MAX(updated_at) AS max_updated_at FROM bronze_{t} GROUP BY extracted_at"
    for t in LANDED_TABLES)

BRONZE_EXACT_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key_value, extracted_at, COUNT(*)::BIGINT AS copies "
    f"FROM bronze_{t} GROUP BY ALL HAVING COUNT(*) >= 2"
    .replace("GROUP BY ALL", "GROUP BY " + ", ".join(TABLES[t].columns + ["extracted_at"]))
    for t in LANDED_TABLES)


def _boundary_sql(t: str) -> str:
    s = TABLES[t]
    eq = " AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in s.columns)
    return (f"SELECT DISTINCT '{t}' AS table_name, x.{s.key} AS key_value, x.updated_at, x.extracted_at, "
            f"b.prev AS previous_extracted_at FROM bronze_{t} x "
            f"JOIN (SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS prev "
            f"FROM (SELECT DISTINCT extracted_at FROM bronze_{t})) b ON b.extracted_at = x.extracted_at "
            f"WHERE EXISTS (SELECT 1 FROM bronze_{t} y WHERE y.extracted_at = b.prev AND {eq})")


BOUNDARY_REPEATS_SQL = " UNION ALL ".join(_boundary_sql(t) for t in LANDED_TABLES)

VERSION_TIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key_value, updated_at, COUNT(*)::BIGINT AS variants, "
    f"MAX(m) AS winner_extracted_at FROM (SELECT {', '.join(TABLES[t].columns)}, MAX(extracted_at) AS m "
    f"FROM bronze_{t} GROUP BY {', '.join(TABLES[t].columns)}) d "
    f"GROUP BY {TABLES[t].key}, updated_at HAVING COUNT(*) >= 2"
    for t in LANDED_TABLES)

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, x.{TABLES[t].key} AS key_value, x.updated_at, x.extracted_at, "
    f"c.cb AS cursor_before, CAST(trunc((epoch_us(c.cb) - epoch_us(x.updated_at)) / 1000000.0) AS BIGINT) AS lag_seconds "
    f"FROM bronze_{t} x JOIN (SELECT extracted_at, MAX(mx) OVER (ORDER BY extracted_at ROWS BETWEEN "
    f"UNBOUNDED PRECEDING AND 1 PRECEDING) AS cb FROM (SELECT extracted_at, MAX(updated_at) AS mx "
    f"FROM bronze_{t} GROUP BY extracted_at)) c ON c.extracted_at = x.extracted_at WHERE x.updated_at < c.cb"
    for t in LANDED_TABLES)

ORDER_LIFECYCLE_DURATIONS_SQL = """
WITH h AS (SELECT order_id, MIN(updated_at) FILTER (WHERE order_status = 'SHIPPED') AS s,
                  MIN(updated_at) FILTER (WHERE order_status = 'DELIVERED') AS d,
                  arg_max(created_at, (updated_at, extracted_at)) AS c,
                  arg_max(order_status, (updated_at, extracted_at)) AS f
           FROM bronze_orders GROUP BY order_id)
SELECT order_id, c AS created_at, s AS first_shipped_at, d AS delivered_at,
       (epoch_us(s) - epoch_us(c)) / 3600000000.0 AS hours_to_ship,
       (epoch_us(d) - epoch_us(c)) / 3600000000.0 AS hours_to_deliver, f AS final_status
FROM h WHERE d IS NOT NULL
"""

DAILY_STOCK_LEVELS_SQL = """
WITH r AS (SELECT product_id, greatest(CAST(timezone('UTC', updated_at) AS DATE), DATE '2026-02-01') AS day,
                  quantity, reserved_quantity, updated_at, extracted_at FROM bronze_inventory
           WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2026-05-01'),
     l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY product_id, day
                                                      ORDER BY updated_at DESC, extracted_at DESC) = 1),
     s AS (SELECT *, COALESCE(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1, DATE '2026-05-01') AS until FROM l)
SELECT product_id,
       CAST(unnest(generate_series(CAST(day AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day,
       quantity, reserved_quantity, quantity - reserved_quantity AS available
FROM s
"""


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table: batches, last landing, newest landed version and the stored cursor.

    ``cursor_lag_seconds`` is how far the stored cursor trails the newest landed version;
    a table without a stored cursor (its next run is a full load) has a null cursor.
    """
    parts = [tables.bronze(spark, folder, t).agg(
        F.lit(t).alias("table_name"), F.count_distinct(BATCH_COLUMN).alias("batches"),
        F.max(BATCH_COLUMN).alias("last_extracted_at"),
        F.max("updated_at").alias("newest_version")) for t in LANDED_TABLES]
    landed = _union(parts)
    cursors = tables.given(spark, folder, "etl_watermarks").select(
        "table_name", F.col("watermark_value").alias("cursor"), "last_run")
    return landed.join(cursors, "table_name", "left").select(
        "table_name", "batches", "last_extracted_at", "newest_version", "cursor", "last_run",
        X.seconds_between(F.col("cursor"), F.col("newest_version")).alias("cursor_lag_seconds"))


SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(DISTINCT extracted_at)::BIGINT AS batches, "
    f"MAX(extracted_at) AS last_extracted_at, MAX(updated_at) AS newest_version, "
    f"(SELECT MAX(watermark_value) FROM etl_watermarks WHERE table_name = '{t}') AS cursor, "
    f"(SELECT MAX(last_run) FROM etl_watermarks WHERE table_name = '{t}') AS last_run, "
    f"CAST(trunc((epoch_us(MAX(updated_at)) - epoch_us((SELECT MAX(watermark_value) FROM etl_watermarks "
    f"WHERE table_name = '{t}'))) / 1000000.0) AS BIGINT) AS cursor_lag_seconds FROM bronze_{t}"
    for t in LANDED_TABLES)


def inventory_stockout_days(spark: SparkSession, folder: str, start: date = PERIOD_START,
                            end: date = PERIOD_END) -> DataFrame:
    """Per product: days with a known stock level, days with nothing available, and the
    first and last such day, from the end-of-day levels."""
    levels = daily_stock_levels(spark, folder, start, end)
    out = F.col("available") <= 0
    per = levels.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days_tracked"), F.count_if(out).alias("stockout_days"),
        F.min(F.when(out, F.col("day"))).alias("first_stockout"),
        F.max(F.when(out, F.col("day"))).alias("last_stockout"))
    return per.where(F.col("stockout_days") > 0)


INVENTORY_STOCKOUT_DAYS_SQL = f"""
WITH levels AS ({DAILY_STOCK_LEVELS_SQL})
SELECT product_id, COUNT(*)::BIGINT AS days_tracked,
       COUNT(*) FILTER (WHERE available <= 0)::BIGINT AS stockout_days,
       MIN(day) FILTER (WHERE available <= 0) AS first_stockout,
       MAX(day) FILTER (WHERE available <= 0) AS last_stockout
FROM levels GROUP BY product_id HAVING COUNT(*) FILTER (WHERE available <= 0) > 0
"""
