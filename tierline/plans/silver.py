"""Bronze to silver: the latest landed version of every key, rebuilt from all batches."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators.latest import current_rows, without_deleted
from tierline.plans.common import current_sql, fresh_lake
from tierline.sources.lake import Lake
from tierline.sources.tables import bronze
from tierline.specs import LANDED_TABLES, SILVER_CORE_TABLES, TABLES


class TableFailures(RuntimeError):
    """Raised after a multi-table job finished the tables it could; carries the report."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class SilverOutcome:
    table: str
    bronze_rows: int
    silver_rows: int
    status: str


def rebuild_silver(lake: Lake, table: str) -> SilverOutcome:
    """Rebuild one silver table from its whole bronze history, without deleted keys, and publish it.

    The new snapshot goes to a new version and is published after the write commits,
    so the old snapshot may itself be an input. The written row count is observed in the
    write's own (final) stage, where a retried task is counted once; the landed row count
    is a separate count, which reads no column values.
    """
    spec = TABLES[table]
    kept = Observation(f"silver_{table}")
    landed = lake.bronze(table)
    silver = current_rows(without_deleted(landed, lake.deletes(table), spec.key), spec).observe(kept, F.count(F.lit(1)).alias("n"))
    path = lake.write_version("silver", table, silver)
    lake.publish(path)
    return SilverOutcome(table, int(landed.count()), int(kept.get["n"]), "OK")


def refresh_silver(lake: Lake, tables: tuple[str, ...] = SILVER_CORE_TABLES,
                   parallelism: int = 4) -> list[SilverOutcome]:
    """Rebuild each table; a failing table does not stop the others, but fails the job.

    The tables are independent jobs, submitted concurrently from driver threads.
    """
    causes = {}

    def one(t: str) -> SilverOutcome:
        try:
            return rebuild_silver(lake, t)
        except Exception as cause:  # reported per table, raised below
            causes[t] = str(cause)[:500]
            return SilverOutcome(t, 0, 0, "FAILED")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(one, tables))
    failed = [o.table for o in outcomes if o.status != "OK"]
    if failed:
        raise TableFailures(f"silver refresh failed for {failed}: {causes}", [tuple(o.__dict__.values())
                                                                   for o in outcomes])
    return outcomes


REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("bronze_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()), T.StructField("status", T.StringType())])


def _silver(spark: SparkSession, folder: str, table: str) -> DataFrame:
    lake = fresh_lake(spark, folder)
    rebuild_silver(lake, table)
    return lake.read("silver", table)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each customer; soft-deleted customers stay."""
    return _silver(spark, folder, "customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each product; inactive and deleted products stay."""
    return _silver(spark, folder, "products")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each order; statuses are kept exactly as landed."""
    return _silver(spark, folder, "orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each order line; lines whose order is missing stay."""
    return _silver(spark, folder, "order_items")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "payments")


def silver_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "shipping")


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each review; ratings outside 1 to 5 stay."""
    return _silver(spark, folder, "reviews")


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "inventory")


def silver_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver customers, products, orders and order_items; one outcome row each."""
    outcomes = refresh_silver(fresh_lake(spark, folder))
    return spark.createDataFrame([(o.table, o.bronze_rows, o.silver_rows, o.status)
                                  for o in outcomes], REFRESH_SCHEMA)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per bronze table next to the number of distinct keys that silver keeps."""
    parts = []
    for t in LANDED_TABLES:
        key = TABLES[t].key
        parts.append(bronze(spark, folder, t).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_distinct(F.col(key)).alias("silver_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("bronze_rows") - F.col("silver_rows"))


def _silver_sql(table: str) -> str:
    return f"SELECT * FROM {current_sql(table)} s"


SILVER_CUSTOMERS_SQL = _silver_sql("customers")
SILVER_PRODUCTS_SQL = _silver_sql("products")
SILVER_ORDERS_SQL = _silver_sql("orders")
SILVER_ORDER_ITEMS_SQL = _silver_sql("order_items")
SILVER_PAYMENTS_SQL = _silver_sql("payments")
SILVER_SHIPPING_SQL = _silver_sql("shipping")
SILVER_REVIEWS_SQL = _silver_sql("reviews")
SILVER_INVENTORY_SQL = _silver_sql("inventory")

SILVER_REFRESH_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS bronze_rows, "
    f"COUNT(DISTINCT {TABLES[t].key})::BIGINT AS silver_rows, 'OK' AS status FROM bronze_{t}"
    for t in SILVER_CORE_TABLES)

LAYER_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS bronze_rows, "
    f"COUNT(DISTINCT {TABLES[t].key})::BIGINT AS silver_rows, "
    f"(COUNT(*) - COUNT(DISTINCT {TABLES[t].key}))::BIGINT AS repeated_rows FROM bronze_{t}"
    for t in LANDED_TABLES)
