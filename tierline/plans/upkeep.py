"""Rewriting the landed history: compaction and erasure of personal data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.latest import current_rows
from tierline.operators.layout import z_order
from tierline.plans.common import fresh_lake
from tierline.sources.lake import Lake
from tierline.specs import BATCH_COLUMN, LANDED_TABLES, TABLES


def without_repeats(landed: DataFrame, key: str) -> DataFrame:
    """Drop rows that equal their key's previous landed row in all but ``extracted_at``.

    A version that returns after another one stays, so every snapshot, as of any moment,
    keeps its values. A key lands at most once per run, copies aside, so no key grows large.
    """
    others = [c for c in landed.columns if c != BATCH_COLUMN]
    values = F.struct(*others)
    previous = F.lag(values).over(Window.partitionBy(key).orderBy(BATCH_COLUMN, *(c for c in others if c != key)))
    return landed.withColumn("_previous", previous).where(~values.eqNullSafe(F.col("_previous"))).drop("_previous")


def compact(lake: Lake, table: str) -> tuple[str, int, int]:
    """Rewrite the table's landed history without repeats; returns its rows before and after."""
    before = lake.bronze(table).count()
    lake.rewrite_bronze({table: lambda landed: without_repeats(landed, TABLES[table].key)})
    return table, before, lake.bronze(table).count()


def compact_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history of every landed table; returns its rows before and after.

    Each table is published once it is written in full.
    """
    lake = fresh_lake(spark, folder)
    with ThreadPoolExecutor(max_workers=4) as pool:
        sizes = list(pool.map(lambda table: compact(lake, table), LANDED_TABLES))
    return spark.createDataFrame(sizes, "table_name string, rows_before bigint, rows_after bigint")


def erase_customers(lake: Lake) -> None:
    """Erase names, contacts and addresses of deleted customers from all their landed rows.

    A customer is deleted if their current version says so. Their orders lose the shipping
    address too, and both tables are replaced at the same moment, so silver rebuilt afterwards
    holds none of it either. Countries, keys and times stay for the statistics.
    """
    deleted = current_rows(lake.bronze("customers"), TABLES["customers"]).where(F.col("deleted_at").isNotNull()).select(
        "customer_id", F.lit(True).alias("_erase"))
    name = F.lit("erased")
    blank = {"first_name": name, "last_name": name, "email": F.concat(F.lit("erased-"), F.col("customer_id").cast("string")),
             **dict.fromkeys(("phone", "city", "state", "postal_code"), F.lit(None).cast("string"))}

    def erased(landed: DataFrame, values: dict) -> DataFrame:
        marked = landed.join(deleted, "customer_id", "left")
        return marked.select(*(F.when(F.col("_erase"), values[c]).otherwise(F.col(c)).alias(c) if c in values else c
                               for c in landed.columns))

    lake.rewrite_bronze({"customers": lambda rows: erased(rows, blank), "orders": lambda rows: erased(rows, {"shipping_address": name})})


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted customers' personal data from the history; returns all landed customer rows."""
    lake = fresh_lake(spark, folder)
    erase_customers(lake)
    return lake.bronze("customers")


def cluster_order_lines(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Lay out the landed order lines so that reading one product, or one period, opens few files.

    Every row stays, repeats included. The new layout replaces the old once it is complete.
    Returns each file's rows and its smallest and greatest product and version time.
    """
    lake = fresh_lake(spark, folder)
    lake.rewrite_bronze({"order_items": lambda landed: z_order(landed, [F.col("product_id"), F.unix_micros("updated_at")], files)})
    written = lake.bronze("order_items").groupBy(F.input_file_name().alias("_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("product_id").alias("first_product_id"), F.max("product_id").alias("last_product_id"),
        F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at"))
    return written.withColumn("file", F.row_number().over(Window.orderBy("_file"))).select("file", *written.columns[1:])  # a row per file


COMPACT_BRONZE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM bronze_{t}) AS rows_before, COUNT(*) AS rows_after
    FROM (SELECT extracted_at, v, row_number() OVER w AS n, lag(v) OVER w AS previous FROM (
            SELECT DISTINCT {TABLES[t].key} AS k, extracted_at, struct_pack({', '.join(f'{c} := {c}' for c in TABLES[t].columns)}) AS v
            FROM bronze_{t}) WINDOW w AS (PARTITION BY k ORDER BY extracted_at))
    WHERE n = 1 OR v IS DISTINCT FROM previous""" for t in LANDED_TABLES)

ERASE_DELETED_CUSTOMERS_SQL = """
WITH gone AS (SELECT customer_id FROM (SELECT * FROM bronze_customers QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC) = 1) WHERE deleted_at IS NOT NULL)
SELECT c.customer_id, CASE WHEN g THEN 'erased' ELSE first_name END AS first_name, CASE WHEN g THEN 'erased' ELSE last_name END AS last_name,
       CASE WHEN g THEN 'erased-' || customer_id ELSE email END AS email, CASE WHEN NOT g THEN phone END AS phone,
       CASE WHEN NOT g THEN city END AS city, CASE WHEN NOT g THEN state END AS state, country,
       CASE WHEN NOT g THEN postal_code END AS postal_code, created_at, updated_at, deleted_at, extracted_at
FROM (SELECT *, customer_id IN (SELECT customer_id FROM gone) AS g FROM bronze_customers) c
"""
