"""Shared inputs of the jobs: current rows of the landed tables and fresh lakes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.latest import current_rows
from tierline.session import new_work_dir
from tierline.sources import tables
from tierline.sources.lake import Lake
from tierline.specs import TABLES

#: The first run after the landed history: when jobs land rows or look at what is due.
NEXT_RUN = datetime(2026, 5, 2, 2, 0, tzinfo=timezone.utc)


def current(spark: SparkSession, folder: str, table: str, keep_batch: bool = False) -> DataFrame:
    """The latest landed version of every key of ``bronze_<table>`` in ``folder``."""
    return current_rows(tables.bronze(spark, folder, table), TABLES[table], keep_batch)


def fresh_lake(spark: SparkSession, folder: str) -> Lake:
    """A new lake whose bronze history and cursor state are the tables in ``folder``."""
    return Lake(spark, new_work_dir(spark, "lake"), history=folder)


def current_sql(table: str) -> str:
    """DuckDB text for the current rows of ``bronze_<table>``, as a derived table."""
    key = TABLES[table].key
    return (f"(SELECT * EXCLUDE (extracted_at) FROM bronze_{table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY updated_at DESC, extracted_at DESC) = 1)")
