"""Reading the shop tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.specs import TABLES


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` read with a declared schema (no footer inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*schema.names) if schema is not None else df


def bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every landed row of ``bronze_<table>``, repeats included."""
    return read_table(spark, folder, f"bronze_{table}", TABLES[table].bronze_schema())


def given(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A plain table such as categories, suppliers or the cursor table."""
    return read_table(spark, folder, table, TABLES[table].schema)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
