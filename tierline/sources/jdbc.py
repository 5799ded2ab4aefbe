"""Reading source tables from a relational database over JDBC, in parallel parts of even size.

Keys may be spread unevenly, so equal strides of the key range would leave one reader with most
of the rows. The bounds come from a histogram of the keys instead, and each part is one query
with its own ``WHERE``. Filters on the result (such as the extract cursor) are pushed into the
database by Spark's JDBC source, and only selected columns are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.ranges import balanced_cuts, range_predicates
from tierline.specs import TABLES


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str]) -> tuple[int | None, int | None]:
    """Smallest and greatest key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: Mapping[str, str], fetch_size: int = 10_000) -> DataFrame:
    """All columns of ``table``, read in up to ``num_partitions`` key ranges of about equal row counts.

    The keys alone are read first, from the database's index, to place the bounds.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None or num_partitions < 2:
        return spark.read.jdbc(url, table, properties=props)
    keys = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props).select(key)
    return spark.read.jdbc(url, table, predicates=range_predicates(key, balanced_cuts(keys, key, num_partitions)), properties=props)


def source_table(spark: SparkSession, url: str, table: str, num_partitions: int,
                 properties: Mapping[str, str]) -> DataFrame:
    """A declared shop table as the database stores it; the extract casts it and refuses what does not fit."""
    return jdbc_scan(spark, url, table, TABLES[table].key, num_partitions, properties)
