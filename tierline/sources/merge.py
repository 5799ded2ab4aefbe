"""Files whose stored column types differ, read into one table of the declared types.

Batches written with guessed types disagree: a whole number is stored as a double where a
value is missing, an amount as a double or with fewer digits, a column without values has no
type at all. Files are grouped by what they store, each group is read as it is and cast, and
the groups are united. A value that its declared type cannot hold is reported, not lost.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators.text_feed import typed_value
from tierline.sources.lake import Lake
from tierline.specs import BATCH_COLUMN, TABLES

MISFITS = "misfits"
#: How far a floating-point amount may lie from the declared value, relative to its size.
NOISE = {"double": 1e-12, "float": 1e-6}


def fitted(value: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``value`` in the declared type, or null where that would change it.

    Floating-point noise does not count as a change, so 0.1 + 0.2 fits an amount as 0.30.
    """
    if stored == declared:
        return value
    if isinstance(stored, T.StringType):
        return typed_value(value, declared)
    cast = value.try_cast(declared)
    if isinstance(declared, T.StringType):
        return cast
    if stored.typeName() in NOISE and isinstance(declared, T.NumericType):
        return F.when(F.abs(cast.cast("double") - value) <= F.abs(value) * NOISE[stored.typeName()], cast)
    return F.when(cast.try_cast(stored) == value, cast)


def read_merged(spark: SparkSession, paths: Sequence[str], schema: T.StructType, parallelism: int = 8) -> DataFrame:
    """All rows under ``paths`` in the declared ``schema``, repeats kept, whatever types each path stores.

    Adds ``misfits``: per row, the columns whose stored value does not fit, with that value as
    text; such a column is null. A column that a path lacks, or that has no type there, is null.
    All files of one path must agree. There is one scan per set of types, not per path.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for path, stored in zip(paths, pool.map(lambda p: spark.read.parquet(p).schema.json(), paths)):
            groups[stored].append(path)
    out = None
    for stored, members in groups.items():
        fields = {f.name: f for f in T.StructType.fromJson(json.loads(stored)) if f.dataType != T.NullType()}
        rows = spark.read.schema(T.StructType(list(fields.values()))).parquet(*members)
        typed = {f.name: fitted(F.col(f.name), fields[f.name].dataType, f.dataType) if f.name in fields
                 else F.lit(None).cast(f.dataType) for f in schema}
        wrong = [F.when(F.col(c).isNotNull() & v.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                 for c, v in typed.items() if c in fields]
        part = rows.select(*(v.alias(c) for c, v in typed.items()), F.array_compact(F.array(*wrong)).alias(MISFITS))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no paths to read")
    return out


def import_batches(lake: Lake, table: str, paths: Sequence[str]) -> DataFrame:
    """Add the rows under ``paths`` to the table's landed history, all at one moment.

    Returns the misfits, one row each with batch, key, column and stored value. They are
    published as ``rejects/<table>`` before the rows appear; their rows land with a null there.
    """
    spec = TABLES[table]
    rows = read_merged(lake.spark, paths, spec.bronze_schema())
    wrong = rows.where(F.size(MISFITS) > 0).select(BATCH_COLUMN, F.col(spec.key).alias("key_value"), F.explode(MISFITS).alias("_m"))
    rejects = lake.write_snapshot("rejects", table, wrong.select(BATCH_COLUMN, "key_value", "_m.*"))
    lake.rewrite_bronze({table: lambda landed: landed.unionByName(rows.drop(MISFITS))})
    return rejects
