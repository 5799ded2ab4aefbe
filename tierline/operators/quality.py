"""Data-quality checks and the gate that stops a run.

Each check reduces a table to ``(table_name, column_name, violations, passed)`` rows.
Column checks of one table share a single aggregation pass; key checks shuffle only the
key values, already partially counted per map task; reference checks count child rows
per foreign-key value before the anti join, so a hot parent key costs one row per task.

Null handling follows the declarations: required columns count nulls, uniqueness of an
alternate key ignores nulls (the gate's primary-key check counts null as one value),
and range, allowed-value and reference checks let null pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.specs import Reference, TableSpec

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()), T.StructField("passed", T.BooleanType())])


class QualityGateFailed(RuntimeError):
    """A gate found violations; ``report`` holds the collected check rows."""

    def __init__(self, report: list):
        failed = [tuple(r) for r in report if not r["passed"]]
        super().__init__(f"quality gate failed: {failed}")
        self.report = report


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(row: DataFrame, table: str, names: Sequence[str],
                    name_col: str = "column_name") -> DataFrame:
    """One-row aggregate with one column per check -> one report row per check."""
    long = row.unpivot([], list(names), name_col, "violations")
    return long.select(F.lit(table).alias("table_name"), F.col(name_col),
                       F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def count_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows where each rule's predicate holds, all rules counted in one pass."""
    names = list(rules)
    row = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, pred in enumerate(rules.values())])
    row = row.toDF(*names)
    return _unpivot_counts(row, table, names)


# ---- the four column rules ---------------------------------------------------------

def required_rules(spec: TableSpec, columns: Sequence[str] | None = None) -> dict[str, Column]:
    return {c: F.col(c).isNull() for c in (columns or spec.required)}


def range_predicate(column: str, bound: tuple) -> Column:
    """True where the value breaks the bound; null never breaks it."""
    low, high, low_inclusive = bound
    c = F.col(column)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((c >= F.lit(low)) if low_inclusive else (c > F.lit(low)))
    if high is not None:
        ok = ok & (c <= F.lit(high))
    return c.isNotNull() & ~ok


def range_rules(spec: TableSpec) -> dict[str, Column]:
    return {c: range_predicate(c, b) for c, b in spec.bounds.items()}


def allowed_predicate(column: str, values: Sequence[str]) -> Column:
    """True where a non-null value is outside the list; matching is exact."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def allowed_rules(spec: TableSpec) -> dict[str, Column]:
    return {c: allowed_predicate(c, v) for c, v in spec.allowed.items()}


def check_required(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    return count_violations(df, table or spec.name, required_rules(spec))


def check_range(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    return count_violations(df, table or spec.name, range_rules(spec))


def check_allowed_values(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    return count_violations(df, table or spec.name, allowed_rules(spec))


# ---- keys ------------------------------------------------------------------------

def key_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-null value of the key columns, as strings."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value"))
                             for c in columns]))
    return df.select(kv.alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, copies)`` of key values held by more than one row."""
    counted = key_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def check_unique(df: DataFrame, spec: TableSpec, table: str | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null values minus distinct non-null values, per key column; nulls may repeat.

    All key columns of a table are counted in one aggregation; Spark plans the distinct
    counts as one partial aggregation per column over the same scan.
    """
    columns = list(columns or (spec.key, *spec.alternate_keys))
    row = df.agg(*[(F.count(c) - F.count_distinct(c)).alias(f"c{i}")
                   for i, c in enumerate(columns)]).toDF(*columns)
    return _unpivot_counts(row, table or spec.name, columns)


def check_key_gate(df: DataFrame, table: str, key: str) -> DataFrame:
    """The gate's two key checks: no null key, and no repeated key with null as a value."""
    row = df.agg(F.count_if(F.col(key).isNull()).alias("key_not_null"),
                 (F.count(F.lit(1)) - F.count_distinct(F.struct(key))).alias("key_unique"))
    return _unpivot_counts(row, table, ["key_not_null", "key_unique"], "check_name")


def quality_gate(report: DataFrame) -> list:
    """Collect a (small) report and raise if any check failed; an empty table passes."""
    rows = report.collect()
    if any(not r["passed"] for r in rows):
        raise QualityGateFailed(rows)
    return rows


# ---- references ----------------------------------------------------------------

def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_key(child: DataFrame, ref: Reference, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Orphan count of one reference; child rows are counted per value before the join."""
    per_value = (child.where(F.col(ref.column).isNotNull())
                 .groupBy(ref.column).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_key).alias(ref.column))
    missing = per_value.join(keys, ref.column, "left_anti")
    v = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return missing.agg(v.alias("violations")).select(
        F.lit(ref.child).alias("child_table"), F.lit(ref.column).alias("column_name"),
        F.lit(ref.parent).alias("parent_table"), "violations",
        (F.col("violations") == 0).alias("passed"))


# ---- declared schema -------------------------------------------------------------

CONFORM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("max_length", T.IntegerType()), T.StructField("longest", T.IntegerType()),
    T.StructField("violations", T.LongType()), T.StructField("passed", T.BooleanType())])


def conform(df: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Cast to the declared columns and types; values that cannot be cast become null.

    With ``strict`` the first such value fails the job instead, so that none is lost.

    Over-long strings are kept whole; ``length_report`` and ``cast_failures`` say where.
    """
    def cast(f: T.StructField) -> Column:
        value = F.col(f.name).try_cast(f.dataType)
        if not strict or df.schema[f.name].dataType == f.dataType:
            return value
        said = F.concat(F.lit(f"{spec.name}.{f.name} cannot hold "), F.col(f.name).cast("string"))
        return F.when(F.col(f.name).isNotNull() & value.isNull(), F.raise_error(said)).otherwise(value)

    cols = [cast(f).alias(f.name) if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    extra = [F.col(c) for c in df.columns if c not in spec.schema.names]
    return df.select(*cols, *extra)


def cast_failures(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    """Per declared column, non-null inputs that the declared type cannot hold."""
    rules = {f.name: F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
             for f in spec.schema.fields if f.name in df.columns}
    return count_violations(df, table or spec.name, rules)


def length_report(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    """Longest value and over-long count per length-limited column, in one pass."""
    spark = df.sparkSession
    name = table or spec.name
    if not spec.limits:
        return spark.createDataFrame([], CONFORM_SCHEMA)
    aggs = []
    for c, limit in spec.limits.items():
        n = F.length(F.col(c))
        aggs += [F.max(n).alias(f"{c}__longest"), F.count_if(n > limit).alias(f"{c}__over")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("max_length"),
                        F.col(f"{c}__longest").alias("longest"),
                        F.col(f"{c}__over").alias("violations"))
               for c, limit in spec.limits.items()]
    long = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return long.select(F.lit(name).alias("table_name"), "column_name",
                       F.col("max_length").cast("int"), F.col("longest").cast("int"),
                       F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


# ---- offending rows --------------------------------------------------------------

def _tag(df: DataFrame, table: str, key: str, check: Column | str) -> DataFrame:
    chk = F.lit(check) if isinstance(check, str) else check
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                     chk.alias("check_name"))


def rule_violation_rows(df: DataFrame, spec: TableSpec, table: str) -> DataFrame | None:
    """Rows breaking range and allowed-value rules, one row per (row, rule), in one scan."""
    rules = {f"range:{c}": p for c, p in range_rules(spec).items()}
    rules.update({f"allowed:{c}": p for c, p in allowed_rules(spec).items()})
    if not rules:
        return None
    names = F.array(*[F.when(p, F.lit(n)) for n, p in rules.items()])
    hit = df.select(spec.key, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check"))
    return _tag(hit, table, spec.key, F.col("check"))


def unique_violation_rows(df: DataFrame, spec: TableSpec, table: str,
                          columns: Sequence[str] | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Every row carrying a repeated non-null key value, not only the extra copies.

    ``repeated`` holds the table's ``repeated_values`` if they are known already.
    """
    columns = list(columns or (spec.key, *spec.alternate_keys))
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value"))
                             for c in columns]))
    rows = df.select(F.col(spec.key), kv.alias("kv")).select(spec.key, "kv.*").where(
        F.col("value").isNotNull())
    dupes = (repeated_values(df, columns) if repeated is None else repeated).select("column_name", "value")
    hit = rows.join(dupes, ["column_name", "value"], "left_semi")
    return _tag(hit, table, spec.key, F.concat(F.lit("unique:"), F.col("column_name")))


def missing_parents(child: DataFrame, ref: Reference, parent: DataFrame, parent_key: str) -> DataFrame:
    """Every value of the reference that no parent has, once."""
    return orphans(child.select(ref.column).distinct(), ref.column, parent, parent_key).select(ref.column)


def reference_violation_rows(child: DataFrame, child_spec: TableSpec, ref: Reference, parent: DataFrame,
                             parent_key: str, missing: DataFrame | None = None) -> DataFrame:
    """Rows that name a missing parent. The missing values are found first, one row each, so
    that a parent shared by many rows is looked up once.

    ``missing`` holds the reference's ``missing_parents`` if they are known already.
    """
    if missing is None:
        missing = missing_parents(child, ref, parent, parent_key)
    hit = child.select(child_spec.key, ref.column).join(missing, ref.column, "left_semi")
    return _tag(hit, ref.child, child_spec.key, f"reference:{ref.column}")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return _union(parts)
