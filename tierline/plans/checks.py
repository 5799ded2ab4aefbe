"""Quality jobs over the shop tables: the orders gate, column, key and reference checks,
schema conformance, offending rows and the orders quarantine."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import quality as Q
from tierline.plans.common import current, current_sql, fresh_lake
from tierline.plans.silver import rebuild_silver
from tierline.sources import tables
from tierline.specs import LANDED_TABLES, REFERENCES, TABLES, TableSpec

CHECKED_TABLES = LANDED_TABLES + ("categories", "suppliers")


def checked_columns(table: str) -> list[str]:
    """Columns the key, range, allowed-value and reference checks read from ``table``."""
    spec = TABLES[table]
    cols = [spec.key, *spec.alternate_keys, *spec.bounds, *spec.allowed]
    cols += [r.column for r in REFERENCES if r.child == table]
    return list(dict.fromkeys(cols))


def checked_inputs(spark: SparkSession, folder: str, materialize: bool = False
                   ) -> dict[str, DataFrame]:
    """Current rows of the eight landed tables, and categories and suppliers as given.

    With ``materialize`` the current rows are written once per table (concurrently),
    narrowed to the columns any check reads, for checks that use a table several times:
    every use then scans that narrow copy instead of repeating the latest-per-key shuffle.
    """
    if materialize:
        lake = fresh_lake(spark, folder)

        def narrow(t: str) -> DataFrame:
            cols = checked_columns(t)
            path = lake.write_version("work", t, current(spark, folder, t).select(*cols))
            lake.publish(path)
            return spark.read.parquet(path)

        with ThreadPoolExecutor(max_workers=4) as pool:
            inputs = dict(zip(LANDED_TABLES, pool.map(narrow, LANDED_TABLES)))
    else:
        inputs = {t: current(spark, folder, t) for t in LANDED_TABLES}
    inputs["categories"] = tables.given(spark, folder, "categories")
    inputs["suppliers"] = tables.given(spark, folder, "suppliers")
    return inputs


def orders_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Key checks on freshly rebuilt silver orders; raises when a check fails."""
    lake = fresh_lake(spark, folder)
    rebuild_silver(lake, "orders")
    report = Q.check_key_gate(lake.read("silver", "orders"), "orders", "order_id")
    rows = Q.quality_gate(report)
    return spark.createDataFrame(rows, report.schema)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every declared required column, one pass per table."""
    inputs = checked_inputs(spark, folder)
    return Q.union_all(Q.check_required(inputs[t], TABLES[t], t) for t in CHECKED_TABLES)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of primary and alternate keys; nulls may repeat."""
    inputs = checked_inputs(spark, folder)
    return Q.union_all(Q.check_unique(inputs[t], TABLES[t], t) for t in CHECKED_TABLES)


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Money, stock, quantity and rating bounds; null passes."""
    inputs = checked_inputs(spark, folder)
    return Q.union_all(Q.check_range(inputs[t], TABLES[t], t)
                       for t in CHECKED_TABLES if TABLES[t].bounds)


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status and method columns against their declared values, matched exactly."""
    inputs = checked_inputs(spark, folder)
    return Q.union_all(Q.check_allowed_values(inputs[t], TABLES[t], t)
                       for t in CHECKED_TABLES if TABLES[t].allowed)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts of the eleven declared references; null passes."""
    inputs = checked_inputs(spark, folder, materialize=True)
    return Q.union_all(Q.check_foreign_key(inputs[r.child], r, inputs[r.parent],
                                           TABLES[r.parent].key) for r in REFERENCES)


def conform_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value and over-long count of every length-limited column, over raw rows."""
    parts = []
    for t in LANDED_TABLES:
        parts.append(Q.length_report(tables.bronze(spark, folder, t), TABLES[t], f"bronze_{t}"))
    for t in ("categories", "suppliers", "etl_watermarks"):
        parts.append(Q.length_report(tables.given(spark, folder, t), TABLES[t], t))
    return Q.union_all(parts)


def constraint_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per offending row and check, for key, range, allowed and reference rules.

    Repeated and missing values are written first. Spark then knows how few they are when it
    plans the search for their rows, and does not sort whole tables for it.
    """
    inputs = checked_inputs(spark, folder, materialize=True)
    lake = fresh_lake(spark, folder)
    repeated = lake.write_snapshot("work", "repeated_values", Q.union_all(
        Q.repeated_values(inputs[t], (TABLES[t].key, *TABLES[t].alternate_keys)).withColumn("table_name", F.lit(t))
        for t in CHECKED_TABLES))
    missing = lake.write_snapshot("work", "missing_parents", Q.union_all(
        Q.missing_parents(inputs[r.child], r, inputs[r.parent], TABLES[r.parent].key).select(
            F.lit(r.child).alias("table_name"), F.lit(r.column).alias("column_name"), F.col(r.column).alias("value"))
        for r in REFERENCES))
    parts = [Q.unique_violation_rows(inputs[t], TABLES[t], t, repeated=repeated.where(F.col("table_name") == t))
             for t in CHECKED_TABLES]
    for t in CHECKED_TABLES:
        rows = Q.rule_violation_rows(inputs[t], TABLES[t], t)
        if rows is not None:
            parts.append(rows)
    for r in REFERENCES:
        named = missing.where((F.col("table_name") == r.child) & (F.col("column_name") == r.column))
        parts.append(Q.reference_violation_rows(inputs[r.child], TABLES[r.child], r, inputs[r.parent], TABLES[r.parent].key,
                                                named.select(F.col("value").alias(r.column))))
    return Q.union_all(parts)


# ---- quarantine ----------------------------------------------------------------

def order_rule_breaks(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with ``reasons``: the broken rule names, ascending, each once.

    Item totals are summed per order before they meet the orders, and known customers
    are reduced to their keys, so neither join carries more than one row per key.
    """
    spec = TABLES["orders"]
    totals = items.groupBy("order_id").agg(F.sum("total_price").alias("_line_total"))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    joined = orders.join(totals, "order_id", "left").join(known, "customer_id", "left")
    rules = {
        "bad_status": Q.allowed_predicate("order_status", spec.allowed["order_status"]),
        "negative_amount": (F.col("total_amount") < 0) | (F.col("discount_amount") < 0)
        | (F.col("tax_amount") < 0),
        "unknown_customer": F.col("_known").isNull(),
        "total_mismatch": F.col("_line_total").isNull()
        | (F.col("total_amount") != F.col("_line_total")),
    }
    names = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in sorted(rules.items())])
    reasons = F.filter(names, lambda x: x.isNotNull())
    return joined.select(*spec.columns, reasons.alias("reasons"))


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split current orders into clean and quarantined tables; return the quarantined keys."""
    flagged = order_rule_breaks(current(spark, folder, "orders"),
                                current(spark, folder, "order_items"),
                                current(spark, folder, "customers"))
    lake = fresh_lake(spark, folder)
    # One pass marks every order; both tables are written from that marked copy.
    marked_path = lake.write_version("work", "orders_marked", flagged)
    marked = spark.read.parquet(marked_path)
    bad = F.size("reasons") > 0
    clean = lake.write_version("silver", "orders_clean", marked.where(~bad).drop("reasons"))
    held = lake.write_version("silver", "orders_quarantine", marked.where(bad))
    lake.publish(clean, held)
    return lake.read("silver", "orders_quarantine").select("order_id", "reasons")


# ---- DuckDB oracles ------------------------------------------------------------

def _inputs_sql(t: str) -> str:
    return current_sql(t) if t in LANDED_TABLES else t


def _required_sql(t: str, spec: TableSpec) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {_inputs_sql(t)} x"
        for c in spec.required)


CHECK_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    _required_sql(t, TABLES[t]) for t in CHECKED_TABLES)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(COUNT({c}) - COUNT(DISTINCT {c}))::BIGINT AS violations, "
    f"COUNT({c}) = COUNT(DISTINCT {c}) AS passed FROM {_inputs_sql(t)} x"
    for t in CHECKED_TABLES for c in (TABLES[t].key, *TABLES[t].alternate_keys))


def _bound_sql(c: str, b: tuple) -> str:
    low, high, inclusive = b
    parts = []
    if low is not None:
        parts.append(f"{c} {'>=' if inclusive else '>'} {low}")
    if high is not None:
        parts.append(f"{c} <= {high}")
    return f"{c} IS NOT NULL AND NOT ({' AND '.join(parts)})"


CHECK_VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {_bound_sql(c, b)})::BIGINT AS violations, "
    f"COUNT(*) FILTER (WHERE {_bound_sql(c, b)}) = 0 AS passed FROM {_inputs_sql(t)} x"
    for t in CHECKED_TABLES for c, b in TABLES[t].bounds.items())


def _in_sql(c: str, values) -> str:
    return f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)})"


CHECK_ALLOWED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {_in_sql(c, v)})::BIGINT AS violations, "
    f"COUNT(*) FILTER (WHERE {_in_sql(c, v)}) = 0 AS passed FROM {_inputs_sql(t)} x"
    for t in CHECKED_TABLES for c, v in TABLES[t].allowed.items())

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{r.child}' AS child_table, '{r.column}' AS column_name, "
    f"'{r.parent}' AS parent_table, COUNT(*)::BIGINT AS violations, COUNT(*) = 0 AS passed "
    f"FROM {_inputs_sql(r.child)} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {_inputs_sql(r.parent)} p WHERE p.{TABLES[r.parent].key} = c.{r.column})"
    for r in REFERENCES)

CONFORM_SCHEMA_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, {n}::INTEGER AS max_length, "
    f"MAX(length({c}))::INTEGER AS longest, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n})::BIGINT AS violations, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) = 0 AS passed FROM {name}"
    for name, t in ([(f"bronze_{t}", t) for t in LANDED_TABLES]
                    + [(t, t) for t in ("categories", "suppliers", "etl_watermarks")])
    for c, n in TABLES[t].limits.items())


def _violation_rows_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        s, src = TABLES[t], _inputs_sql(t)
        for c in (s.key, *s.alternate_keys):
            parts.append(
                f"SELECT '{t}' AS table_name, {s.key}::BIGINT AS key_value, 'unique:{c}' AS check_name "
                f"FROM {src} x WHERE {c} IN (SELECT {c} FROM {src} y WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING COUNT(*) > 1)")
        for c, b in s.bounds.items():
            parts.append(f"SELECT '{t}', {s.key}::BIGINT, 'range:{c}' FROM {src} x "
                         f"WHERE {_bound_sql(c, b)}")
        for c, v in s.allowed.items():
            parts.append(f"SELECT '{t}', {s.key}::BIGINT, 'allowed:{c}' FROM {src} x "
                         f"WHERE {_in_sql(c, v)}")
    for r in REFERENCES:
        ck = TABLES[r.child].key
        parts.append(
            f"SELECT '{r.child}', c.{ck}::BIGINT, 'reference:{r.column}' FROM {_inputs_sql(r.child)} c "
            f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_inputs_sql(r.parent)} p "
            f"WHERE p.{TABLES[r.parent].key} = c.{r.column})")
    return " UNION ALL ".join(parts)


CONSTRAINT_VIOLATION_ROWS_SQL = _violation_rows_sql()

ORDERS_QUALITY_GATE_SQL = f"""
SELECT 'orders' AS table_name, 'key_not_null' AS check_name,
       COUNT(*) FILTER (WHERE order_id IS NULL)::BIGINT AS violations,
       COUNT(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM {current_sql('orders')} a
UNION ALL
SELECT 'orders', 'key_unique', (COUNT(*) - COUNT(DISTINCT order_id)
       - MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       COUNT(*) - COUNT(DISTINCT order_id) - MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) = 0
FROM {current_sql('orders')} b
"""

QUARANTINE_ORDERS_SQL = f"""
WITH o AS {current_sql('orders')}, i AS {current_sql('order_items')},
     c AS {current_sql('customers')},
t AS (SELECT order_id, SUM(total_price) AS line_total FROM i GROUP BY order_id),
r AS (
  SELECT o.order_id, list_filter([
    CASE WHEN o.order_status NOT IN ('PENDING','PROCESSING','SHIPPED','DELIVERED','CANCELLED','RETURNED') THEN 'bad_status' END,
    CASE WHEN o.total_amount < 0 OR o.discount_amount < 0 OR o.tax_amount < 0 THEN 'negative_amount' END,
    CASE WHEN t.line_total IS NULL OR t.line_total <> o.total_amount THEN 'total_mismatch' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM o LEFT JOIN t ON t.order_id = o.order_id)
SELECT order_id, reasons FROM r WHERE len(reasons) > 0
"""
