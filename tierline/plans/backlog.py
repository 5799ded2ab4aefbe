"""References whose parent row has not landed yet, followed from run to run.

A day's batches may bring an order line before its order. Such references wait in a table of
their own. A run checks the rows that landed since the last one and those still waiting, not
the whole history, and appends a line per day and reference to the backlog.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.expressions import utc_date
from tierline.operators.signed import known_periods
from tierline.plans.common import fresh_lake
from tierline.sources.lake import Lake
from tierline.sources.tables import empty
from tierline.specs import BATCH_COLUMN, LANDED_TABLES, REFERENCES, TABLES

LANDED_REFERENCES = tuple(r for r in REFERENCES if r.child in LANDED_TABLES and r.parent in LANDED_TABLES)

WAITING_SCHEMA = ("child_table string, column_name string, parent_table string, child_key long, reference long, "
                  "since date, settled_on date")
BACKLOG_SCHEMA = "day date, child_table string, column_name string, waiting long, opened long, settled long"


def waiting_periods(references: DataFrame, parents: DataFrame) -> DataFrame:
    """When each reference waited: from the day it was known until its parent landed or its row changed.

    ``references`` holds ``since`` and ``settled_on``, the days between which a row named its
    parent; ``parents`` the day on which each ``parent_table`` and ``reference`` first landed.
    """
    end = F.least("settled_on", "_landed")  # null only if both are
    return references.join(parents, ["parent_table", "reference"], "left").withColumn("settled_on", end).where(
        F.col("settled_on").isNull() | (F.col("since") < F.col("settled_on"))).select(*empty(
            references.sparkSession, WAITING_SCHEMA).columns)


def follow_references(lake: Lake, through: date) -> None:
    """Check what landed up to ``through`` since the last run, and append those days to the backlog.

    The waiting references and the backlog appear together, so a run that breaks off is simply
    repeated; a repeated run for a day finds it covered and adds nothing.
    """
    done = lake.published_note("gold", "reference_backlog")
    if done and through.isoformat() <= done:
        return
    day = utc_date(BATCH_COLUMN)
    new = day > F.lit(done).cast("date") if done else F.lit(True)
    landed = {t: lake.bronze(t).where(day <= F.lit(through)) for t in LANDED_TABLES}

    def references_of(child: str) -> DataFrame:
        key, rows = TABLES[child].key, landed[child]
        if done:  # every version of a row counts, as a late one never replaces a newer one
            rows = rows.join(rows.where(new).select(key).distinct(), key, "left_semi")
        own = [r for r in LANDED_REFERENCES if r.child == child]
        each = F.inline(F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent_table"),
                                           F.col(r.column).cast("long").alias("reference")) for r in own]))
        return known_periods(rows, key, [r.column for r in own]).select(
            F.lit(child).alias("child_table"), F.col(key).cast("long").alias("child_key"),
            F.col("_from").alias("since"), F.col("_until").alias("settled_on"), each).where("reference IS NOT NULL")

    children = sorted({r.child for r in LANDED_REFERENCES})
    references = reduce(DataFrame.unionByName, map(references_of, children))
    before = empty(lake.spark, WAITING_SCHEMA)
    if done:
        before = lake.read("state", "waiting_references").where("settled_on IS NULL")
        touched = reduce(DataFrame.unionByName, [landed[c].where(new).select(
            F.lit(c).alias("child_table"), F.col(TABLES[c].key).cast("long").alias("child_key")) for c in children])
        references = references.unionByName(before.join(touched, ["child_table", "child_key"], "left_anti"))
    parents = reduce(DataFrame.unionByName, [landed[p].select(
        F.lit(p).alias("parent_table"), F.col(TABLES[p].key).cast("long").alias("reference"), day.alias("_landed"))
        for p in sorted({r.parent for r in LANDED_REFERENCES})])
    if done:
        parents = parents.join(references.select("parent_table", "reference").distinct(), ["parent_table", "reference"], "left_semi")
    parents = parents.groupBy("parent_table", "reference").agg(F.min("_landed").alias("_landed"))
    state = lake.write_version("state", "waiting_references", waiting_periods(references, parents))

    # A row that goes on waiting, for another parent, neither settles nor opens.
    turns = lake.spark.read.schema(WAITING_SCHEMA).parquet(state).select("child_table", "column_name", "child_key", F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("turn")), F.struct(F.col("settled_on").alias("day"), F.lit(-1).alias("turn")))))
    counts = turns.where("day IS NOT NULL").groupBy("child_table", "column_name", "day", "child_key").agg(F.sum("turn").alias("turn")).groupBy(
        "child_table", "column_name", "day").agg(F.count_if(F.col("turn") > 0).alias("opened"), F.count_if(F.col("turn") < 0).alias("settled"))
    days = reduce(DataFrame.union, [landed[t].where(new).select(day.alias("day")).distinct() for t in LANDED_TABLES]).distinct()
    lines = days.select("day", F.inline(F.array(*[F.struct(F.lit(r.child).alias("child_table"), F.lit(r.column).alias("column_name"))
                                                  for r in LANDED_REFERENCES])))
    names = ["child_table", "column_name"]
    carried = before.groupBy(*names).agg(F.count(F.lit(1)).alias("_carried"))
    so_far = Window.partitionBy(*names).orderBy("day")  # a row for each day
    opened, settled = (F.coalesce(c, F.lit(0)) for c in ("opened", "settled"))
    backlog = lines.join(counts, [*names, "day"], "left").join(carried, names, "left").select(
        "day", *names, (F.coalesce("_carried", F.lit(0)) + F.sum(opened - settled).over(so_far)).alias("waiting"),
        opened.alias("opened"), settled.alias("settled"))
    lake.publish(state, lake.write_version("gold", "reference_backlog", backlog), note=through.isoformat())


def read_backlog(lake: Lake) -> DataFrame:
    """Every line appended so far."""
    paths = lake.published_paths("gold", "reference_backlog")
    return lake.spark.read.schema(BACKLOG_SCHEMA).parquet(*paths) if paths else empty(lake.spark, BACKLOG_SCHEMA)


def reference_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting, newly waiting and settled references per day: the history in one run, then its last day."""
    lake = fresh_lake(spark, folder)
    last = reduce(DataFrame.union, [lake.bronze(t).select(BATCH_COLUMN) for t in LANDED_TABLES]).agg(F.max(utc_date(BATCH_COLUMN))).first()[0]
    if last:
        follow_references(lake, last - timedelta(days=1))
        follow_references(lake, last)
    return read_backlog(lake)


def _waiting_sql(child: str, column: str, parent: str) -> str:
    return f"""SELECT n, '{child}' AS child_table, '{column}' AS column_name, k FROM (
    SELECT n, day, {TABLES[child].key} AS k, arg_max(struct_pack(r := {column}), struct_pack(u := updated_at, e := extracted_at)).r AS r
    FROM days JOIN bronze_{child} ON (extracted_at AT TIME ZONE 'UTC')::DATE <= day GROUP BY ALL) c
  LEFT JOIN (SELECT {TABLES[parent].key} AS p, MIN((extracted_at AT TIME ZONE 'UTC')::DATE) AS landed FROM bronze_{parent} GROUP BY 1) ON p = r
  WHERE r IS NOT NULL AND (landed IS NULL OR landed > day)"""


REFERENCE_BACKLOG_SQL = f"""
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (
       {" UNION ".join(f"SELECT (extracted_at AT TIME ZONE 'UTC')::DATE AS day FROM bronze_{t}" for t in LANDED_TABLES)})),
w AS ({" UNION ALL ".join(_waiting_sql(r.child, r.column, r.parent) for r in LANDED_REFERENCES)}),
t AS (SELECT COALESCE(a.n, b.n + 1) AS n, COALESCE(a.child_table, b.child_table) AS child_table,
             COALESCE(a.column_name, b.column_name) AS column_name, a.n IS NOT NULL AS now, b.n IS NOT NULL AS before
      FROM w a FULL JOIN w b ON a.n = b.n + 1 AND a.child_table = b.child_table AND a.column_name = b.column_name AND a.k = b.k)
SELECT day, r.child_table, r.column_name, COUNT(*) FILTER (now) AS waiting, COUNT(*) FILTER (now AND NOT before) AS opened,
       COUNT(*) FILTER (before AND NOT now) AS settled
FROM days CROSS JOIN (VALUES {", ".join(f"('{r.child}', '{r.column}')" for r in LANDED_REFERENCES)}) r(child_table, column_name)
LEFT JOIN t ON t.n = days.n AND t.child_table = r.child_table AND t.column_name = r.column_name
GROUP BY ALL
"""
