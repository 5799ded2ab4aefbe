"""Incremental extract: rows changed since a stored cursor land as one bronze batch.

The cursor protocol, per table:

1. look the cursor up in the state table (1970-01-01 UTC when absent: a full load);
2. keep source rows with ``updated_at >= cursor - lookback`` (inclusive, no upper bound,
   so rows at the boundary are landed again and silver removes the repeats);
3. cast to the declared schema and append the rows as one batch; the row count and the
   greatest version are observed on the rows actually written, never on a second scan
   of a live source that may have changed in between;
4. only then publish a new state with the cursor at the greater of old and new, and
   ``last_run`` at the run time (one state write for all tables of a run). An empty batch writes nothing and changes no state;
   a failed write leaves the cursor where it was, so a rerun repeats rows, losing none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators.quality import conform
from tierline.operators.ranges import balanced_cuts, range_number, range_predicates
from tierline.sources.lake import Lake
from tierline.specs import BATCH_COLUMN, TABLES

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

OUTCOME_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("watermark", T.TimestampType()), T.StructField("status", T.StringType())])


@dataclass(frozen=True)
class ExtractOutcome:
    table_name: str
    rows: int
    watermark: datetime | None
    status: str
    label: str | None = None
    error: str | None = None


class ExtractFailed(RuntimeError):
    def __init__(self, outcomes: list[ExtractOutcome]):
        bad = [o.table_name for o in outcomes if o.status != "OK"]
        causes = "; ".join(f"{o.table_name}: {o.error}" for o in outcomes if o.error)
        super().__init__(f"extract failed for {bad}: {causes}")
        self.outcomes = outcomes


def _utc(ts: datetime) -> datetime:
    """An aware UTC datetime; naive values are local time, as PySpark returns them."""
    return ts.astimezone(timezone.utc)


def lookup_cursor(state: DataFrame, table: str) -> datetime | None:
    """The stored cursor of ``table``, or None when the state has no row for it."""
    row = state.where(F.col("table_name") == F.lit(table)).agg(
        F.max("watermark_value").alias("w")).first()
    return _utc(row["w"]) if row and row["w"] is not None else None


def filter_changed_since(df: DataFrame, cursor: datetime,
                         lookback: timedelta = timedelta(0), version: str = "updated_at") -> DataFrame:
    """Rows whose version is at or after ``cursor - lookback``; pushed down to the scan."""
    return df.where(F.col(version) >= F.lit(_utc(cursor) - lookback))


def advance_cursor(lake: Lake, table: str, watermark: datetime, run_ts: datetime) -> None:
    """Publish a new state in which ``table``'s cursor is ``watermark`` and last run ``run_ts``."""
    advance_cursors(lake, {table: (watermark, run_ts)})


def advance_cursors(lake: Lake, moves: Mapping[str, tuple[datetime, datetime]]) -> None:
    """Publish one new state with the given tables' cursors and last runs replaced.

    The state holds one row per table, so it is small; the rest of its rows are kept.
    """
    if not moves:
        return
    spark = lake.spark
    schema = TABLES["etl_watermarks"].schema
    old = lake.cursors()
    new_rows = spark.createDataFrame(
        [(t, _utc(w), _utc(r)) for t, (w, r) in moves.items()], schema)
    state = old.where(~F.col("table_name").isin(*moves)).unionByName(new_rows)
    lake.write_snapshot("state", "etl_watermarks", state.coalesce(1))


def extract_table(lake: Lake, table: str, source: DataFrame, run_ts: datetime,
                  lookback: timedelta = timedelta(0), advance: bool = True) -> ExtractOutcome:
    """Land the rows of ``source`` changed since ``table``'s cursor as one new batch.

    With ``advance`` the cursor is published right after the batch; otherwise the caller
    publishes it (``extract_tables`` publishes all advanced cursors in one state write).
    """
    spec = TABLES[table]
    run_ts = _utc(run_ts)
    stored = lookup_cursor(lake.cursors(), table)
    cursor = stored or EPOCH
    batch = (filter_changed_since(conform(source, spec, strict=True), cursor, lookback, spec.version)
             .select(*spec.columns).withColumn(BATCH_COLUMN, F.lit(run_ts)))
    written = lake.append_batch(table, batch, run_ts)
    if written.rows == 0:
        return ExtractOutcome(table, 0, cursor, "OK", None)
    watermark = max(cursor, _utc(written.max_version))
    if advance:
        advance_cursor(lake, table, watermark, run_ts)
    return ExtractOutcome(table, written.rows, watermark, "OK", written.label)


def extract_tables(lake: Lake, sources: Mapping[str, DataFrame | Callable[[], DataFrame]], run_ts: datetime,
                   lookback: timedelta = timedelta(0), raise_on_failure: bool = True,
                   parallelism: int = 4) -> list[ExtractOutcome]:
    """Extract each table with its own cursor; a failing table does not stop the others.

    A source may be a function that opens it: then a source that cannot be opened fails its
    own table alone. A value that the declared type cannot hold fails its table too, and the
    cursor stays, so that the rows come again. Each failure's cause is kept with its outcome.

    Tables are independent Spark jobs, so up to ``parallelism`` of them are submitted at
    once from driver threads and share the executors. Once every table was tried, the run
    is logged as finished, which lets streams take its batches, and the cursors of the
    tables whose batch was written are published in one state write (a crash before it
    only repeats those rows on the next run). Raises ``ExtractFailed`` after that if any
    table failed. A run that lands nothing is not logged.
    """
    def one(item: tuple[str, DataFrame | Callable[[], DataFrame]]) -> ExtractOutcome:
        table, source = item
        try:
            return extract_table(lake, table, source() if callable(source) else source, run_ts, lookback, advance=False)
        except Exception as cause:  # reported per table; raised once all tables were tried
            old = lookup_cursor(lake.cursors(), table)
            return ExtractOutcome(table, 0, old or EPOCH, "FAILED", error=(str(cause) or repr(cause))[:500])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(one, sources.items()))
    if any(o.rows for o in outcomes):
        lake.finish_run(run_ts)
    advance_cursors(lake, {o.table_name: (o.watermark, run_ts) for o in outcomes
                           if o.status == "OK" and o.rows > 0})
    if raise_on_failure and any(o.status != "OK" for o in outcomes):
        raise ExtractFailed(outcomes)
    return outcomes


def load_in_parts(lake: Lake, table: str, keys: DataFrame, read: Callable[[list[str]], DataFrame], run_ts: datetime,
                  parts: int = 16) -> DataFrame:
    """Load a whole source table in up to ``parts`` key ranges of about equal size, as one batch.

    ``read`` gets one SQL condition per range and returns all their rows, as ``spark.read.jdbc``
    does with its ``predicates``; ``keys`` holds the table's keys, or a sample. The batch
    appears once all parts are written, and only then does the cursor advance. Returns
    ``part, first_key, last_key, rows`` of every range that has rows.
    """
    spec = TABLES[table]
    run_ts = _utc(run_ts)
    cuts = balanced_cuts(keys, spec.key, parts)
    source = conform(read(range_predicates(spec.key, cuts)), spec, strict=True)
    written = lake.append_batch(table, source.select(*spec.columns).withColumn(BATCH_COLUMN, F.lit(run_ts)), run_ts)
    if written.rows:
        advance_cursor(lake, table, max(_utc(written.max_version), lookup_cursor(lake.cursors(), table) or EPOCH), run_ts)
    loaded = lake.batch(table, written.label) if written.rows else lake.bronze(table).where("false")
    sizes = loaded.groupBy(range_number(spec.key, cuts).alias("_range")).agg(
        F.min(spec.key).alias("first_key"), F.max(spec.key).alias("last_key"), F.count(F.lit(1)).alias("rows"))
    return sizes.select(F.row_number().over(Window.orderBy("_range")).alias("part"), "first_key", "last_key", "rows")  # a row per part


def outcome_frame(lake: Lake, outcomes: list[ExtractOutcome]) -> DataFrame:
    return lake.spark.createDataFrame(
        [(o.table_name, o.rows, o.watermark, o.status) for o in outcomes], OUTCOME_SCHEMA)


def attempt_frame(lake: Lake, attempt: int, outcomes: list[ExtractOutcome]) -> DataFrame:
    """The log of one attempt: its number and each table's outcome with the cause of a failure."""
    schema = T.StructType([T.StructField("attempt", T.IntegerType()), *OUTCOME_SCHEMA, T.StructField("cause", T.StringType())])
    return lake.spark.createDataFrame(
        [(attempt, o.table_name, o.rows, o.watermark, o.status, o.error) for o in outcomes], schema)
