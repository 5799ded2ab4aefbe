"""The lake: append-only bronze batches plus published silver, gold and state snapshots.

Layout under the root::

    bronze/<table>/batch_id=<table>_<yyyyMMdd_HHmmss>/part-*.parquet    append-only
    rewritten/<table>/version-<n>                                       history replaced as a whole
    deleted/<table>/version-<n>                                         keys deleted in the source
    runs/<microseconds>.json                                            finished extract runs
    <layer>/<table>/version-<n>/part-*.parquet + _PUBLISHED             snapshots
    published/<id>                                                      snapshots published together

A bronze table is the union of its landed history (Parquet written before this lake
existed, if any) and the batches appended here. A rewrite (compaction, erasure, an import)
takes the place of all that had landed before it; batches landed since are added. Snapshots are never overwritten in
place: a new version is written next to the old one and becomes visible when its
``_PUBLISHED`` marker appears, so a job may read a table and publish its replacement.
Versions of several tables name one file under ``published`` instead and become visible
together, at the moment that file appears.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.sources import storage
from tierline.sources.tables import empty, read_table
from tierline.specs import BATCH_COLUMN, TABLES

PUBLISHED = "_PUBLISHED"
PREPARED = "_PREPARED"
BATCH_ID = "batch_id"


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _label(table: str, run_ts: datetime) -> str:
    return f"{table}_{run_ts.strftime('%Y%m%d_%H%M%S')}"


@dataclass(frozen=True)
class BatchResult:
    table: str
    label: str
    rows: int
    max_version: datetime | None


class Lake:
    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history.rstrip("/") if history else None
        self._last: dict[tuple[str, str], int] = {}  # number of the version written last, by layer and table
        # Parquet min/max statistics on timestamps need the microsecond encoding.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    # ---- bronze -----------------------------------------------------------------
    def landed_dir(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def _batches(self, table: str) -> list[str]:
        return [n for n in storage.list_names(self.spark, self.landed_dir(table)) if n.startswith(f"{BATCH_ID}=")]

    def _rewritten(self, table: str) -> tuple[str | None, set[str]]:
        """The newest published rewrite and the batches that it replaces."""
        path = self.published_path("rewritten", table)
        return path, set(self.note_of(path).split("\n")) if path else set()

    def bronze(self, table: str) -> DataFrame:
        """Every landed row of ``table``, repeats kept: the history, or what was rewritten last, and later batches.

        Raises if the history lacks the table, or if nothing landed is found although silver
        holds rows: an unreadable table must not pass for an empty one.
        """
        return self._landed(table, self._batches(table))

    def _landed(self, table: str, batches: list[str]) -> DataFrame:
        schema = TABLES[table].bronze_schema()
        rewrite, replaced = self._rewritten(table)
        parts = []
        if rewrite:
            parts.append(self.spark.read.schema(schema).parquet(rewrite))
        elif self.history:
            if not storage.exists(self.spark, f"{self.history}/bronze_{table}.parquet"):
                raise FileNotFoundError(f"no bronze_{table}.parquet in {self.history}")
            parts.append(read_table(self.spark, self.history, f"bronze_{table}", schema))
        landed = self.landed_dir(table)
        later = [f"{landed}/{b}" for b in batches if b not in replaced]
        if later:
            parts.append(self.spark.read.schema(schema).parquet(*later).select(*schema.names))
        if not parts:
            if self.has("silver", table) and not self.read("silver", table).isEmpty():
                raise FileNotFoundError(f"no landed rows of {table!r} under {landed}, though silver has some")
            return empty(self.spark, schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rewrite_bronze(self, changes: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Replace each table's landed history by what its function makes of it, all at one moment.

        Batches that land meanwhile stay as they are and are read along with the new history.
        """
        paths, replaced = [], []
        for table, change in changes.items():
            batches = self._batches(table)
            paths.append(self.write_version("rewritten", table, change(self._landed(table, batches)).select(
                *TABLES[table].bronze_schema().names)))
            replaced += batches
        self.publish(*paths, note="\n".join(replaced))

    def replaced_paths(self, table: str) -> list[str]:
        """Files and folders that ``bronze`` no longer reads, for their owner to delete once no job uses them."""
        path, replaced = self._rewritten(table)
        if not path:
            return []
        older = [p for p in self.published_paths("rewritten", table) if p != path]
        history = [f"{self.history}/bronze_{table}.parquet"] if self.history else []
        return history + [f"{self.landed_dir(table)}/{b}" for b in sorted(replaced) if b] + older

    def record_deletes(self, table: str, keys: DataFrame, run_ts: datetime) -> None:
        """Note keys that the source no longer had at ``run_ts``; silver drops them until they land again."""
        key = TABLES[table].key
        self.publish(self.write_version("deleted", table, keys.select(key, F.lit(run_ts).alias("deleted_since"))))

    def deletes(self, table: str) -> DataFrame | None:
        """``key, deleted_since`` of every deleted key, its last deletion; None if there are none."""
        paths = self.published_paths("deleted", table)
        if not paths:
            return None
        key = TABLES[table].key
        return self.spark.read.schema(f"{key} long, deleted_since timestamp").parquet(*paths).groupBy(key).agg(
            F.max("deleted_since").alias("deleted_since"))

    def append_batch(self, table: str, batch: DataFrame, run_ts: datetime) -> BatchResult:
        """Append one batch under its label; count and greatest version come from the write.

        An empty batch creates no batch directory. Spark names every file uniquely, so a
        second run within the same second adds files instead of replacing the first.
        Rows are sorted by version within each file (oldest first), which keeps the
        Parquet min/max statistics on ``updated_at`` tight for later cursor filters.
        """
        spec = TABLES[table]
        label = _label(table, run_ts)
        if f"{BATCH_ID}={label}" in self._rewritten(table)[1]:
            raise ValueError(f"batch {label} has been rewritten; land new rows under a later time")
        obs = Observation(f"batch_{table}_{uuid.uuid4().hex[:8]}")
        (batch.select(*spec.bronze_schema().names)
         .sortWithinPartitions(spec.version, spec.key)
         .withColumn(BATCH_ID, F.lit(label))
         .observe(obs, F.count(F.lit(1)).alias("rows"),
                  F.max(spec.version).alias("max_version"))
         .write.mode("append").partitionBy(BATCH_ID).parquet(self.landed_dir(table)))
        got = obs.get
        return BatchResult(table, label, int(got["rows"]), got["max_version"])

    def batch(self, table: str, label: str) -> DataFrame:
        """One landed batch, read back by partition pruning on its label."""
        schema = TABLES[table].bronze_schema()
        return (self.spark.read.parquet(self.landed_dir(table))
                .where(F.col(BATCH_ID) == label).select(*schema.names))

    # ---- runs -------------------------------------------------------------------
    @property
    def runs_dir(self) -> str:
        """The log of finished runs: a small file ``{"run": <microseconds>}`` for each."""
        return f"{self.root}/runs"

    def finish_run(self, *run_ts: datetime) -> None:
        """Log that every batch of the run, or of several runs, has landed, so that streams may take it.

        Runs finish in order of their times: streams apply each run after all earlier ones,
        so a run that is not newer than the last finished one is refused.
        """
        newest = max(self.finished_runs(), default=None)
        for at in run_ts:
            run = (at.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)
            if newest is not None and run <= newest:
                raise ValueError(f"run {at} is not newer than the last finished run")
            storage.touch(self.spark, f"{self.runs_dir}/{run:020d}.json", f'{{"run": {run}}}')
            newest = run

    def finished_runs(self) -> list[int]:
        """The times of all finished runs in microseconds, oldest first."""
        return sorted(int(n.split(".")[0]) for n in storage.list_names(self.spark, self.runs_dir))

    def landed_path(self, table: str, run: int) -> str | None:
        """The folder with the batch that the run at ``run`` microseconds landed in ``table``; None without one."""
        path = f"{self.landed_dir(table)}/{BATCH_ID}={_label(table, EPOCH + timedelta(microseconds=run))}"
        return path if storage.exists(self.spark, path) else None

    def landed_in(self, table: str, run: int) -> DataFrame | None:
        """All rows that the run at ``run`` microseconds landed in ``table``; None without any."""
        path = self.landed_path(table, run)
        if path is None:
            return None
        rows = self.spark.read.schema(TABLES[table].bronze_schema()).parquet(path)
        return rows.where(F.col(BATCH_COLUMN) == F.timestamp_micros(F.lit(run)))

    # ---- snapshots ----------------------------------------------------------------
    def _table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _versions(self, layer: str, table: str) -> list[str]:
        return [n for n in storage.list_names(self.spark, self._table_dir(layer, table))
                if n.startswith("version-")]

    def write_version(self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a new, not yet visible version of a snapshot; returns its path."""
        n = self._last.get((layer, table))
        if n is None:
            n = max((int(v.split("-")[1]) for v in self._versions(layer, table)), default=0)
        # Later versions are looked for from the last one known: listing all would take longer with each.
        while storage.exists(self.spark, path := f"{self._table_dir(layer, table)}/version-{n + 1:08d}"):
            n += 1
        self._last[layer, table] = n + 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def publish(self, *paths: str, note: str = "") -> None:
        """Make written versions visible, all at the same moment; ``note`` is kept with each."""
        if len(paths) == 1:
            storage.touch(self.spark, f"{paths[0]}/{PUBLISHED}", note)
        elif paths:
            name = uuid.uuid4().hex
            for p in paths:
                storage.touch(self.spark, f"{p}/{PREPARED}", f"{name}\n{note}")
            storage.touch(self.spark, f"{self.root}/published/{name}")

    def _is_published(self, path: str) -> bool:
        if storage.exists(self.spark, f"{path}/{PUBLISHED}"):
            return True
        if not storage.exists(self.spark, f"{path}/{PREPARED}"):
            return False
        name = storage.read_text(self.spark, f"{path}/{PREPARED}").partition("\n")[0]
        return storage.exists(self.spark, f"{self.root}/published/{name}")

    def published_note(self, layer: str, table: str) -> str | None:
        """The note of the newest published version, or None when nothing is published."""
        path = self.published_path(layer, table)
        return self.note_of(path) if path else None

    def note_of(self, path: str) -> str:
        """The note kept with one published version."""
        if storage.exists(self.spark, f"{path}/{PUBLISHED}"):
            return storage.read_text(self.spark, f"{path}/{PUBLISHED}")
        return storage.read_text(self.spark, f"{path}/{PREPARED}").partition("\n")[2]

    def published_paths(self, layer: str, table: str) -> list[str]:
        """Every published version, oldest first (for append-only tables)."""
        base = self._table_dir(layer, table)
        return [f"{base}/{v}" for v in self._versions(layer, table)
                if self._is_published(f"{base}/{v}")]

    def write_snapshot(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write and publish a snapshot in full, then read it back."""
        path = self.write_version(layer, table, df)
        self.publish(path)
        return self.spark.read.parquet(path)

    def published_path(self, layer: str, table: str) -> str | None:
        for v in reversed(self._versions(layer, table)):
            p = f"{self._table_dir(layer, table)}/{v}"
            if self._is_published(p):
                return p
        return None

    def has(self, layer: str, table: str) -> bool:
        return self.published_path(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.published_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"no published {layer} table {table!r} under {self.root}")
        return self.spark.read.parquet(path)

    # ---- state ----------------------------------------------------------------
    def cursors(self) -> DataFrame:
        """The extract cursor table: the published state, else the history's, else empty."""
        spec = TABLES["etl_watermarks"]
        if self.has("state", "etl_watermarks"):
            return self.read("state", "etl_watermarks")
        if self.history and storage.exists(self.spark, f"{self.history}/etl_watermarks.parquet"):
            return read_table(self.spark, self.history, "etl_watermarks", spec.schema)
        return empty(self.spark, spec.schema)

    def given(self, name: str) -> DataFrame:
        """A table of the history folder that is not a changelog (categories, suppliers)."""
        if self.has("silver", name):
            return self.read("silver", name)
        return read_table(self.spark, self.history, name, TABLES[name].schema)
