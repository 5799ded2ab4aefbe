"""Deleting rows across linked tables: deletes travel down the references, refusals travel up.

A row goes if it was requested, or if a row that it belongs to goes (``cascade``). A row stays
if any row that stays refers to it, and then everything that would have gone with it stays too,
and may in turn keep others. The rounds are joins over the references of affected rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import new_work_dir

NODE, CHILD, PARENT = ["table_name", "key_value"], ["child_table", "child_key"], ["parent_table", "parent_key"]


def _as(nodes: DataFrame, names: list[str]) -> DataFrame:
    return nodes.select(*(F.col(a).alias(b) for a, b in zip(NODE, names)))


def _nodes(links: DataFrame, names: list[str]) -> DataFrame:
    return links.select(*(F.col(a).alias(b) for a, b in zip(names, NODE))).distinct()


def plan_deletes(requested: DataFrame, links: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What goes when the ``requested`` rows are deleted, and what keeps the others.

    Rows are named by ``table_name, key_value``. ``links`` has a row per reference:
    ``child_table, child_key, parent_table, parent_key`` and ``cascade``, whether the child goes
    with its parent. ``kept`` rows never go. Returns all rows that go, and per refused requested
    row ``blocked_by``, the tables whose rows keep it, in order and joined by commas.
    """
    spark, steps = requested.sparkSession, count()
    work = new_work_dir(spark, "purge")

    def written(df: DataFrame) -> DataFrame:
        """Cut the lineage. Unlike a checkpoint, files tell Spark their size and are read by column."""
        path = f"{work}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    requested, kept, links = written(requested.distinct()), written(kept.distinct()), written(links)
    going = layer = written(requested.join(kept, NODE, "left_anti"))
    while not layer.isEmpty():
        below = _nodes(links.where("cascade").join(_as(layer, PARENT), PARENT, "left_semi"), CHILD)
        layer = written(below.join(kept, NODE, "left_anti").join(going, NODE, "left_anti"))
        going = going.unionByName(layer)
    going = written(going)
    near = written(links.join(_as(going.unionByName(requested).distinct(), PARENT), PARENT, "left_semi"))
    refused, left = kept, going.count()
    while True:
        held = near.join(_as(going, PARENT), PARENT, "left_semi").join(_as(going, CHILD), CHILD, "left_anti")
        blocked = written(_nodes(held, PARENT))
        refused = refused.unionByName(blocked)
        going = going.join(blocked, NODE, "left_anti")
        # What no longer has a parent that goes stays, unless it was requested itself.
        belongs = _nodes(near.where("cascade").join(_as(going, PARENT), PARENT, "left_semi"), CHILD)
        going = written(going.join(belongs.unionByName(requested).distinct(), NODE, "left_semi"))
        before, left = left, going.count()
        if left == before:
            break
    # A child that stays only because its parent does is no reason for the parent to stay.
    reasons = near.join(_as(going, CHILD), CHILD, "left_anti").join(
        _as(refused.distinct(), CHILD).withColumn("_refused", F.lit(True)), CHILD, "left").where("NOT cascade OR _refused")
    why = reasons.groupBy(*PARENT).agg(F.array_join(F.array_sort(F.collect_set("child_table")), ",").alias("blocked_by")).toDF(*NODE, "blocked_by")
    return going, requested.join(going, NODE, "left_anti").join(why, NODE, "left")
