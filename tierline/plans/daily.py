"""The daily run, end to end in one session: extract, silver, gate, gold.

Stages run in order. A failed extract or silver table fails the run after the other
tables finished. A failed gate stops before gold: silver stays written and the gold
table keeps its previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tierline.operators import metrics
from tierline.operators.extract import ExtractOutcome, extract_tables
from tierline.operators.quality import check_key_gate, quality_gate
from tierline.plans.silver import SilverOutcome, refresh_silver
from tierline.sources.lake import Lake
from tierline.specs import SILVER_CORE_TABLES


def publish_gold(lake: Lake) -> DataFrame:
    """Gold product performance from the published silver tables."""
    gold = metrics.product_performance(lake.read("silver", "orders"),
                                       lake.read("silver", "order_items"),
                                       lake.read("silver", "products"))
    return lake.write_snapshot("gold", "product_performance", gold)


def daily_run(lake: Lake, sources: Mapping[str, DataFrame | Callable[[], DataFrame]], run_ts: datetime,
              lookback: timedelta = timedelta(0)
              ) -> tuple[list[ExtractOutcome], list[SilverOutcome], DataFrame]:
    """Run the four stages; returns the extract and silver outcomes and the gold table."""
    extracted = extract_tables(lake, sources, run_ts, lookback)
    refreshed = refresh_silver(lake, SILVER_CORE_TABLES)
    quality_gate(check_key_gate(lake.read("silver", "orders"), "orders", "order_id"))
    return extracted, refreshed, publish_gold(lake)
