"""Jobs without a SQL statement of their result, against brute-force Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from compare import duck, duck_rows
from tierline.plans import estimates, tree

from pyspark.sql import functions as F

UTC = timezone.utc
_CURRENT = ("SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY {k} "
            "ORDER BY updated_at DESC, extracted_at DESC) = 1")


def test_identity_clusters_match_union_find(spark, odd):
    rows = duck_rows(duck(odd), "SELECT customer_id, email, phone FROM (" +
                     _CURRENT.format(t="bronze_customers", k="customer_id") + ")")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for cid, email, phone in rows:
        find(cid)
        if email is not None:
            groups["e:" + re.sub(r"^\s+|\s+$", "", email).lower()].append(cid)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                groups["p:" + digits].append(cid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {c: find(c) for c in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    want = {c: (root, sizes[root]) for c, root in comp.items() if sizes[root] >= 2}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in tree.customer_identity_clusters(spark, odd).collect()}
    assert got == want


def test_constant_demand_is_forecast_despite_late_deliveries(spark):
    """Made-up sales: 4 units a day for 40 days, delivered after 5 days, the last still on the way."""
    start, last = datetime(2026, 1, 1, 12), 39
    orders = [(d, "DELIVERED" if d + 5 <= last + 1 else "SHIPPED", start + timedelta(days=min(d + 5, last))) for d in range(last + 1)]
    orders = spark.createDataFrame(orders, "order_id bigint, order_status string, updated_at timestamp").withColumn(
        "created_at", F.expr("timestamp'2026-01-01 12:00:00' + make_dt_interval(cast(order_id as int))"))
    items = spark.createDataFrame([(d, 7, n) for d in range(last + 1) for n in (1, 3)],
                                  "order_id bigint, product_id bigint, quantity int")
    stock = spark.createDataFrame([(7, 10)], "product_id bigint, reorder_level int")
    got = estimates.demand_forecast(orders, items, stock, date(2026, 1, 1) + timedelta(days=last - 1)).collect()
    assert len(got) == 1 and math.isclose(got[0].forecast_daily_units, 4) and got[0].mean_daily_units == 4
    assert got[0].std_daily_units == 0 and got[0].suggested_reorder_level == 28


def test_demand_forecast_matches_a_daily_series(spark, small):
    """Totals, spread and forecast against smoothing each product's series day by day."""
    alpha, lead, z = 0.3, 7, 1.65
    con = duck(small)
    last = con.execute("SELECT CAST(timezone('UTC', MAX(extracted_at)) AS DATE) - 1 FROM bronze_orders").fetchone()[0]
    daily = duck_rows(con, f"""
        SELECT i.product_id, CAST(timezone('UTC', o.updated_at) AS DATE) AS day, SUM(i.quantity)
        FROM ({_CURRENT.format(t='bronze_order_items', k='order_item_id')}) i
        JOIN ({_CURRENT.format(t='bronze_orders', k='order_id')}) o
          ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'
        GROUP BY 1, 2""")
    daily = [(p, d, u) for p, d, u in daily if d <= last]
    first = min(d for _, d, _ in daily)
    n = (last - first).days + 1
    series = defaultdict(dict)
    for p, d, u in daily:
        series[p][d] = float(u)
    got = {r.product_id: r for r in estimates.stock_demand_forecast(spark, small).collect()}
    assert set(got) == set(series)
    for p, by_day in series.items():
        values = [by_day.get(first + timedelta(days=i), 0.0) for i in range(n)]
        mean = sum(values) / n
        std = math.sqrt(max(sum(v * v for v in values) / n - mean * mean, 0.0))
        level = weight = 0.0
        for v in values:
            level, weight = alpha * v + (1 - alpha) * level, alpha + (1 - alpha) * weight
        r = got[p]
        assert r.days_observed == n and r.total_units == sum(values)
        assert math.isclose(r.mean_daily_units, mean, rel_tol=1e-9)
        assert math.isclose(r.std_daily_units, std, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.forecast_daily_units, level / weight, rel_tol=1e-9, abs_tol=1e-12)
    # All products together sell about as much as on recent days.
    recent = sum(u for _, d, u in daily if (last - d).days < 14) / 14
    assert 0.5 * float(recent) < sum(r.forecast_daily_units for r in got.values()) < 2 * float(recent)


def test_customer_scores_follow_quintiles(spark, small):
    rows = estimates.customer_rfm_segments(spark, small).collect()
    n = len(rows)
    want = duck_rows(duck(small), f"""
        SELECT o.customer_id, MAX(o.created_at), COUNT(*), COALESCE(SUM(i.spent), 0)
        FROM ({_CURRENT.format(t='bronze_orders', k='order_id')}) o LEFT JOIN (SELECT order_id, SUM(total_price) AS spent
          FROM ({_CURRENT.format(t='bronze_order_items', k='order_item_id')}) GROUP BY 1) i USING (order_id)
        WHERE o.order_status = 'DELIVERED' GROUP BY 1""")
    assert sorted((r.customer_id, r.orders, float(r.revenue)) for r in rows) == sorted((c, k, float(v)) for c, _, k, v in want)
    for value, score in (("last_order_at", "recency"), ("orders", "frequency"), ("revenue", "monetary")):
        ranked = sorted((r[value], r[score]) for r in rows)
        assert [s for _, s in ranked] == sorted(s for _, s in ranked), "a greater value never scores lower"
        assert len(set(ranked)) == len({v for v, _ in ranked}), "equal values score alike"
        for k in range(1, 5):
            assert sum(s > k for _, s in ranked) / n <= 1 - 0.2 * k + 0.01
    assert all(r.segment == f"{r.recency}{r.frequency}{r.monetary}" for r in rows)


def test_carrier_delay_quantiles_within_rank_error(spark, odd):
    rows = duck_rows(duck(odd), """
        SELECT lower(regexp_replace(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')),
               epoch_us(delivered_at) - epoch_us(estimated_delivery)
        FROM (""" + _CURRENT.format(t="bronze_shipping", k="shipping_id") + """)
        WHERE shipping_status = 'DELIVERED' AND delivered_at IS NOT NULL
          AND estimated_delivery IS NOT NULL""")
    by_carrier = defaultdict(list)
    for k, micros in rows:
        by_carrier[k].append(micros / 3_600_000_000.0)
    got = estimates.carrier_delay_quantiles(spark, odd).collect()
    assert {r.carrier_key for r in got} == set(by_carrier)
    for r in got:
        values = by_carrier[r.carrier_key]
        n = len(values)
        assert r.delivered == n
        for q, v in ((0.5, r.p50_delay_hours), (0.95, r.p95_delay_hours)):
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


def test_distinct_estimates_stay_within_two_percent_in_every_group(spark):
    """200 groups of 50,000 ids each."""
    ids = spark.range(200 * 50_000).withColumn("g", F.col("id") % 200)
    off = ids.groupBy("g").agg(F.abs(estimates.approx_distinct("id") / 50_000 - 1).alias("off"))
    assert off.agg(F.max("off")).first()[0] < 0.02
