"""Edge cases of the row operators, on small rows built here."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tierline.functions import expressions as X
from tierline.operators import changes as M
from tierline.operators import quality as Q
from tierline.operators.graph import CYCLE, MISSING, ROOT, connected_components, parent_chains
from tierline.operators.latest import latest_per_key
from tierline.specs import REFERENCES, TABLES

UTC = timezone.utc


def t(h: int) -> datetime:
    return datetime(2026, 1, 1, h, tzinfo=UTC)


# ---- latest per key ---------------------------------------------------------------

def test_later_batch_wins_a_tie(spark):
    df = spark.createDataFrame([(1, "a", t(1), t(5)), (1, "b", t(1), t(6)), (2, "c", None, t(5)),
                                (2, "d", t(0), t(4))],
                               "k bigint, v string, updated_at timestamp, extracted_at timestamp")
    got = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    assert got == {1: "b", 2: "d"}


def test_null_keys_collapse_to_one_row(spark):
    df = spark.createDataFrame([(None, t(1), t(1)), (None, t(2), t(1)), (1, t(1), t(1))],
                               "k bigint, updated_at timestamp, extracted_at timestamp")
    assert latest_per_key(df, "k").count() == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 3),
                          st.integers(0, 9)), min_size=1, max_size=30),
       st.randoms())
def test_latest_is_order_free_and_idempotent(spark, rows, rnd):
    # Rows tied on key, version and batch carry the same value, as landed copies do.
    canon = {}
    for k, u, e, v in rows:
        canon.setdefault((k, u, e), v)
    data = [(k, t(u), t(e), canon[(k, u, e)]) for k, u, e, _ in rows]
    shuffled = data[:]
    rnd.shuffle(shuffled)
    schema = "k bigint, updated_at timestamp, extracted_at timestamp, v bigint"
    a = latest_per_key(spark.createDataFrame(data, schema), "k")
    b = latest_per_key(spark.createDataFrame(shuffled, schema).repartition(3), "k")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, latest_per_key(a, "k").collect())) == sorted(map(tuple, a.collect()))
    best = {}
    for k, u, e, v in data:
        if k not in best or (u, e) > best[k][:2]:
            best[k] = (u, e, v)
    assert {r.k: r.v for r in a.collect()} == {k: b3 for k, (_, _, b3) in best.items()}


# ---- quality ----------------------------------------------------------------------

def test_three_null_rules(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k bigint")
    gate = {r.check_name: r.violations for r in Q.check_key_gate(df, "x", "k").collect()}
    assert gate == {"key_not_null": 2, "key_unique": 1}
    uniq = Q.check_unique(df, TABLES["orders"], "x", columns=["k"]).collect()
    assert uniq[0].violations == 0 and uniq[0].passed
    assert df.agg(F.count_distinct(F.struct("k"))).first()[0] == 2


def test_gate_passes_empty_table_and_fails_duplicates(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert all(r.passed for r in Q.quality_gate(Q.check_key_gate(empty, "x", "k")))
    dup = spark.createDataFrame([(1,), (1,)], "k bigint")
    with pytest.raises(Q.QualityGateFailed):
        Q.quality_gate(Q.check_key_gate(dup, "x", "k"))


def test_null_passes_range_and_reference(spark):
    spec = TABLES["products"]
    products = spark.createDataFrame([(1, D("-1.00"), None, 5), (2, D("3.00"), 7, None)],
                                     "product_id bigint, price decimal(10,2), supplier_id bigint, x int")
    rng = {r.column_name: r.violations for r in Q.count_violations(
        products, "products", {"price": Q.range_predicate("price", spec.bounds["price"])}).collect()}
    assert rng == {"price": 1}
    suppliers = spark.createDataFrame([(7,)], "supplier_id bigint")
    ref = [r for r in REFERENCES if r.column == "supplier_id"][0]
    fk = Q.check_foreign_key(products, ref, suppliers, "supplier_id").first()
    assert fk.violations == 0 and fk.passed


def test_conform_flags_overflow_and_long_strings(spark):
    spec = TABLES["orders"]
    raw = spark.createDataFrame([("123456789.00", "x" * 31), ("12.50", "PENDING")],
                                "tax_amount string, order_status string")
    fails = {r.column_name: r.violations for r in Q.cast_failures(raw, spec).collect()}
    assert fails["tax_amount"] == 1
    lengths = {r.column_name: r.violations for r in Q.length_report(raw, spec).collect()}
    assert lengths["order_status"] == 1
    assert Q.conform(raw, spec).where(F.col("tax_amount").isNull()).count() == 1


# ---- expressions ------------------------------------------------------------------

def test_tax_rounds_half_away_and_keeps_negative(spark):
    df = spark.createDataFrame([(D("19.99"), D("5.00")), (D("4.00"), D("5.00"))],
                               "total decimal(12,2), discount decimal(10,2)")
    got = [r[0] for r in df.select(X.order_tax(F.col("total"), F.col("discount"))).collect()]
    assert got == [D("1.20"), D("-0.08")]


def test_flatten_address_breaks(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd",), ("one line",)], "s string")
    got = [r[0] for r in df.select(X.flatten_address(F.col("s"))).collect()]
    assert got == ["a, b, c, d", "one line"]


def test_batch_label_is_utc(spark):
    df = spark.createDataFrame([(datetime(2026, 2, 1, 2, 9, 59, tzinfo=UTC),)], "ts timestamp")
    assert df.select(X.batch_label("orders", F.col("ts"))).first()[0] == "orders_20260201_020959"


# ---- keyed changes ----------------------------------------------------------------

SCHEMA = "k bigint, v string, updated_at timestamp, extracted_at timestamp"


def test_insert_first_wins_and_upsert_last_wins(spark):
    target = spark.createDataFrame([(1, "old", t(1))], "k bigint, v string, updated_at timestamp")
    ch = spark.createDataFrame([(1, "new", t(2), t(3)), (2, "first", t(2), t(3)),
                                (2, "second", t(2), t(4))], SCHEMA)
    ins = {r.k: r.v for r in M.insert_if_absent(target, ch, "k").collect()}
    assert ins == {1: "old", 2: "first"}
    ups = {r.k: r.v for r in M.upsert(target, ch, "k", ["v"]).collect()}
    assert ups == {1: "new", 2: "second"}


def test_null_overwrites_and_stamp_advances(spark):
    target = spark.createDataFrame([(1, "x", t(1))], "k bigint, v string, updated_at timestamp")
    ch = spark.createDataFrame([(1, None, t(1), t(2))], SCHEMA)
    row = M.upsert(target, ch, "k", ["v"], ("updated_at", t(9))).first()
    assert row.v is None and row.updated_at.hour == t(9).astimezone().hour
    same = spark.createDataFrame([(1, "x", t(1), t(2)), (3, "y", t(1), t(2))], SCHEMA)
    upd = M.update_by_key(target, same, "k", ["v"], ("updated_at", t(9))).collect()
    assert len(upd) == 1 and upd[0].v == "x" and upd[0].updated_at != target.first().updated_at


def test_defaults_fill_only_omitted(spark):
    df = spark.createDataFrame([(1, None, D("5.00"), None)],
                               "order_id bigint, customer_id bigint, total_amount decimal(12,2), "
                               "shipping_address string")
    row = M.apply_defaults(df, TABLES["orders"], t(9)).first()
    assert row.order_status == "PENDING" and row.discount_amount == D("0.00")
    assert row.customer_id is None and row.shipping_address is None


def test_delete_cascades_or_is_refused(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    items = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "order_item_id bigint, order_id bigint")
    pays = spark.createDataFrame([(100, 2)], "payment_id bigint, order_id bigint")
    report, new_orders, kids = M.delete_with_references(orders, "order_id", orders, [
        M.Child("order_items", items, "order_id", "cascade"),
        M.Child("payments", pays, "order_id", "restrict")])
    got = {r.order_id: (r.outcome, r.removed_order_items, r.blocked_by) for r in report.collect()}
    assert got == {1: ("deleted", 2, None), 2: ("refused", 0, "payments")}
    assert [r.order_id for r in new_orders.collect()] == [2]
    assert [r.order_item_id for r in kids["order_items"].collect()] == [12]


def test_requested_deletes_are_worked_out_once(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    items = spark.createDataFrame([(10, 1), (11, 2)], "order_item_id long, order_id long")
    written = []

    def materialize(df):
        written.append(df.columns)
        return spark.createDataFrame(df.collect(), df.schema)

    report, _, _ = M.delete_with_references(orders, "order_id", orders.where("order_id = 1"), [
        M.Child("order_items", items, "order_id", "cascade")], materialize)
    assert written[0] == ["order_id"] and len(written) == 2
    assert [tuple(r) for r in report.collect()] == [(1, "deleted", None, 1)]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_dense_keys_do_not_depend_on_partitioning(spark, buckets):
    rows = [(i, t(i % 5)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "order_id bigint, created_at timestamp").repartition(5)
    got = M.assign_dense_keys(df, ["created_at", "order_id"], 100, "new_id", buckets).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {r.order_id: r.new_id for r in got} == {o: 101 + i for i, (o, _) in enumerate(want)}


# ---- graphs -----------------------------------------------------------------------

def test_parent_chains_stop_at_root_missing_and_cycle(spark):
    cats = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5)],
                                 "id bigint, parent bigint")
    got = {r.node: (r.stop, list(r.chain)) for r in parent_chains(cats, "id", "parent").collect()}
    assert got[3] == (ROOT, [3, 2, 1])
    assert got[4] == (MISSING, [4])
    assert got[5] == (CYCLE, [5, 6])


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, "d"), (7, "e"),
             (8, "e"), (9, "e"), (9, "f"), (10, "f")]
    df = spark.createDataFrame(edges, "n bigint, k string")
    got = {r.n: r.component for r in connected_components(df, "n", "k").collect()}
    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    pairs = [(ns[0], x) for ns in by_key.values() for x in ns]
    want = _union_find(pairs)
    assert got == {n: want[n] for n in got}


# ---- neighbours within a key --------------------------------------------------------

@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_neighbours_split_a_hot_key(spark, buckets):
    # Key 1 holds most rows, so range partitioning spreads it over several pieces.
    rows = [(1, i, i * 10) for i in range(200)] + [(2, i, None) for i in range(3)] + [(3, 0, 7)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint").repartition(7)
    from tierline.operators.sequence import neighbours
    got = {(r.k, r.o): (r.prev_v, r.next_v, r.prev_o, r.next_o)
           for r in neighbours(df, "k", "o", ["v", "o"], buckets).collect()}
    want = {}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        for i, (o, v) in enumerate(items):
            prev = items[i - 1] if i > 0 else (None, None)
            nxt = items[i + 1] if i + 1 < len(items) else (None, None)
            want[(k, o)] = (prev[1], nxt[1], prev[0], nxt[0])
    assert got == want


def test_shift_timestamp(spark):
    df = spark.createDataFrame([(t(12),)], "ts timestamp")
    got = df.select(X.shift_timestamp(F.col("ts"), 2, -3)).first()[0]
    assert got.astimezone(UTC) == datetime(2026, 1, 3, 9, tzinfo=UTC)


def test_components_on_a_long_chain(spark):
    # Node i links to node i + 1 through key i: one component of 60 nodes in a line.
    edges = [(i, f"k{i}") for i in range(1, 61)] + [(i + 1, f"k{i}") for i in range(1, 60)]
    df = spark.createDataFrame(edges, "n bigint, k string")
    got = {r.n: r.component for r in connected_components(df, "n", "k").collect()}
    assert got == {i: 1 for i in range(1, 61)}
