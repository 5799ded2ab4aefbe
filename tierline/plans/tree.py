"""Category tree and customer identity graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import expressions as X
from tierline.operators import metrics
from tierline.operators.graph import ROOT, connected_components, parent_chains
from tierline.plans.common import current, current_sql
from tierline.sources import tables


def category_tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Root, depth and name path of every category; null where the chain is broken."""
    cats = tables.given(spark, folder, "categories")
    chains = parent_chains(cats, "category_id", "parent_id", "name")
    rooted = F.col("stop") == ROOT
    return chains.select(
        F.col("node").alias("category_id"),
        F.when(rooted, F.element_at("chain", -1)).alias("root_category_id"),
        F.when(rooted, F.size("chain") - 1).cast("int").alias("depth"),
        F.when(rooted, F.array_join(F.reverse("labels"), " > ")).alias("path"))


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units and revenue per category, directly and over its whole subtree.

    Sales are reduced to one row per category first; each category's chain then lists
    the categories whose subtree it belongs to, so the roll-up is one join and one sum.
    """
    cats = tables.given(spark, folder, "categories")
    items = metrics.delivered_items(current(spark, folder, "orders"),
                                    current(spark, folder, "order_items"))
    per_product = metrics.units_and_revenue(items, "product_id")
    products = current(spark, folder, "products").select("product_id", "category_id")
    direct = per_product.join(products, "product_id").groupBy("category_id").agg(
        F.sum("total_units_sold").alias("u"), F.sum("total_revenue").alias("r"))
    chains = parent_chains(cats, "category_id", "parent_id")
    member_of = chains.select(F.col("node").alias("category_id"),
                              F.explode(F.array_distinct("chain")).alias("ancestor"))
    subtree = member_of.join(direct, "category_id").groupBy("ancestor").agg(
        F.sum("u").alias("su"), F.sum("r").alias("sr"))
    out = cats.select("category_id").join(direct, "category_id", "left").join(
        subtree.withColumnRenamed("ancestor", "category_id"), "category_id", "left")
    zero = F.lit(0)
    return out.select(
        "category_id",
        F.coalesce(F.col("u"), zero).cast("bigint").alias("direct_units"),
        F.coalesce(F.col("r"), zero).cast("decimal(20,2)").alias("direct_revenue"),
        F.coalesce(F.col("su"), zero).cast("bigint").alias("subtree_units"),
        F.coalesce(F.col("sr"), zero).cast("decimal(20,2)").alias("subtree_revenue"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records linked through a shared email or phone, grouped transitively."""
    cust = current(spark, folder, "customers")
    email = F.concat(F.lit("e:"), X.normalise_email(F.col("email")))
    phone = F.concat(F.lit("p:"), X.phone_digits(F.col("phone"), 7))
    edges = cust.select("customer_id", F.explode(F.array(email, phone)).alias("link")).where(
        F.col("link").isNotNull())
    # Only link values held by two or more customers can join anything.
    shared = edges.groupBy("link").agg(F.count_distinct("customer_id").alias("n")).where(
        F.col("n") >= 2).select("link")
    comps = connected_components(edges.join(shared, "link", "left_semi"), "customer_id", "link")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


# ---- DuckDB oracles ------------------------------------------------------------

CATEGORY_CHAINS_SQL = """
WITH RECURSIVE walk(category_id, cur, next, chain, names, stop) AS (
  SELECT category_id, category_id, parent_id, [category_id], [name], NULL::VARCHAR FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, list_append(w.chain, c.category_id), list_append(w.names, c.name), NULL
  FROM walk w JOIN categories c ON c.category_id = w.next
  WHERE w.next IS NOT NULL AND NOT list_contains(w.chain, w.next)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY len(chain) DESC) = 1),
chains AS (SELECT category_id, chain, names,
                  CASE WHEN next IS NULL THEN 'root'
                       WHEN list_contains(chain, next) THEN 'cycle' ELSE 'missing_parent' END AS stop
           FROM last)
"""

CATEGORY_TREE_PATHS_SQL = CATEGORY_CHAINS_SQL + """
SELECT category_id, CASE WHEN stop = 'root' THEN chain[-1] END AS root_category_id,
       CASE WHEN stop = 'root' THEN len(chain) - 1 END::INTEGER AS depth,
       CASE WHEN stop = 'root' THEN array_to_string(list_reverse(names), ' > ') END AS path
FROM chains
"""

CATEGORY_REVENUE_ROLLUP_SQL = CATEGORY_CHAINS_SQL + f""",
d AS (SELECT p.category_id, SUM(i.quantity) AS u, SUM(i.total_price) AS r
      FROM {current_sql('order_items')} i
      JOIN {current_sql('orders')} o ON o.order_id = i.order_id AND o.order_status = 'DELIVERED'
      JOIN {current_sql('products')} p ON p.product_id = i.product_id GROUP BY p.category_id),
m AS (SELECT DISTINCT category_id, unnest(chain) AS ancestor FROM chains),
s AS (SELECT m.ancestor, SUM(d.u) AS su, SUM(d.r) AS sr FROM m JOIN d ON d.category_id = m.category_id GROUP BY m.ancestor)
SELECT c.category_id, COALESCE(d.u, 0)::BIGINT AS direct_units, CAST(COALESCE(d.r, 0) AS DECIMAL(20,2)) AS direct_revenue,
       COALESCE(s.su, 0)::BIGINT AS subtree_units, CAST(COALESCE(s.sr, 0) AS DECIMAL(20,2)) AS subtree_revenue
FROM categories c LEFT JOIN d ON d.category_id = c.category_id LEFT JOIN s ON s.ancestor = c.category_id
"""
