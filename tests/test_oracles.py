"""Every job with a reference SQL text returns the same rows as DuckDB over the same files."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from tierline.plans import analytics, changes, checks, feed, feeds, gold, history, retention, sales, silver, tree, upkeep

JOBS = [
    (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    (gold.top_products, gold.TOP_PRODUCTS_SQL),
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (silver.silver_payments, silver.SILVER_PAYMENTS_SQL),
    (silver.silver_shipping, silver.SILVER_SHIPPING_SQL),
    (silver.silver_reviews, silver.SILVER_REVIEWS_SQL),
    (silver.silver_inventory, silver.SILVER_INVENTORY_SQL),
    (silver.silver_refresh_report, silver.SILVER_REFRESH_REPORT_SQL),
    (silver.layer_row_counts, silver.LAYER_ROW_COUNTS_SQL),
    (checks.orders_quality_gate, checks.ORDERS_QUALITY_GATE_SQL),
    (checks.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    (checks.check_value_ranges, checks.CHECK_VALUE_RANGES_SQL),
    (checks.check_allowed_values, checks.CHECK_ALLOWED_VALUES_SQL),
    (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    (checks.conform_schema_report, checks.CONFORM_SCHEMA_REPORT_SQL),
    (checks.constraint_violation_rows, checks.CONSTRAINT_VIOLATION_ROWS_SQL),
    (checks.quarantine_orders, checks.QUARANTINE_ORDERS_SQL),
    (analytics.overdue_shipments, analytics.OVERDUE_SHIPMENTS_SQL),
    (analytics.order_totals_check, analytics.ORDER_TOTALS_CHECK_SQL),
    (analytics.line_total_check, analytics.LINE_TOTAL_CHECK_SQL),
    (analytics.order_tax_check, analytics.ORDER_TAX_CHECK_SQL),
    (analytics.flatten_shipping_address, analytics.FLATTEN_SHIPPING_ADDRESS_SQL),
    (analytics.shipping_delays, analytics.SHIPPING_DELAYS_SQL),
    (analytics.orphan_order_items, analytics.ORPHAN_ORDER_ITEMS_SQL),
    (analytics.customer_revenue, analytics.CUSTOMER_REVENUE_SQL),
    (analytics.daily_delivered_revenue, analytics.DAILY_DELIVERED_REVENUE_SQL),
    (analytics.order_status_counts, analytics.ORDER_STATUS_COUNTS_SQL),
    (analytics.payment_reconciliation, analytics.PAYMENT_RECONCILIATION_SQL),
    (analytics.product_rating_summary, analytics.PRODUCT_RATING_SUMMARY_SQL),
    (analytics.inventory_reorder_alerts, analytics.INVENTORY_REORDER_ALERTS_SQL),
    (analytics.supplier_performance, analytics.SUPPLIER_PERFORMANCE_SQL),
    (analytics.retired_products_with_sales, analytics.RETIRED_PRODUCTS_WITH_SALES_SQL),
    (analytics.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    (analytics.revenue_by_country, analytics.REVENUE_BY_COUNTRY_SQL),
    (analytics.basket_pairs, analytics.BASKET_PAIRS_SQL),
    (analytics.payment_method_mix, analytics.PAYMENT_METHOD_MIX_SQL),
    (analytics.carrier_performance, analytics.CARRIER_PERFORMANCE_SQL),
    (analytics.duplicate_customer_emails, analytics.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (history.silver_incremental_merge, history.SILVER_INCREMENTAL_MERGE_SQL),
    (history.silver_orders_as_of, history.SILVER_ORDERS_AS_OF_SQL),
    (history.customer_history_scd2, history.CUSTOMER_HISTORY_SCD2_SQL),
    (history.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    (history.snapshot_diff_orders, history.SNAPSHOT_DIFF_ORDERS_SQL),
    (history.bronze_batch_summary, history.BRONZE_BATCH_SUMMARY_SQL),
    (history.bronze_exact_duplicates, history.BRONZE_EXACT_DUPLICATES_SQL),
    (history.boundary_repeats, history.BOUNDARY_REPEATS_SQL),
    (history.version_ties, history.VERSION_TIES_SQL),
    (history.late_arrivals, history.LATE_ARRIVALS_SQL),
    (history.order_lifecycle_durations, history.ORDER_LIFECYCLE_DURATIONS_SQL),
    (history.daily_stock_levels, history.DAILY_STOCK_LEVELS_SQL),
    (changes.insert_new_customers, changes.INSERT_NEW_CUSTOMERS_SQL),
    (changes.upsert_inventory, changes.UPSERT_INVENTORY_SQL),
    (changes.update_order_status, changes.UPDATE_ORDER_STATUS_SQL),
    (changes.assign_order_keys, changes.ASSIGN_ORDER_KEYS_SQL),
    (changes.apply_order_defaults, changes.APPLY_ORDER_DEFAULTS_SQL),
    (changes.delete_stale_orders, changes.DELETE_STALE_ORDERS_SQL),
    (changes.purge_deleted_products, changes.PURGE_DELETED_PRODUCTS_SQL),
    (changes.retire_broken_categories, changes.RETIRE_BROKEN_CATEGORIES_SQL),
    (tree.category_tree_paths, tree.CATEGORY_TREE_PATHS_SQL),
    (tree.category_revenue_rollup, tree.CATEGORY_REVENUE_ROLLUP_SQL),
    (analytics.product_margin, analytics.PRODUCT_MARGIN_SQL),
    (analytics.verified_reviews, analytics.VERIFIED_REVIEWS_SQL),
    (history.source_freshness, history.SOURCE_FRESHNESS_SQL),
    (sales.sales_fact_table, sales.SALES_FACT_TABLE_SQL),
    (sales.refund_rate_by_product, sales.REFUND_RATE_BY_PRODUCT_SQL),
    (sales.oversold_order_lines, sales.OVERSOLD_ORDER_LINES_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (feeds.gold_daily_changes, feeds.GOLD_DAILY_CHANGES_SQL),
    (retention.retention_purge, retention.RETENTION_PURGE_SQL),
    (upkeep.compact_bronze, upkeep.COMPACT_BRONZE_SQL),
    (upkeep.erase_deleted_customers, upkeep.ERASE_DELETED_CUSTOMERS_SQL),
    (feed.load_order_feed, feed.LOAD_ORDER_FEED_SQL),
    (history.inventory_stockout_days, history.INVENTORY_STOCKOUT_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)
