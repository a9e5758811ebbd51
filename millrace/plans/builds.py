"""Whole builds: the nine derived retail, traffic and payment tables in
dependency order, each layer reading the stored table before it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.quality import table_counts
from millrace.plans import payments, retail
from millrace.session import DEFAULT_AS_OF
from millrace.sources.lake import Lake
from millrace.streaming import feeds


def build_script_tables(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    web_events: DataFrame,
    payment_files: DataFrame,
    stock_stream: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Build the nine tables and return ``table_name, record_count`` for each.

    Batch tables are replaced on every run; the inventory stream table only
    appends readings its checkpoint has not seen, so a rerun leaves every
    table's rows unchanged.
    """
    tables = {
        "sales_summary": retail.store_sales_summary(lake, orders, as_of=as_of),
        "customer_analytics": retail.store_customer_analytics(lake, orders, customers, as_of=as_of),
        "product_inventory_stream": feeds.product_inventory_stream(lake, stock_stream, as_of),
        "hourly_metrics": retail.store_hourly_metrics(lake, web_events, as_of),
        "sales_clustered": retail.store_sales_clustered(lake, orders),
    }
    layers = payments.build_payment_layers(lake, payment_files, as_of)
    tables["bronze_transactions"] = layers["bronze"]
    tables["silver_transactions"] = layers["silver"]
    tables["gold_daily_merchant_summary"] = layers["gold"]
    tables["advanced_customer_profile"] = retail.store_advanced_customer_profile(lake, customers, as_of)
    return table_counts({name: lake.table(name) for name in tables})


HOURLY_GROUPS_SQL = """
SELECT DISTINCT date_trunc('hour', event_timestamp), event_type, source_system
FROM web_events WHERE event_timestamp >= TIMESTAMPTZ '2024-10-25 00:00:00+00'
"""

SCRIPT_TABLES_BUILD_SQL = f"""
SELECT 'sales_summary' AS table_name, count(*) AS record_count FROM ({retail.SALES_SUMMARY_SQL})
UNION ALL SELECT 'customer_analytics', count(*) FROM ({retail.CUSTOMER_ANALYTICS_SQL})
UNION ALL SELECT 'product_inventory_stream', count(*) FROM stock_updates WHERE last_updated IS NOT NULL
UNION ALL SELECT 'hourly_metrics', count(*) FROM ({HOURLY_GROUPS_SQL})
UNION ALL SELECT 'sales_clustered', count(*) FROM shop_orders WHERE order_date >= DATE '2024-01-01'
UNION ALL SELECT 'bronze_transactions', count(*) FROM payment_files
UNION ALL SELECT 'silver_transactions', count(*) FROM payment_files
UNION ALL SELECT 'gold_daily_merchant_summary', count(*) FROM ({payments.GOLD_DAILY_MERCHANT_SUMMARY_SQL})
UNION ALL SELECT 'advanced_customer_profile', count(*) FROM customers WHERE customer_id IS NOT NULL
"""
