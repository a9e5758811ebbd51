"""Marts that join facts to the merchant, product and session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import mean
from millrace.operators.dedup import latest_per_key
from millrace.plans.payments import GOLD_DAILY_MERCHANT_SUMMARY_SQL


def merchant_daily_enriched(gold: DataFrame, merchants: DataFrame) -> DataFrame:
    """The daily merchant summary with merchant name, category and city.

    Merchants unknown to the merchant table keep their summary with NULL
    descriptions.
    """
    names = merchants.select("merchant_id", "merchant_name", "merchant_category", "city")
    return gold.join(names, ["merchant_id"], "left").select(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "city",
        "summary_date",
        "total_transactions",
        "unique_customers",
        "total_revenue",
        "avg_transaction_amount",
        "median_amount",
    )


def current_stock(readings: DataFrame) -> DataFrame:
    """The latest reading per product and warehouse (newest time, then larger id)."""
    kept = readings.where(F.col("last_updated").isNotNull()).select(
        "product_id", "warehouse_id", "update_id", "available_quantity", "unit_price", "last_updated"
    )
    return latest_per_key(kept, ["product_id", "warehouse_id"], ["last_updated", "update_id"])


def stock_value_by_category(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Current stock valued at catalog price, per catalog category and warehouse.

    Products missing from the catalog fall under a NULL category and add no
    value; negative stock counts as it is.
    """
    stock = current_stock(readings)
    catalog = products.select("product_id", "category", "unit_price").withColumnRenamed("unit_price", "catalog_price")
    joined = stock.join(catalog, ["product_id"], "left")
    value = F.col("available_quantity") * F.col("catalog_price")
    return joined.groupBy("category", "warehouse_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("available_quantity").alias("units"),
        F.round(F.sum(value), 2).alias("stock_value"),
    )


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Per traffic source and device: sessions, users, page views, single-page
    share, mean duration and sessions still open."""
    views = F.col("page_views")
    return sessions.groupBy("traffic_source", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("known_users"),
        F.sum(views).alias("page_views"),
        F.try_divide(F.count_if(views == 1).cast("double"), F.count(views)).alias("single_page_share"),
        mean("session_duration_seconds").alias("avg_duration_seconds"),
        F.count_if(F.col("session_end").isNull()).alias("open_sessions"),
    )


MERCHANT_DAILY_ENRICHED_SQL = f"""
SELECT g.merchant_id, m.merchant_name, m.merchant_category, m.city, g.summary_date, g.total_transactions,
       g.unique_customers, g.total_revenue, g.avg_transaction_amount, g.median_amount
FROM ({GOLD_DAILY_MERCHANT_SUMMARY_SQL}) g LEFT JOIN merchants m ON g.merchant_id = m.merchant_id
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT product_id, warehouse_id, available_quantity,
           row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY last_updated DESC, update_id DESC) AS rn
    FROM stock_updates WHERE last_updated IS NOT NULL) WHERE rn = 1
)
SELECT p.category, s.warehouse_id, count(*) AS products, sum(s.available_quantity) AS units,
       round(sum(s.available_quantity * p.unit_price), 2) AS stock_value
FROM s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY ALL
"""

SESSION_METRICS_SQL = """
SELECT traffic_source, device_type, count(*) AS sessions, count(DISTINCT user_id) AS known_users,
       sum(page_views) AS page_views,
       CAST(count(*) FILTER (WHERE page_views = 1) AS DOUBLE) / count(page_views) AS single_page_share,
       sum(session_duration_seconds) / count(session_duration_seconds) AS avg_duration_seconds,
       count(*) FILTER (WHERE session_end IS NULL) AS open_sessions
FROM user_sessions GROUP BY ALL
"""
