"""Product and session marts built from the order, catalog, event and session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sequence import rank_desc


def product_sales_ranking(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per product with its catalog name and category, ranked
    by revenue within the category (highest first, ties share a rank).

    Orders are aggregated per product before the catalog join, so the one
    product holding a large share of orders reaches the join as one row;
    products unknown to the catalog rank within a NULL category.
    """
    per_product = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_amount").alias("revenue"),
    )
    catalog = products.select("product_id", "product_name", F.col("category").alias("catalog_category"))
    named = per_product.join(catalog, ["product_id"], "left")
    ranked = rank_desc(named, ["catalog_category"], "revenue", "category_rank")
    return ranked.select(
        "product_id", "product_name", "catalog_category", "orders", "customers", "revenue", "category_rank"
    )


def session_activity(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per session: its attributes plus events, errors, distinct event types and the
    first and last event time of the web events carrying its id.

    Events are aggregated per session id before the join; events without a
    session id (anonymous automated traffic) are not attributed.  Sessions
    with no events keep zero counts.
    """
    per_session = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_events"),
        F.count_distinct("event_type").alias("event_types"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    joined = sessions.select(
        "session_id", "user_id", "session_start", "session_end", "traffic_source", "device_type", "page_views"
    ).join(per_session, "session_id", "left")
    return joined.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "traffic_source",
        "device_type",
        "page_views",
        F.coalesce(F.col("events"), F.lit(0)).alias("events"),
        F.coalesce(F.col("error_events"), F.lit(0)).alias("error_events"),
        F.coalesce(F.col("event_types"), F.lit(0)).alias("event_types"),
        "first_event",
        "last_event",
    )


PRODUCT_SALES_RANKING_SQL = """
WITH p AS (
  SELECT product_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue
  FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, c.product_name, c.category AS catalog_category, p.orders, p.customers, p.revenue,
       CAST(rank() OVER (PARTITION BY c.category ORDER BY p.revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM p LEFT JOIN products c ON p.product_id = c.product_id
"""

SESSION_ACTIVITY_SQL = """
WITH e AS (
  SELECT session_id, count(*) AS events, count(error_code) AS error_events,
         count(DISTINCT event_type) AS event_types, min(event_timestamp) AS first_event,
         max(event_timestamp) AS last_event
  FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.session_id, s.user_id, s.session_start, s.session_end, s.traffic_source, s.device_type, s.page_views,
       coalesce(e.events, 0) AS events, coalesce(e.error_events, 0) AS error_events,
       coalesce(e.event_types, 0) AS event_types, e.first_event, e.last_event
FROM user_sessions s LEFT JOIN e ON s.session_id = e.session_id
"""


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers grouped by registration month: active customers, orders and
    revenue for each month since registration (0 = the registration month).

    Orders are aggregated per customer and order month before the join to
    profiles; orders of unknown customers, and months before registration,
    are left out.
    """
    monthly = orders.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue"))
    registered = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    joined = monthly.join(registered, "customer_id", "inner").withColumn(
        "months_since",
        (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month"),
    )
    return (
        joined.where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


CUSTOMER_COHORTS_SQL = """
WITH m AS (
  SELECT customer_id, date_trunc('month', order_date) AS order_month, count(*) AS orders,
         sum(order_amount) AS revenue
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL
), j AS (
  SELECT m.*, CAST(date_trunc('month', c.registration_date) AS DATE) AS cohort_month
  FROM m JOIN customers c ON m.customer_id = c.customer_id WHERE c.registration_date IS NOT NULL
), k AS (
  SELECT *, CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER)
            AS months_since FROM j
)
SELECT cohort_month, months_since, count(*) AS active_customers, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue
FROM k WHERE months_since >= 0 GROUP BY ALL
"""
