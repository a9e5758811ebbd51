"""Reports over the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import band_above, mean
from millrace.plans.retail import CUSTOMER_ANALYTICS_SQL, SALES_SUMMARY_SQL


def regional_revenue(summary: DataFrame) -> DataFrame:
    """Per region of the daily sales summary: revenue, number of categories and
    the unweighted mean of the daily average order values (an average of
    averages), highest revenue first."""
    return summary.groupBy("region").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.count_distinct("product_category").alias("categories"),
        F.avg("avg_order_value").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def segment_report(analytics: DataFrame) -> DataFrame:
    """Per customer segment: customer-month rows, mean monthly value and orders."""
    return analytics.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean("lifetime_value").alias("avg_lifetime_value"),
        F.sum("total_orders").alias("total_orders"),
    ).orderBy(F.col("avg_lifetime_value").desc_nulls_last())


def monthly_revenue(analytics: DataFrame) -> DataFrame:
    """Revenue and distinct active customers per year and month."""
    return analytics.groupBy("year", "month").agg(
        F.sum("lifetime_value").alias("monthly_revenue"),
        F.count_distinct("customer_id").alias("active_customers"),
    ).orderBy("year", "month")


def spending_segments(customers: DataFrame) -> DataFrame:
    """Customer count and mean lifetime spend per spending band."""
    band = band_above(
        F.col("total_spent"), [(30000, "High Value"), (15000, "Medium Value")], "Standard"
    )
    return customers.groupBy(band.alias("segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("total_spent").alias("avg_spending"),
    )


REGIONAL_REVENUE_SQL = f"""
WITH s AS ({SALES_SUMMARY_SQL})
SELECT region, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_revenue,
       count(DISTINCT product_category) AS categories, avg(avg_order_value) AS avg_order_value
FROM s GROUP BY region ORDER BY total_revenue DESC NULLS LAST
"""

SEGMENT_REPORT_SQL = f"""
WITH a AS ({CUSTOMER_ANALYTICS_SQL})
SELECT customer_segment, count(*) AS customer_count,
       CAST(sum(lifetime_value) AS DOUBLE) / count(lifetime_value) AS avg_lifetime_value,
       CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM a GROUP BY customer_segment ORDER BY avg_lifetime_value DESC NULLS LAST
"""

MONTHLY_REVENUE_SQL = f"""
WITH a AS ({CUSTOMER_ANALYTICS_SQL})
SELECT year, month, CAST(sum(lifetime_value) AS DECIMAL(30,2)) AS monthly_revenue,
       count(DISTINCT customer_id) AS active_customers
FROM a GROUP BY year, month ORDER BY year, month
"""

SPENDING_SEGMENTS_SQL = """
SELECT CASE WHEN total_spent > 30000 THEN 'High Value' WHEN total_spent > 15000 THEN 'Medium Value'
            ELSE 'Standard' END AS segment,
       count(*) AS customer_count, avg(total_spent) AS avg_spending
FROM customers GROUP BY 1
"""
