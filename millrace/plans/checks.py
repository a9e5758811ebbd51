"""Quality checks and reports run against the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import date_lit
from millrace.operators.quality import (
    ConstraintViolation,
    check_domain,
    check_nulls,
    count_violations,
    reconcile_totals,
)
from millrace.operators.sequence import running_scan
from millrace.plans.payments import SILVER_TRANSACTIONS_SQL, clean_amount, clean_currency
from millrace.plans.retail import CUSTOMER_ANALYTICS_SQL, SALES_CLUSTERED_SQL, SALES_SINCE, SALES_SUMMARY_SQL
from millrace.plans.traffic import EXACT_METRICS_SQL
from millrace.session import DEFAULT_AS_OF, to_date
from millrace.sources.lake import Lake

# Segments a customer-analytics row may carry.
ALLOWED_SEGMENTS = ("VIP", "Premium", "Standard", "Basic")

# Currencies a cleaned payment may carry.
ALLOWED_CURRENCIES = ("USD", "EUR", "GBP")


def sales_summary_nulls(summary: DataFrame) -> DataFrame:
    """Rows of the daily sales summary, and those lacking a date or revenue."""
    return check_nulls(summary, {"null_dates": "order_date", "null_revenue": "total_revenue"})


def segment_domain(analytics: DataFrame) -> DataFrame:
    """Customer-analytics rows whose segment is set but not an allowed one."""
    return check_domain(analytics, "customer_segment", ALLOWED_SEGMENTS, "invalid_segments")


def reconcile_sales(summary: DataFrame, orders: DataFrame, since=SALES_SINCE, tolerance: float = 0.01) -> DataFrame:
    """Sales summary revenue against raw orders per region and category."""
    source = orders.where(F.col("order_date") >= date_lit(since))
    return reconcile_totals(
        summary, source, ["region", "product_category"], "total_revenue", "order_amount", tolerance
    )


def recheck_running_total(clustered: DataFrame, customer_ids=None) -> DataFrame:
    """Recompute the stored running total per customer in stored sequence order.

    The recomputation orders by the stored ``order_sequence`` (not by date),
    so it checks the stored values independently of how they were made.
    """
    rows = clustered
    if customer_ids is not None:
        rows = rows.where(F.col("customer_id").isin(list(customer_ids)))
    rows = rows.select("customer_id", "order_sequence", "order_amount", "previous_order_amount", "running_total")
    scanned = running_scan(
        rows,
        by=["customer_id"],
        order=["order_sequence"],
        chunk=[F.shiftright(F.col("order_sequence"), 16)],
        value="order_amount",
        seq_col="_seq",
        prev_col="_prev",
        total_col="manual_running_total",
        total_type="decimal(20,2)",
    )
    return scanned.drop("_seq", "_prev")


def payment_constraint_rules(as_of=DEFAULT_AS_OF, amount=None, currency=None, date=None) -> dict:
    """Write constraints of the cleaned payments table; the columns to check may be given as expressions."""
    amount, currency, date = (
        F.col(name) if given is None else given
        for name, given in (("amount", amount), ("currency_code", currency), ("transaction_date", date))
    )
    return {
        "valid_amount": amount > 0,
        "valid_currency": currency.isin(list(ALLOWED_CURRENCIES)),
        "future_date_check": date <= date_lit(to_date(as_of)),
    }


def failed_payment_rules(as_of=DEFAULT_AS_OF) -> F.Column:
    """Names of the constraints that a bronze payment would break once cleaned; a null result breaks one too."""
    rules = payment_constraint_rules(as_of, clean_amount(), clean_currency(), F.to_date("transaction_timestamp"))
    names = [F.when(F.coalesce(holds, F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for name, holds in rules.items()]
    return F.array_compact(F.array(*names))


def checked_write(lake: Lake, df: DataFrame, table: str, rules: dict, partition_by=()) -> DataFrame:
    """Write ``df`` to ``table`` only if no row breaks ``rules``.

    The rules are checked in one aggregation pass; on any violation
    :class:`ConstraintViolation` is raised and nothing is written.
    Returns the violation report.
    """
    report = count_violations(df, rules)
    rows = report.collect()
    if any(r.violation_count > 0 for r in rows):
        raise ConstraintViolation([r.asDict() for r in rows])
    lake.replace(df, table, partition_by=partition_by)
    return report


PROFILE_SOURCES_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS record_count,
       CAST(min(order_date) AS TIMESTAMPTZ) AS min_date, CAST(max(order_date) AS TIMESTAMPTZ) AS max_date
FROM shop_orders
UNION ALL SELECT 'customers', count(*), CAST(min(registration_date) AS TIMESTAMPTZ),
       CAST(max(registration_date) AS TIMESTAMPTZ) FROM customers
UNION ALL SELECT 'products', count(*), min(created_at), max(created_at) FROM products
UNION ALL SELECT 'merchants', count(*), CAST(min(registration_date) AS TIMESTAMPTZ),
       CAST(max(registration_date) AS TIMESTAMPTZ) FROM merchants
UNION ALL SELECT 'stock_updates', count(*), min(last_updated), max(last_updated) FROM stock_updates
UNION ALL SELECT 'web_events', count(*), min(event_timestamp), max(event_timestamp) FROM web_events
UNION ALL SELECT 'payment_files', count(*), min(transaction_timestamp), max(transaction_timestamp)
       FROM payment_files
UNION ALL SELECT 'user_sessions', count(*), min(session_start), max(session_start) FROM user_sessions
"""

CHECK_NULLS_SQL = f"""
WITH s AS ({SALES_SUMMARY_SQL})
SELECT count(*) AS total_records, count(*) FILTER (WHERE order_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE total_revenue IS NULL) AS null_revenue
FROM s
"""

CHECK_DOMAIN_SQL = f"""
WITH a AS ({CUSTOMER_ANALYTICS_SQL})
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE customer_segment IS NOT NULL
                        AND customer_segment NOT IN ('VIP', 'Premium', 'Standard', 'Basic'))
         AS invalid_segments
FROM a
"""

RECONCILE_TOTALS_SQL = f"""
WITH s AS (
  SELECT region, product_category, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS summary_revenue
  FROM ({SALES_SUMMARY_SQL}) GROUP BY ALL
), r AS (
  SELECT region, product_category, CAST(sum(order_amount) AS DECIMAL(20,2)) AS source_revenue
  FROM shop_orders WHERE order_date >= DATE '2024-01-01' GROUP BY ALL
)
SELECT coalesce(s.region, r.region) AS region,
       coalesce(s.product_category, r.product_category) AS product_category,
       s.summary_revenue, r.source_revenue,
       CAST(abs(s.summary_revenue - r.source_revenue) AS DECIMAL(31,2)) AS difference,
       coalesce(abs(s.summary_revenue - r.source_revenue) > 0.01, false)
         OR ((s.summary_revenue IS NULL) <> (r.source_revenue IS NULL)) AS mismatch
FROM s FULL OUTER JOIN r
  ON s.region IS NOT DISTINCT FROM r.region AND s.product_category IS NOT DISTINCT FROM r.product_category
"""

CHECK_RUNNING_TOTAL_SQL = f"""
WITH c AS ({SALES_CLUSTERED_SQL})
SELECT customer_id, order_sequence, order_amount, previous_order_amount, running_total,
       CAST(sum(order_amount) OVER (PARTITION BY customer_id ORDER BY order_sequence
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS manual_running_total
FROM c
"""

CHECK_PAYMENT_CONSTRAINTS_SQL = f"""
WITH s AS ({SILVER_TRANSACTIONS_SQL})
SELECT 'valid_amount' AS constraint_name,
       count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS violation_count, count(*) AS total_rows
FROM s
UNION ALL
SELECT 'valid_currency', count(*) FILTER (WHERE NOT coalesce(currency_code IN ('USD', 'EUR', 'GBP'), false)),
       count(*) FROM s
UNION ALL
SELECT 'future_date_check', count(*) FILTER (WHERE NOT coalesce(transaction_date <= DATE '2024-11-01', false)),
       count(*) FROM s
"""

CHECK_RULES_SQL = """
SELECT 'Customers with valid emails' AS check_name, count(*) FILTER (WHERE contains(email, '@')) AS count
FROM customers
UNION ALL SELECT 'Orders with positive amounts', count(*) FILTER (WHERE order_amount > 0) FROM shop_orders
UNION ALL SELECT 'Events with valid timestamps', count(event_timestamp) FROM web_events
UNION ALL SELECT 'Transactions with valid amounts', count(*) FILTER (WHERE
  regexp_matches(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
  AND abs(TRY_CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,10))) < 99999999.995
  AND round(TRY_CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,10)), 2) > 0)
FROM payment_files
"""

PROFILE_OUTPUTS_SQL = f"""
SELECT 'sales_summary' AS table_name, count(*) AS record_count, count(DISTINCT region) AS distinct_values,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total
FROM ({SALES_SUMMARY_SQL})
UNION ALL SELECT 'customer_analytics', count(*), count(DISTINCT customer_segment),
       CAST(sum(lifetime_value) AS DECIMAL(38,2)) FROM ({CUSTOMER_ANALYTICS_SQL})
UNION ALL SELECT 'hourly_metrics', count(*), count(DISTINCT event_type), CAST(sum(event_count) AS DECIMAL(38,2))
FROM ({EXACT_METRICS_SQL})
"""
