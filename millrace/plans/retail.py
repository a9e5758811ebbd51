"""Retail marts: daily sales, monthly customer analytics, clustered sales,
customer profiles and hourly web traffic.

Each ``*`` function is a pure DataFrame transformation; each ``store_*``
function also writes the result to its lake table the way the mart is
kept (replaced, partitioned, clustered or materialized) and returns the
stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import (
    band_above,
    date_lit,
    first_match,
    full_name,
    json_text,
    mean,
    midnight_days_before,
    ts_lit,
    years_since,
)
from millrace.operators.incremental import refresh_partitions, touched_values
from millrace.operators.sequence import running_scan
from millrace.session import DEFAULT_AS_OF, to_date
from millrace.sources.lake import Lake, MaterializedView

SALES_SINCE = dt.date(2024, 1, 1)
CUSTOMER_SINCE = dt.date(2023, 1, 1)

# Table properties recorded on the daily sales summary when it is written.
SALES_SUMMARY_PROPERTIES = {
    "delta.autoOptimize.optimizeWrite": "true",
    "delta.autoOptimize.autoCompact": "true",
}


# --- daily sales summary ------------------------------------------------------
def sales_summary(orders: DataFrame, since=SALES_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders, revenue and mean order value per order date, region and category.

    Text keys are grouped exactly as stored and NULL keys form their own
    group; every row counts, repeats included.
    """
    return (
        orders.where(F.col("order_date") >= date_lit(since))
        .groupBy("order_date", "region", "product_category")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("order_amount").alias("total_revenue"),
            mean("order_amount").alias("avg_order_value"),
        )
        .withColumn("created_at", ts_lit(as_of))
    )


def store_sales_summary(lake: Lake, orders: DataFrame, since=SALES_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace table ``sales_summary`` (rows and schema) and record its properties."""
    return lake.replace(
        sales_summary(orders, since, as_of), "sales_summary", properties=SALES_SUMMARY_PROPERTIES
    )


SALES_SUMMARY_SQL = """
SELECT order_date, region, product_category,
       count(*) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(order_amount) AS DOUBLE) / count(order_amount) AS avg_order_value,
       TIMESTAMPTZ '2024-11-01 00:00:00+00' AS created_at
FROM shop_orders
WHERE order_date >= DATE '2024-01-01'
GROUP BY order_date, region, product_category
"""


# --- monthly customer analytics -------------------------------------------------
def customer_analytics(
    orders: DataFrame, customers: DataFrame, since=CUSTOMER_SINCE, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per customer and calendar month: distinct orders, spend, recency, segment.

    Orders are aggregated per customer-month before the join to customers,
    so a customer with a huge share of orders reaches the join as a few
    rows.  ``first_order_date``/``last_order_date`` span all of the
    customer's kept orders; the JSON fields come from the profile.
    """
    today = to_date(as_of)
    monthly = (
        orders.where((F.col("order_date") >= date_lit(since)) & F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("order_amount").alias("lifetime_value"),
            F.min("order_date").alias("_first_in_month"),
            F.max("order_date").alias("_last_in_month"),
        )
    )
    profile = customers.select(
        "customer_id",
        json_text(F.col("customer_metadata"), "$.acquisition_channel").alias("acquisition_channel"),
        json_text(F.col("customer_metadata"), "$.preferences.communication").alias(
            "communication_preference"
        ),
    )
    joined = monthly.join(profile, "customer_id", "inner")
    # A window over one customer's months (a few dozen rows at most), on data
    # the join has already partitioned by customer.
    customer = Window.partitionBy("customer_id")
    ltv = F.col("lifetime_value")
    return joined.select(
        "customer_id",
        "year",
        "month",
        "total_orders",
        "lifetime_value",
        F.min("_first_in_month").over(customer).alias("first_order_date"),
        F.max("_last_in_month").over(customer).alias("last_order_date"),
        F.datediff(date_lit(today), F.col("_last_in_month")).alias("days_since_last_order"),
        band_above(ltv, [(10000, "VIP"), (5000, "Premium"), (1000, "Standard")], "Basic").alias(
            "customer_segment"
        ),
        "acquisition_channel",
        "communication_preference",
    )


def store_customer_analytics(
    lake: Lake, orders: DataFrame, customers: DataFrame, since=CUSTOMER_SINCE, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Write ``customer_analytics`` partitioned by year and month."""
    df = customer_analytics(orders, customers, since, as_of)
    stored = lake.replace(df, "customer_analytics", partition_by=("year", "month"))
    return stored.select(*df.columns)


def share_customer_analytics(
    lake: Lake, orders: DataFrame, customers: DataFrame, folder: str, table: str = "customer_analytics_shared"
) -> DataFrame:
    """Write customer analytics to ``folder``, for other tools to read and to outlive the table.

    The table that wrote the files is dropped, which leaves them in place, and
    ``table`` is found again from the files alone: columns from their footers,
    partitions from the subfolders by year and month.
    """
    df = customer_analytics(orders, customers)
    partitions = ("year", "month")
    lake.write_folder(df, folder, partitions)
    lake.register("customer_analytics", df.schema, folder, partitions)
    lake.spark.sql(f"DROP TABLE {lake.qualified('customer_analytics')}")
    lake.register(table, lake.spark.read.parquet(folder).schema, folder, partitions)
    return lake.spark.table(lake.qualified(table)).select(*df.columns)


CUSTOMER_ANALYTICS_SQL = """
WITH o AS (
  SELECT o.customer_id, o.order_id, o.order_date, o.order_amount
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_date >= DATE '2023-01-01'
), m AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS lifetime_value,
         max(order_date) AS last_in_month
  FROM o GROUP BY 1, 2, 3
), f AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM o GROUP BY 1
)
SELECT m.customer_id, m.year, m.month, m.total_orders, m.lifetime_value,
       f.first_order_date, f.last_order_date,
       CAST(datediff('day', m.last_in_month, DATE '2024-11-01') AS INTEGER) AS days_since_last_order,
       CASE WHEN m.lifetime_value > 10000 THEN 'VIP'
            WHEN m.lifetime_value > 5000 THEN 'Premium'
            WHEN m.lifetime_value > 1000 THEN 'Standard'
            ELSE 'Basic' END AS customer_segment,
       CASE WHEN json_valid(c.customer_metadata)
            THEN json_extract_string(c.customer_metadata, '$.acquisition_channel') END AS acquisition_channel,
       CASE WHEN json_valid(c.customer_metadata)
            THEN json_extract_string(c.customer_metadata, '$.preferences.communication') END
            AS communication_preference
FROM m JOIN f ON m.customer_id = f.customer_id JOIN customers c ON m.customer_id = c.customer_id
"""


# --- clustered sales with per-customer sequences ----------------------------------
# Rows of one customer, one order date and one block of 2**20 order ids form a
# chunk of the per-customer scan, so no customer lands in a single task.
ORDER_ID_BLOCK_BITS = 20


def sales_clustered(orders: DataFrame, since=SALES_SINCE) -> DataFrame:
    """Orders since ``since`` with per-customer order sequence, previous amount,
    running spend and calendar fields.

    Within a customer (NULL customers form one group) rows run in
    ``order_date, order_id`` order.  The per-customer scan is split into
    chunks (see :func:`millrace.operators.sequence.running_scan`).
    """
    kept = orders.where(F.col("order_date") >= date_lit(since)).select(
        "order_id",
        "customer_id",
        "product_id",
        "region",
        "product_category",
        "order_date",
        "order_amount",
    )
    scanned = running_scan(
        kept,
        by=["customer_id"],
        order=["order_date", "order_id"],
        chunk=[F.col("order_date"), F.shiftright(F.col("order_id"), ORDER_ID_BLOCK_BITS)],
        value="order_amount",
        seq_col="order_sequence",
        prev_col="previous_order_amount",
        total_col="running_total",
        total_type="decimal(20,2)",
    )
    return scanned.select(
        "order_id",
        "customer_id",
        "product_id",
        "region",
        "product_category",
        "order_date",
        "order_amount",
        "order_sequence",
        "previous_order_amount",
        "running_total",
        F.dayofweek("order_date").alias("day_of_week"),
        F.quarter("order_date").alias("quarter"),
        F.date_add("order_date", 30).alias("expected_next_order"),
    )


CLUSTER_COLUMNS = ("region", "product_category", "order_date")


def clustered(df: DataFrame, columns=CLUSTER_COLUMNS, files: int | None = None, tie_breaker: str | None = "order_id") -> DataFrame:
    """Range-partition and sort ``df`` on ``columns`` so each output file holds
    a narrow range of them; without ``files`` adaptive execution sizes the
    partitions.  ``tie_breaker`` is a last range key, so rows sharing one
    very common clustering value can still be cut across several files."""
    cols = [F.col(c).asc_nulls_first() for c in columns]
    if tie_breaker:
        cols.append(F.col(tie_breaker).asc_nulls_first())
    ranged = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def store_sales_clustered(lake: Lake, orders: DataFrame, since=SALES_SINCE) -> DataFrame:
    """Write ``sales_clustered`` with rows stored by region, category and date."""
    return lake.replace(clustered(sales_clustered(orders, since)), "sales_clustered")


SALES_CLUSTERED_SQL = """
SELECT order_id, customer_id, product_id, region, product_category, order_date, order_amount,
       CAST(row_number() OVER w AS INTEGER) AS order_sequence,
       lag(order_amount) OVER w AS previous_order_amount,
       CAST(sum(order_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS running_total,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(order_date + INTERVAL 30 DAY AS DATE) AS expected_next_order
FROM shop_orders
WHERE order_date >= DATE '2024-01-01'
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


# --- advanced customer profile ---------------------------------------------------
def advanced_customer_profile(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile with full name, age, recomputed tenure and a loyalty tier.

    The tier reads the *stored* ``years_active`` column; the output's
    ``years_active`` is recomputed from the registration date.
    """
    today = to_date(as_of)
    spent, stored_years = F.col("total_spent"), F.col("years_active")
    tier = first_match(
        [
            ((spent > 50000) & (stored_years > 5), "Platinum"),
            ((spent > 25000) & (stored_years > 3), "Gold"),
            ((spent > 10000) & (stored_years > 1), "Silver"),
        ],
        "Bronze",
    )
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "first_name",
        "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "phone",
        "birth_date",
        years_since(F.col("birth_date"), today).alias("age_years"),
        tier.alias("customer_tier"),
        "registration_date",
        years_since(F.col("registration_date"), today).alias("years_active"),
        "total_spent",
        "total_orders",
        "address_city",
        "address_state",
        "address_country",
        "latitude",
        "longitude",
        "preferences",
        "email_opt_in",
        "sms_opt_in",
        "marketing_opt_in",
        ts_lit(as_of).alias("profile_updated_at"),
    )


def store_advanced_customer_profile(lake: Lake, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lake.replace(advanced_customer_profile(customers, as_of), "advanced_customer_profile")


ADVANCED_CUSTOMER_PROFILE_SQL = """
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, phone, birth_date,
       datediff('day', birth_date, DATE '2024-11-01') / 365.25::DOUBLE AS age_years,
       CASE WHEN total_spent > 50000 AND years_active > 5 THEN 'Platinum'
            WHEN total_spent > 25000 AND years_active > 3 THEN 'Gold'
            WHEN total_spent > 10000 AND years_active > 1 THEN 'Silver'
            ELSE 'Bronze' END AS customer_tier,
       registration_date,
       datediff('day', registration_date, DATE '2024-11-01') / 365.25::DOUBLE AS years_active,
       total_spent, total_orders, address_city, address_state, address_country,
       latitude, longitude, preferences, email_opt_in, sms_opt_in, marketing_opt_in,
       TIMESTAMPTZ '2024-11-01 00:00:00+00' AS profile_updated_at
FROM customers
WHERE customer_id IS NOT NULL
"""


# --- hourly web metrics ------------------------------------------------------------
def hourly_metrics(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Hourly traffic, users, sessions, latency percentiles and errors per
    event type and source, from midnight ``days`` days before ``as_of``.

    Unique sessions use HyperLogLog++ at 2% relative standard deviation and
    the percentiles ``percentile_approx`` at its default accuracy (rank error
    1/10000); both merge partial results before the shuffle.  The exact
    distinct-user count is a separate two-level aggregate joined on the
    group keys: in one aggregate with the sketches, Spark's distinct rewrite
    would carry every sketch buffer once per (group, user) pair.
    """
    start = midnight_days_before(as_of, days)
    duration = F.col("duration_ms")
    recent = events.where(F.col("event_timestamp") >= ts_lit(start)).withColumn(
        "hour", F.date_trunc("hour", "event_timestamp")
    )
    keys = ["hour", "event_type", "source_system"]
    main = recent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("session_id", 0.01).alias("approx_unique_sessions"),
        F.percentile_approx(duration, [0.5, 0.95]).alias("_pct"),
        F.sort_array(F.collect_set("device_type")).alias("device_types"),
        F.stddev_samp(duration).alias("duration_stddev"),
        F.var_samp(duration).alias("duration_variance"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_count"),
        F.count_if(F.col("success_flag")).alias("success_count"),
    )
    users = (
        recent.where(F.col("user_id").isNotNull())
        .select(*keys, "user_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("unique_users"))
        .select(*[F.col(k).alias(f"_u_{k}") for k in keys], "unique_users")
    )
    on = (
        (main["hour"] == F.col("_u_hour"))
        & (main["event_type"] == F.col("_u_event_type"))
        & main["source_system"].eqNullSafe(F.col("_u_source_system"))
    )
    return main.join(users, on, "left").select(
        *keys,
        "event_count",
        F.coalesce(F.col("unique_users"), F.lit(0)).alias("unique_users"),
        "approx_unique_sessions",
        F.col("_pct")[0].alias("median_duration"),
        F.col("_pct")[1].alias("p95_duration"),
        "device_types",
        "duration_stddev",
        "duration_variance",
        "error_count",
        "success_count",
    )


def store_hourly_metrics(lake: Lake, events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Materialize ``hourly_metrics``; each refresh replaces the stored rows."""
    return MaterializedView(lake, "hourly_metrics", lambda: hourly_metrics(events, as_of)).refresh()


# --- incremental daily sales summary -----------------------------------------------------
def store_sales_summary_by_date(lake: Lake, orders: DataFrame, since=SALES_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write ``sales_summary`` partitioned by order date, so later refreshes can
    rewrite single dates."""
    df = sales_summary(orders, since, as_of)
    stored = lake.replace(df, "sales_summary", partition_by=("order_date",), properties=SALES_SUMMARY_PROPERTIES)
    return stored.select(*df.columns)


def refresh_sales_summary(
    lake: Lake, new_orders: DataFrame, orders_table: str = "shop_orders", since=SALES_SINCE, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Refresh ``sales_summary`` for the order dates ``new_orders`` touch.

    ``new_orders`` must already be in ``orders_table``; each touched date is
    recomputed from all of that date's stored orders, so late rows for old
    dates are absorbed exactly.  Other dates keep their stored files.
    """
    touched = touched_values(new_orders.where(F.col("order_date") >= date_lit(since)), "order_date")
    refresh_partitions(
        lake,
        "sales_summary",
        "order_date",
        touched,
        lambda rows: sales_summary(rows, since, as_of),
        lake.table(orders_table),
        "order_date",
    )
    return lake.table("sales_summary").select(*sales_summary(lake.table(orders_table), since, as_of).columns)


def sales_summary_incremental(lake: Lake, orders: DataFrame, cut, since=SALES_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the summary from orders received before ``cut`` (by ``created_at``),
    then land the orders received since and refresh the dates they touch."""
    arrived = F.col("created_at") < ts_lit(cut)
    lake.replace(orders.where(arrived), "shop_orders")
    store_sales_summary_by_date(lake, lake.table("shop_orders"), since, as_of)
    increment = orders.where(~arrived)
    lake.append(increment, "shop_orders")
    return refresh_sales_summary(lake, increment, "shop_orders", since, as_of)
