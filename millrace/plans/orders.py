"""Order marts and the bronze -> silver -> gold order layers.

Text columns are grouped exactly as stored (no trimming or case folding)
except where a layer cleans them explicitly; NULL keys form their own group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import (
    band_above,
    band_below,
    first_match,
    full_name,
    json_text,
    mean,
    random_key,
    recode,
    ts_lit,
)
from millrace.operators.changes import update_where
from millrace.operators.sequence import rank_desc
from millrace.session import DEFAULT_AS_OF
from millrace.sources.lake import Lake, MaterializedView


def _revenue_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_revenue").desc_nulls_last())


# --- order summary ---------------------------------------------------------------
def order_summary_basic(orders: DataFrame) -> DataFrame:
    """Orders, revenue, mean and date range per region and category."""
    return orders.groupBy("region", "product_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_amount").alias("total_revenue"),
        mean("order_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def store_order_summary_basic(lake: Lake, orders: DataFrame) -> DataFrame:
    """Replace ``order_summary_basic``; the result is ordered by revenue, highest first."""
    return _revenue_first(lake.replace(order_summary_basic(orders), "order_summary_basic"))


ORDER_SUMMARY_BASIC_SQL = """
SELECT region, product_category, count(*) AS total_orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(order_amount) AS DOUBLE) / count(order_amount) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_orders GROUP BY region, product_category
ORDER BY total_revenue DESC NULLS LAST
"""


# --- customer analytics per order region --------------------------------------------
def customer_analytics_partitioned(customers: DataFrame, orders: DataFrame, materialize: bool = True) -> DataFrame:
    """Per customer and order region: spend, orders, rank within segment and
    region, value tier, newsletter status and purchase span.

    Orders are aggregated per (customer, region) before the join, and the
    rank is computed without sending a whole segment to one task
    (:func:`millrace.operators.sequence.rank_desc`).  The ranking reads its
    input several times, so with ``materialize`` the joined per-customer
    rows - far fewer than the orders - are checkpointed once and the orders
    are scanned once.
    """
    per_region = orders.groupBy("customer_id", "region").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("order_amount").alias("total_spent"),
        mean("order_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )
    profile = customers.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "email",
        "customer_segment",
        json_text(F.col("preferences"), "$.category").alias("preferred_category"),
        F.when(json_text(F.col("preferences"), "$.newsletter") == "true", "Subscribed")
        .otherwise("Not Subscribed")
        .alias("newsletter_status"),
    )
    joined = per_region.join(profile, "customer_id", "inner")
    if materialize:
        joined = joined.checkpoint()
    ranked = rank_desc(
        joined, ["customer_segment", "region"], "total_spent", "spending_rank_in_segment"
    )
    spent = F.col("total_spent")
    return ranked.select(
        "customer_id",
        "customer_name",
        "email",
        "region",
        "customer_segment",
        "preferred_category",
        "newsletter_status",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "spending_rank_in_segment",
        band_above(spent, [(2000, "High Value"), (1000, "Medium Value")], "Low Value").alias(
            "customer_value_tier"
        ),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_lifetime_days"),
    )


def store_customer_analytics_partitioned(lake: Lake, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Write the table partitioned by segment and region.

    Partition folders cannot tell empty text from NULL, so the rows are
    returned as computed rather than read back from the folders; they are
    checkpointed once so the write and the caller share one evaluation of
    the ranking.
    """
    df = customer_analytics_partitioned(customers, orders).checkpoint()
    lake.replace(df, "customer_analytics_partitioned", partition_by=("customer_segment", "region"))
    return df


CUSTOMER_ANALYTICS_PARTITIONED_SQL = """
WITH a AS (
  SELECT customer_id, region, count(order_id) AS total_orders,
         CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_spent,
         CAST(sum(order_amount) AS DOUBLE) / count(order_amount) AS avg_order_value,
         min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date
  FROM shop_orders GROUP BY customer_id, region
), j AS (
  SELECT a.*, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.customer_segment,
         CASE WHEN json_valid(c.preferences) THEN json_extract_string(c.preferences, '$.category') END
           AS preferred_category,
         CASE WHEN json_valid(c.preferences)
                   AND json_extract_string(c.preferences, '$.newsletter') = 'true'
              THEN 'Subscribed' ELSE 'Not Subscribed' END AS newsletter_status
  FROM a JOIN customers c ON a.customer_id = c.customer_id
)
SELECT customer_id, customer_name, email, region, customer_segment, preferred_category,
       newsletter_status, total_orders, total_spent, avg_order_value,
       CAST(rank() OVER (PARTITION BY customer_segment, region ORDER BY total_spent DESC NULLS LAST)
            AS INTEGER) AS spending_rank_in_segment,
       CASE WHEN total_spent > 2000 THEN 'High Value' WHEN total_spent > 1000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_value_tier,
       first_purchase_date, last_purchase_date,
       CAST(datediff('day', first_purchase_date, last_purchase_date) AS INTEGER) AS customer_lifetime_days
FROM j
"""


# --- inventory status -------------------------------------------------------------
def stock_level(stock: F.Column) -> F.Column:
    """The name of a stock level; an unknown one counts as high."""
    return first_match(
        [(stock == 0, "Out of Stock"), (stock < 20, "Low Stock"), (stock < 50, "Medium Stock")],
        "High Stock",
    )


def inventory_status(readings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Classify each inventory reading by stock level and price tier."""
    stock, price = F.col("available_quantity"), F.col("unit_price")
    price_tier = band_below(price, [(50, "Budget"), (200, "Mid-Range"), (500, "Premium")], "Luxury")
    return readings.select(
        random_key().alias("inventory_key"),
        "update_id",
        "product_id",
        "warehouse_id",
        "product_name",
        "category",
        stock.alias("current_stock"),
        price.alias("price"),
        stock_level(stock).alias("stock_status"),
        price_tier.alias("price_tier"),
        (stock * F.lit(Decimal("0.2"))).alias("reorder_point"),
        (stock * price).alias("inventory_value"),
        "last_updated",
        ts_lit(as_of).alias("processed_timestamp"),
    )


def store_inventory_status(lake: Lake, readings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lake.replace(inventory_status(readings, as_of), "inventory_status")


RESTATE_PRODUCTS = (10001, 10003)


def inventory_restate(
    lake: Lake,
    readings: DataFrame,
    product_ids=RESTATE_PRODUCTS,
    delta: int = -5,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Adjust stock of ``product_ids`` in the raw inventory and append their
    reclassified readings to ``inventory_status``; earlier rows stay.

    Stores the raw readings as ``product_inventory_raw`` and the status
    table, updates the raw table (``available_quantity + delta``, clock as
    ``last_updated``), then appends the status rows of the changed readings.
    """
    lake.replace(readings, "product_inventory_raw")
    store_inventory_status(lake, lake.table("product_inventory_raw"), as_of)
    chosen = F.col("product_id").isin(list(product_ids))
    updated = update_where(
        lake.table("product_inventory_raw"),
        chosen,
        {"available_quantity": F.col("available_quantity") + F.lit(delta), "last_updated": ts_lit(as_of)},
    )
    lake.replace(updated, "product_inventory_raw")
    changed = lake.table("product_inventory_raw").where(chosen)
    lake.append(inventory_status(changed, as_of), "inventory_status")
    return lake.table("inventory_status")


# --- materialized order analytics ----------------------------------------------------
def order_analytics(orders: DataFrame) -> DataFrame:
    """Per region and category: revenue spread, approximate quartiles, collected
    amounts, customers and payment methods, segment and payment splits, discounts.

    The percentiles are ``percentile_approx`` at its default accuracy, whose
    rank error is 1/10000 of the group size.
    """
    amount, discount = F.col("order_amount"), F.col("discount_amount")
    segment, method = F.col("customer_segment"), F.col("payment_method")

    def revenue_where(test):
        return F.coalesce(F.sum(F.when(test, amount)), F.lit(0)).cast("decimal(20,2)")

    return (
        orders.groupBy("region", "product_category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(amount).alias("total_revenue"),
            mean(amount).alias("avg_order_value"),
            F.stddev_samp(amount.cast("double")).alias("revenue_stddev"),
            F.percentile_approx(amount, [0.25, 0.5, 0.75, 0.95]).alias("_pct"),
            F.sort_array(F.collect_list(amount)).alias("all_order_amounts"),
            F.sort_array(F.collect_set("customer_id")).alias("unique_customers"),
            F.sort_array(F.collect_set(method)).alias("payment_methods_used"),
            F.count_if(segment == "Premium").alias("premium_orders"),
            F.count_if(segment == "Standard").alias("standard_orders"),
            revenue_where(method == "Credit Card").alias("credit_card_revenue"),
            revenue_where(method == "PayPal").alias("paypal_revenue"),
            mean(discount).alias("avg_discount"),
            F.sum(discount).alias("total_discounts_given"),
            F.count_if(discount > 0).alias("orders_with_discounts"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .select(
            "region",
            "product_category",
            "total_orders",
            "total_revenue",
            "avg_order_value",
            "revenue_stddev",
            F.col("_pct")[0].alias("revenue_25th_percentile"),
            F.col("_pct")[1].alias("revenue_median"),
            F.col("_pct")[2].alias("revenue_75th_percentile"),
            F.col("_pct")[3].alias("revenue_95th_percentile"),
            "all_order_amounts",
            "unique_customers",
            "payment_methods_used",
            "premium_orders",
            "standard_orders",
            "credit_card_revenue",
            "paypal_revenue",
            "avg_discount",
            "total_discounts_given",
            "orders_with_discounts",
            "first_order_date",
            "last_order_date",
            F.datediff("last_order_date", "first_order_date").alias("date_range_days"),
        )
    )


def store_order_analytics_materialized(lake: Lake, orders: DataFrame) -> DataFrame:
    """Materialize ``order_analytics_materialized``; each refresh is a full rebuild."""
    return MaterializedView(lake, "order_analytics_materialized", lambda: order_analytics(orders)).refresh()


def order_statistics_report(analytics: DataFrame) -> DataFrame:
    """Rounded per-group statistics from the stored order analytics."""
    return analytics.select(
        "region",
        "product_category",
        "total_orders",
        F.round("total_revenue", 2).cast("decimal(20,2)").alias("total_revenue"),
        F.round("avg_order_value", 2).alias("avg_order_value"),
        F.col("revenue_median").alias("median_order_value"),
        F.round("revenue_stddev", 2).alias("order_value_stddev"),
        F.size("unique_customers").alias("unique_customer_count"),
        "payment_methods_used",
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def orders_by_region(orders: DataFrame) -> DataFrame:
    """Order count and revenue per region, highest revenue first."""
    return _revenue_first(
        orders.groupBy("region").agg(
            F.count(F.lit(1)).alias("count"), F.sum("order_amount").alias("total_revenue")
        )
    )


ORDERS_BY_REGION_SQL = """
SELECT region, count(*) AS count, CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders GROUP BY region ORDER BY total_revenue DESC NULLS LAST
"""


# --- bronze -> silver -> gold orders ---------------------------------------------------
BRONZE_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "product_category",
    "order_date",
    "order_amount",
    "customer_segment",
    "payment_method",
    "discount_amount",
    "created_at",
)


def bronze_orders(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order rows unchanged plus ingestion time, source label and a random record id."""
    return orders.select(
        *BRONZE_ORDER_COLUMNS,
        ts_lit(as_of).alias("ingestion_timestamp"),
        F.lit("orders_table").alias("source_system"),
        random_key().alias("bronze_record_id"),
    )


# Geographic regions by upper-cased region name.
GEO_REGIONS = {"NORTH AMERICA": "Americas", "EUROPE": "EMEA", "ASIA PACIFIC": "APAC"}


def _trim_spaces(col):
    """Remove leading and trailing spaces (tabs and other white space stay)."""
    return F.trim(col)


def silver_orders(bronze: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean bronze orders: positive amounts only, normalised text, validated
    discounts, net amount, value tier, geographic region and a quality flag."""
    amount, discount = F.col("order_amount"), F.col("discount_amount")
    net = (amount - discount).alias("net_amount")
    flag = first_match(
        [
            (amount.isNull() | (amount <= 0), "INVALID_AMOUNT"),
            (F.col("customer_id").isNull(), "MISSING_CUSTOMER"),
            (F.col("product_id").isNull(), "MISSING_PRODUCT"),
        ],
        "VALID",
    )
    return bronze.where(amount > 0).select(
        "order_id",
        "customer_id",
        "product_id",
        F.upper(_trim_spaces(F.col("region"))).alias("region_clean"),
        F.upper(_trim_spaces(F.col("product_category"))).alias("product_category_clean"),
        "order_date",
        amount.alias("order_amount_validated"),
        "customer_segment",
        "payment_method",
        F.when(discount >= 0, discount).otherwise(F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias(
            "discount_amount_validated"
        ),
        net,
        band_above(amount - discount, [(1000, "High Value"), (500, "Medium Value")], "Low Value").alias(
            "transaction_tier"
        ),
        recode(F.upper(F.col("region")), GEO_REGIONS, "Other").alias("geo_region"),
        flag.alias("data_quality_flag"),
        ts_lit(as_of).alias("silver_processed_timestamp"),
        "bronze_record_id",
    )


def gold_regional_summary(silver: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, discounts, customers and order mix of valid silver orders per
    geographic region, cleaned region and category."""
    seg, method, tier = F.col("customer_segment"), F.col("payment_method"), F.col("transaction_tier")
    return (
        silver.where(F.col("data_quality_flag") == "VALID")
        .groupBy(
            "geo_region",
            F.col("region_clean").alias("region"),
            F.col("product_category_clean").alias("product_category"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("product_id").alias("unique_products"),
            F.sum("order_amount_validated").alias("gross_revenue"),
            F.sum("discount_amount_validated").alias("total_discounts"),
            F.sum("net_amount").alias("net_revenue"),
            mean("net_amount").alias("avg_transaction_value"),
            F.count_if(seg == "Premium").alias("premium_transactions"),
            F.count_if(seg == "Standard").alias("standard_transactions"),
            F.count_if(tier == "High Value").alias("high_value_transactions"),
            F.count_if(tier == "Medium Value").alias("medium_value_transactions"),
            F.count_if(tier == "Low Value").alias("low_value_transactions"),
            F.count_if(method == "Credit Card").alias("credit_card_transactions"),
            F.count_if(method == "PayPal").alias("paypal_transactions"),
            F.count_if(method == "Bank Transfer").alias("bank_transfer_transactions"),
            F.count(F.lit(1)).alias("valid_records"),
            F.lit(0).cast("bigint").alias("invalid_records"),
            F.min("order_date").alias("period_start"),
            F.max("order_date").alias("period_end"),
        )
        .withColumn("gold_processed_timestamp", ts_lit(as_of))
    )


def regional_kpi_report(gold: DataFrame) -> DataFrame:
    """Net revenue and average to cents, premium and high-value shares to 0.1%."""
    total = F.col("total_transactions")
    return gold.select(
        "geo_region",
        "region",
        "product_category",
        "total_transactions",
        "unique_customers",
        F.round("net_revenue", 2).cast("decimal(21,2)").alias("net_revenue"),
        F.round("avg_transaction_value", 2).alias("avg_transaction_value"),
        F.round(F.lit(100.0) * F.col("premium_transactions") / total, 1).alias("premium_pct"),
        F.round(F.lit(100.0) * F.col("high_value_transactions") / total, 1).alias("high_value_pct"),
    ).orderBy(F.col("net_revenue").desc_nulls_last())


def build_order_layers(
    lake: Lake, orders: DataFrame, as_of=DEFAULT_AS_OF, through: str = "gold"
) -> dict[str, DataFrame]:
    """Store bronze, then silver from stored bronze, then gold from stored silver,
    up to layer ``through``.

    Silver reads the record ids stored in bronze, so lineage ids stay
    stable.  Each rerun replaces the tables.
    """
    bronze = lake.replace(bronze_orders(orders, as_of), "bronze_orders")
    silver = lake.replace(silver_orders(bronze, as_of), "silver_orders")
    if through == "silver":
        return {"bronze": bronze, "silver": silver}
    gold_df = gold_regional_summary(silver, as_of)
    gold = lake.replace(gold_df, "gold_regional_summary", partition_by=("geo_region",))
    return {"bronze": bronze, "silver": silver, "gold": gold.select(*gold_df.columns)}


SILVER_ORDERS_SQL_BODY = """
SELECT order_id, customer_id, product_id,
       upper(regexp_replace(region, '^ +| +$', '', 'g')) AS region_clean,
       upper(regexp_replace(product_category, '^ +| +$', '', 'g')) AS product_category_clean,
       order_date, order_amount AS order_amount_validated, customer_segment, payment_method,
       CAST(CASE WHEN discount_amount >= 0 THEN discount_amount ELSE 0 END AS DECIMAL(10,2))
         AS discount_amount_validated,
       CAST(order_amount - discount_amount AS DECIMAL(11,2)) AS net_amount,
       CASE WHEN order_amount - discount_amount > 1000 THEN 'High Value'
            WHEN order_amount - discount_amount > 500 THEN 'Medium Value' ELSE 'Low Value' END
         AS transaction_tier,
       CASE upper(region) WHEN 'NORTH AMERICA' THEN 'Americas' WHEN 'EUROPE' THEN 'EMEA'
            WHEN 'ASIA PACIFIC' THEN 'APAC' ELSE 'Other' END AS geo_region,
       CASE WHEN order_amount IS NULL OR order_amount <= 0 THEN 'INVALID_AMOUNT'
            WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER'
            WHEN product_id IS NULL THEN 'MISSING_PRODUCT' ELSE 'VALID' END AS data_quality_flag,
       TIMESTAMPTZ '2024-11-01 00:00:00+00' AS silver_processed_timestamp
FROM shop_orders WHERE order_amount > 0
"""

GOLD_REGIONAL_SUMMARY_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL_BODY})
SELECT geo_region, region_clean AS region, product_category_clean AS product_category,
       count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       CAST(sum(order_amount_validated) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(discount_amount_validated) AS DECIMAL(20,2)) AS total_discounts,
       CAST(sum(net_amount) AS DECIMAL(21,2)) AS net_revenue,
       CAST(sum(net_amount) AS DOUBLE) / count(net_amount) AS avg_transaction_value,
       count(*) FILTER (WHERE customer_segment = 'Premium') AS premium_transactions,
       count(*) FILTER (WHERE customer_segment = 'Standard') AS standard_transactions,
       count(*) FILTER (WHERE transaction_tier = 'High Value') AS high_value_transactions,
       count(*) FILTER (WHERE transaction_tier = 'Medium Value') AS medium_value_transactions,
       count(*) FILTER (WHERE transaction_tier = 'Low Value') AS low_value_transactions,
       count(*) FILTER (WHERE payment_method = 'Credit Card') AS credit_card_transactions,
       count(*) FILTER (WHERE payment_method = 'PayPal') AS paypal_transactions,
       count(*) FILTER (WHERE payment_method = 'Bank Transfer') AS bank_transfer_transactions,
       count(*) AS valid_records, CAST(0 AS BIGINT) AS invalid_records,
       min(order_date) AS period_start, max(order_date) AS period_end,
       TIMESTAMPTZ '2024-11-01 00:00:00+00' AS gold_processed_timestamp
FROM s WHERE data_quality_flag = 'VALID'
GROUP BY ALL
"""

REGIONAL_KPI_REPORT_SQL = f"""
WITH g AS ({GOLD_REGIONAL_SUMMARY_SQL})
SELECT geo_region, region, product_category, total_transactions, unique_customers,
       CAST(round(net_revenue, 2) AS DECIMAL(21,2)) AS net_revenue,
       round(avg_transaction_value, 2) AS avg_transaction_value,
       round(100.0 * premium_transactions / total_transactions, 1) AS premium_pct,
       round(100.0 * high_value_transactions / total_transactions, 1) AS high_value_pct
FROM g ORDER BY net_revenue DESC NULLS LAST
"""

ORDER_LAYERS_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS record_count FROM shop_orders
UNION ALL SELECT 'silver', count(*) FROM shop_orders WHERE order_amount > 0
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_REGIONAL_SUMMARY_SQL})
"""


def _inventory_status_sql(readings: str) -> str:
    return f"""
SELECT update_id, product_id, warehouse_id, product_name, category, available_quantity AS current_stock,
       unit_price AS price,
       CASE WHEN available_quantity = 0 THEN 'Out of Stock' WHEN available_quantity < 20 THEN 'Low Stock'
            WHEN available_quantity < 50 THEN 'Medium Stock' ELSE 'High Stock' END AS stock_status,
       CASE WHEN unit_price < 50 THEN 'Budget' WHEN unit_price < 200 THEN 'Mid-Range'
            WHEN unit_price < 500 THEN 'Premium' ELSE 'Luxury' END AS price_tier,
       available_quantity / 5.0 AS reorder_point,
       CAST(available_quantity * unit_price AS DECIMAL(21,2)) AS inventory_value,
       last_updated, TIMESTAMPTZ '2024-11-01 00:00:00+00' AS processed_timestamp
FROM {readings}
"""


# Both without the random inventory_key.
INVENTORY_STATUS_SQL = _inventory_status_sql("stock_updates")
INVENTORY_RESTATE_SQL = f"""
{INVENTORY_STATUS_SQL} UNION ALL {_inventory_status_sql("""(
  SELECT * REPLACE (available_quantity - 5 AS available_quantity,
                    TIMESTAMPTZ '2024-11-01 00:00:00+00' AS last_updated)
  FROM stock_updates WHERE product_id IN (10001, 10003))""")}
"""

# Without the approximate median.
ORDER_STATISTICS_SQL = """
SELECT region, product_category, count(*) AS total_orders, CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
       round(avg(order_amount), 2) AS avg_order_value, round(stddev_samp(order_amount), 2) AS order_value_stddev,
       count(DISTINCT customer_id) AS unique_customer_count,
       coalesce(list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL)), []) AS payment_methods_used
FROM shop_orders GROUP BY ALL
"""
