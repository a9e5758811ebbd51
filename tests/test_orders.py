import re

from millrace import jobs
from millrace.plans import orders
from tests.conftest import assert_same_rows

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_order_summary_basic(spark, sf001, duck001):
    assert_same_rows(jobs.order_summary_basic(spark, sf001), duck001, orders.ORDER_SUMMARY_BASIC_SQL, ordered=True)


def test_orders_by_region(spark, odd, duck_odd):
    assert_same_rows(jobs.orders_by_region(spark, odd), duck_odd, orders.ORDERS_BY_REGION_SQL, ordered=True)


def test_customer_analytics_partitioned(spark, sf001, duck001):
    df = jobs.customer_analytics_partitioned(spark, sf001)
    assert_same_rows(df, duck001, orders.CUSTOMER_ANALYTICS_PARTITIONED_SQL)


def test_customer_analytics_partitioned_odd(spark, odd, duck_odd):
    df = jobs.customer_analytics_partitioned(spark, odd)
    assert_same_rows(df, duck_odd, orders.CUSTOMER_ANALYTICS_PARTITIONED_SQL)


def test_gold_regional_summary(spark, sf001, duck001):
    assert_same_rows(jobs.gold_regional_summary(spark, sf001), duck001, orders.GOLD_REGIONAL_SUMMARY_SQL)


def test_regional_kpi_report(spark, odd, duck_odd):
    assert_same_rows(jobs.regional_kpi_report(spark, odd), duck_odd, orders.REGIONAL_KPI_REPORT_SQL)


def test_silver_orders_keeps_bronze_ids(spark, sf001, duck001):
    silver = jobs.silver_orders(spark, sf001)
    body = orders.SILVER_ORDERS_SQL_BODY
    assert_same_rows(silver.drop("bronze_record_id"), duck001, body)
    ids = silver.select("bronze_record_id").collect()
    assert all(UUID.match(r[0]) for r in ids)
    assert len({r[0] for r in ids}) == len(ids)


def test_order_layers_refresh(spark, sf001, duck001):
    counts = {r.layer: r.record_count for r in jobs.order_layers_refresh(spark, sf001).collect()}
    want_bronze = duck001.sql("SELECT count(*) FROM shop_orders").fetchall()[0][0]
    want_silver = duck001.sql("SELECT count(*) FROM shop_orders WHERE order_amount > 0").fetchall()[0][0]
    want_gold = duck001.sql(f"SELECT count(*) FROM ({orders.GOLD_REGIONAL_SUMMARY_SQL})").fetchall()[0][0]
    assert counts == {"bronze": want_bronze, "silver": want_silver, "gold": want_gold}


def test_inventory_status_and_restate(spark, odd, duck_odd):
    status = jobs.inventory_status(spark, odd)
    n = duck_odd.sql("SELECT count(*) FROM stock_updates").fetchall()[0][0]
    rows = status.collect()
    assert len(rows) == n
    assert len({r.inventory_key for r in rows}) == n
    assert status.schema["reorder_point"].dataType.simpleString() == "decimal(12,1)"
    assert status.schema["inventory_value"].dataType.simpleString() == "decimal(21,2)"
    assert_same_rows(status.drop("inventory_key"), duck_odd, orders.INVENTORY_STATUS_SQL)
    restated = jobs.inventory_restate(spark, odd)
    assert_same_rows(restated.drop("inventory_key"), duck_odd, orders.INVENTORY_RESTATE_SQL)
    assert restated.select("inventory_key").distinct().count() == restated.count()


def test_bronze_orders(spark, odd, duck_odd):
    bronze = jobs.bronze_orders(spark, odd)
    sql = """
    SELECT order_id, customer_id, product_id, region, product_category, order_date, order_amount, customer_segment,
           payment_method, discount_amount, created_at,
           TIMESTAMPTZ '2024-11-01 00:00:00+00' AS ingestion_timestamp, 'orders_table' AS source_system
    FROM shop_orders
    """
    assert_same_rows(bronze.drop("bronze_record_id"), duck_odd, sql)
    ids = [r[0] for r in bronze.select("bronze_record_id").collect()]
    assert all(map(UUID.match, ids)) and len(set(ids)) == len(ids)


def test_order_analytics_materialized(spark, sf001, duck001):
    df = jobs.order_analytics_materialized(spark, sf001)
    exact = df.select(
        "region", "product_category", "total_orders", "total_revenue", "premium_orders",
        "standard_orders", "credit_card_revenue", "paypal_revenue", "total_discounts_given",
        "orders_with_discounts", "date_range_days", "payment_methods_used",
    )
    sql = """
    SELECT region, product_category, count(*) AS total_orders,
           CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
           count(*) FILTER (WHERE customer_segment = 'Premium') AS premium_orders,
           count(*) FILTER (WHERE customer_segment = 'Standard') AS standard_orders,
           coalesce(sum(order_amount) FILTER (WHERE payment_method = 'Credit Card'), 0) AS credit_card_revenue,
           coalesce(sum(order_amount) FILTER (WHERE payment_method = 'PayPal'), 0) AS paypal_revenue,
           sum(discount_amount) AS total_discounts_given,
           count(*) FILTER (WHERE discount_amount > 0) AS orders_with_discounts,
           CAST(datediff('day', min(order_date), max(order_date)) AS INTEGER) AS date_range_days,
           list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL)) AS payment_methods_used
    FROM shop_orders GROUP BY ALL
    """
    assert_same_rows(exact, duck001, sql)
    for r in df.limit(5).collect():
        amounts = r.all_order_amounts
        assert amounts == sorted(amounts)
        for p, v in ((0.25, r.revenue_25th_percentile), (0.5, r.revenue_median), (0.95, r.revenue_95th_percentile)):
            import math
            n = len(amounts)
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(amounts) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
    report = jobs.order_statistics_report(spark, sf001)
    assert_same_rows(report.drop("median_order_value"), duck001, orders.ORDER_STATISTICS_SQL)
    medians = {(r.region, r.product_category): r.revenue_median for r in df.collect()}
    assert {(r.region, r.product_category): r.median_order_value for r in report.collect()} == medians
    revenue = [r.total_revenue for r in report.collect()]
    assert revenue == sorted(revenue, reverse=True)
