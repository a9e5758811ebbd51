from millrace import jobs
from millrace.plans import enriched
from tests.conftest import assert_same_rows


def test_merchant_daily_enriched(spark, sf001, duck001):
    assert_same_rows(jobs.merchant_daily_enriched(spark, sf001), duck001, enriched.MERCHANT_DAILY_ENRICHED_SQL)


def test_stock_value_by_category(spark, odd, duck_odd):
    assert_same_rows(jobs.stock_value_by_category(spark, odd), duck_odd, enriched.STOCK_VALUE_BY_CATEGORY_SQL)


def test_session_metrics(spark, odd, duck_odd):
    assert_same_rows(jobs.session_metrics(spark, odd), duck_odd, enriched.SESSION_METRICS_SQL)


def test_late_arrivals(spark, odd, duck_odd):
    from millrace.plans import arrivals
    assert_same_rows(jobs.late_arrivals(spark, odd), duck_odd, arrivals.LATE_ARRIVALS_SQL)


def test_product_sales_ranking(spark, odd, duck_odd):
    from millrace.plans import products
    assert_same_rows(jobs.product_sales_ranking(spark, odd), duck_odd, products.PRODUCT_SALES_RANKING_SQL)


def test_session_activity(spark, odd, duck_odd):
    from millrace.plans import products
    assert_same_rows(jobs.session_activity(spark, odd), duck_odd, products.SESSION_ACTIVITY_SQL)


def test_customer_cohorts(spark, odd, duck_odd):
    from millrace.plans import products
    assert_same_rows(jobs.customer_cohorts(spark, odd), duck_odd, products.CUSTOMER_COHORTS_SQL)
