from millrace import jobs
from millrace.plans import checks, payments
from tests.conftest import assert_same_rows


def test_bronze_transactions(spark, odd, duck_odd):
    assert_same_rows(jobs.bronze_transactions(spark, odd), duck_odd, payments.BRONZE_TRANSACTIONS_SQL)


def test_silver_transactions(spark, sf001, duck001):
    assert_same_rows(jobs.silver_transactions(spark, sf001), duck001, payments.SILVER_TRANSACTIONS_SQL)


def test_silver_transactions_odd(spark, odd, duck_odd):
    assert_same_rows(jobs.silver_transactions(spark, odd), duck_odd, payments.SILVER_TRANSACTIONS_SQL)


def test_gold_daily_merchant_summary(spark, sf001, duck001):
    assert_same_rows(
        jobs.gold_daily_merchant_summary(spark, sf001), duck001, payments.GOLD_DAILY_MERCHANT_SUMMARY_SQL
    )


def test_payment_layers_refresh(spark, sf001, duck001):
    got = {r.layer: r.record_count for r in jobs.payment_layers_refresh(spark, sf001).collect()}
    n = duck001.sql("SELECT count(*) FROM payment_files").fetchall()[0][0]
    gold = duck001.sql(f"SELECT count(*) FROM ({payments.GOLD_DAILY_MERCHANT_SUMMARY_SQL})").fetchall()[0][0]
    assert got == {"bronze": n, "silver": n, "gold": gold}


def test_deduplicate_transactions(spark, odd, duck_odd):
    df = jobs.deduplicate_transactions(spark, odd)
    assert_same_rows(df, duck_odd, payments.DEDUPLICATE_TRANSACTIONS_SQL)


def test_check_payment_constraints(spark, sf001, duck001):
    assert_same_rows(jobs.check_payment_constraints(spark, sf001), duck001, checks.CHECK_PAYMENT_CONSTRAINTS_SQL)


def test_merchant_risk_flags(spark, odd, duck_odd):
    assert_same_rows(jobs.merchant_risk_flags(spark, odd), duck_odd, payments.MERCHANT_RISK_FLAGS_SQL)
