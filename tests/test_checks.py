import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.operators import quality
from millrace.plans import checks, reports
from millrace.sources.lake import Lake
from tests.conftest import assert_same_rows


def test_profile_sources(spark, odd, duck_odd):
    assert_same_rows(jobs.profile_sources(spark, odd), duck_odd, checks.PROFILE_SOURCES_SQL)


def test_profile_outputs(spark, odd, duck_odd):
    assert_same_rows(jobs.profile_outputs(spark, odd), duck_odd, checks.PROFILE_OUTPUTS_SQL)


def test_a_write_that_breaks_a_rule_stores_nothing(spark):
    """Made-up payments: the second one breaks the rule for amounts, or the third, whose amount is unknown."""
    lake = Lake.scratch(spark)
    good, bad, unknown = (spark.createDataFrame([(x,)], "amount int") for x in (1, -1, None))
    for broken in (bad, unknown):
        with pytest.raises(quality.ConstraintViolation):
            checks.checked_write(lake, good.union(broken), "payments", {"valid_amount": F.col("amount") > 0})
        assert not lake.exists("payments")
    checks.checked_write(lake, good, "payments", {"valid_amount": F.col("amount") > 0})
    assert lake.table("payments").count() == 1


def test_check_nulls(spark, sf001, duck001):
    assert_same_rows(jobs.check_nulls(spark, sf001), duck001, checks.CHECK_NULLS_SQL)


def test_check_domain(spark, sf001, duck001):
    assert_same_rows(jobs.check_domain(spark, sf001), duck001, checks.CHECK_DOMAIN_SQL)


def test_check_rules(spark, odd, duck_odd):
    assert_same_rows(jobs.check_rules(spark, odd), duck_odd, checks.CHECK_RULES_SQL)


def test_reconcile_totals(spark, odd, duck_odd):
    assert_same_rows(jobs.reconcile_totals(spark, odd), duck_odd, checks.RECONCILE_TOTALS_SQL)


def test_check_running_total(spark, sf001, duck001):
    df = jobs.check_running_total(spark, sf001)
    assert_same_rows(df, duck001, checks.CHECK_RUNNING_TOTAL_SQL)
    assert df.where("NOT (running_total <=> manual_running_total)").count() == 0


def test_reports(spark, sf001, duck001):
    assert_same_rows(jobs.regional_revenue(spark, sf001), duck001, reports.REGIONAL_REVENUE_SQL, ordered=True)
    assert_same_rows(jobs.segment_report(spark, sf001), duck001, reports.SEGMENT_REPORT_SQL, ordered=True)
    assert_same_rows(jobs.monthly_revenue(spark, sf001), duck001, reports.MONTHLY_REVENUE_SQL, ordered=True)
    assert_same_rows(jobs.spending_segments(spark, sf001), duck001, reports.SPENDING_SEGMENTS_SQL)


def test_deduplicate_events(spark, sf001, duck001):
    from millrace.streaming.feeds import FIRST_DELIVERY_EVENTS_SQL
    assert_same_rows(jobs.deduplicate_events(spark, sf001), duck001, FIRST_DELIVERY_EVENTS_SQL)


def test_deduplicate_events_odd_rows(spark, odd, duck_odd):
    """Where copies of an id share the earliest time but differ, the tie breaks on
    the other columns, so the pick is fixed."""
    out = jobs.deduplicate_events(spark, odd)
    src = spark.read.parquet(f"{odd}/web_events.parquet")
    assert out.count() == src.select("event_id").distinct().count()
    earliest = src.groupBy("event_id").agg(F.min("received_at").alias("received_at"))
    assert out.join(earliest, ["event_id", "received_at"], "left_anti").count() == 0
    assert out.subtract(src).count() == 0
    from millrace.streaming.feeds import FIRST_DELIVERY_EVENTS_SQL
    assert_same_rows(out, duck_odd, FIRST_DELIVERY_EVENTS_SQL)


def test_preview_rows(spark, odd, duck_odd):
    got = jobs.preview_rows(spark, odd).collect()
    want = duck_odd.sql("SELECT order_id FROM shop_orders ORDER BY order_id LIMIT 20").fetchall()
    assert [r.order_id for r in got] == [r[0] for r in want]
