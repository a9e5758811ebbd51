from pyspark.sql import functions as F

from millrace import jobs
from millrace.plans import retail
from tests.conftest import assert_same_rows


def test_sales_summary_matches_sql(spark, sf001, duck001):
    df = jobs.sales_summary(spark, sf001)
    assert_same_rows(df, duck001, retail.SALES_SUMMARY_SQL)


def test_customer_analytics_matches_sql(spark, sf001, duck001):
    df = jobs.customer_analytics(spark, sf001)
    assert_same_rows(df, duck001, retail.CUSTOMER_ANALYTICS_SQL)


def test_sales_clustered_matches_sql(spark, sf001, duck001):
    df = jobs.sales_clustered(spark, sf001)
    assert_same_rows(df, duck001, retail.SALES_CLUSTERED_SQL)


def test_sales_clustered_on_odd_rows(spark, odd, duck_odd):
    df = jobs.sales_clustered(spark, odd)
    assert_same_rows(df, duck_odd, retail.SALES_CLUSTERED_SQL)


def test_advanced_customer_profile_matches_sql(spark, sf001, duck001):
    df = jobs.advanced_customer_profile(spark, sf001)
    assert_same_rows(df, duck001, retail.ADVANCED_CUSTOMER_PROFILE_SQL)


def test_hourly_metrics_exact_parts(spark, sf001, duck001):
    df = jobs.hourly_metrics(spark, sf001)
    exact = df.select(
        "hour", "event_type", "source_system", "event_count", "unique_users",
        "error_count", "success_count",
    )
    sql = """
    SELECT date_trunc('hour', event_timestamp) AS hour, event_type, source_system,
           count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(error_code) AS error_count, count(*) FILTER (WHERE success_flag) AS success_count
    FROM web_events WHERE event_timestamp >= TIMESTAMPTZ '2024-10-25 00:00:00+00'
    GROUP BY ALL
    """
    assert_same_rows(exact, duck001, sql)
    # Percentiles are actual values whose rank is within 1% of the exact rank.
    checked = duck001.sql("""
      SELECT date_trunc('hour', event_timestamp) AS hour, event_type, source_system,
             list(duration_ms ORDER BY duration_ms) FILTER (WHERE duration_ms IS NOT NULL) AS d,
             count(DISTINCT session_id) AS s
      FROM web_events WHERE event_timestamp >= TIMESTAMPTZ '2024-10-25 00:00:00+00'
      GROUP BY ALL""").fetchall()
    import datetime as dt
    got = {
        (r.hour.replace(tzinfo=None), r.event_type, r.source_system): r
        for r in df.collect()
    }
    for hour, et, ss, durations, sessions in checked:
        r = got[(hour.astimezone(dt.timezone.utc).replace(tzinfo=None), et, ss)]
        assert abs(r.approx_unique_sessions - sessions) <= 0.05 * sessions
        if not durations:
            assert r.median_duration is None
            continue
        n = len(durations)
        for p, v in ((0.5, r.median_duration), (0.95, r.p95_duration)):
            import math
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(durations) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
