import datetime as dt
import math
import random
import statistics

from millrace import jobs
from millrace.operators.selection import exact_medians
from millrace.plans import traffic
from millrace.sources.lake import Lake
from millrace.sources.shop import Sources
from tests.conftest import assert_same_rows



def _exact(metrics):
    return metrics.drop("approx_unique_sessions", "median_duration", "p95_duration")


def test_metrics_merged_from_batches(spark, sf001, duck001, odd, duck_odd):
    assert_same_rows(_exact(jobs.hourly_metrics_incremental(spark, sf001)), duck001, traffic.EXACT_METRICS_SQL)
    assert_same_rows(_exact(jobs.hourly_metrics_incremental(spark, odd)), duck_odd, traffic.EXACT_METRICS_SQL)


def test_a_repeated_batch_counts_once(spark, odd, duck_odd):
    lake, events = Lake.scratch(spark), Sources(spark, odd).web_events
    traffic.add_events(lake, events, 7)
    traffic.add_events(lake, events, 7)
    assert_same_rows(_exact(traffic.read_metrics(lake)), duck_odd, traffic.EXACT_METRICS_SQL)


def test_sketches_of_a_large_hour(spark):
    """Made-up events: one hour with 40,000 sessions, whose durations arrive in ascending batches."""
    lake = Lake.scratch(spark)
    n, hour = 60_000, dt.datetime(2024, 10, 31, 5)
    events = spark.range(n).selectExpr(
        "timestamp'2024-10-31 05:10:00' AS event_timestamp", "'view' AS event_type", "CAST(null AS string) AS source_system",
        "id % 100 AS user_id", "CAST(id % 40000 AS string) AS session_id", "CAST(id * 3 AS int) AS duration_ms",
        "'phone' AS device_type", "CAST(null AS string) AS error_code", "true AS success_flag", "id",
    )
    for batch in range(3):
        traffic.add_events(lake, events.where(f"id DIV {n // 3} = {batch}"), batch)
    [row] = traffic.read_metrics(lake).collect()
    assert (row.hour.replace(tzinfo=None), row.event_count, row.unique_users) == (hour, n, 100)
    assert abs(row.approx_unique_sessions - 40_000) <= 0.05 * 40_000
    for share, value in ((0.5, row.median_duration), (0.95, row.p95_duration)):
        assert value % 3 == 0 and abs(value / 3 + 1 - math.ceil(share * n)) <= 0.01 * n


def test_exact_medians(spark):
    """Groups of odd and even size, middles in two ranges, ties, negative and null values."""
    rng = random.Random(5)
    groups = {
        0: [5.25], 1: [999.99, 1000.0], 2: [-0.01, 0.0, 0.0, 5000.0], 3: [7.0] * 9 + [99999999.99] * 9,
        4: [round(rng.uniform(-5000, 5000), 2) for _ in range(501)], 5: [round(rng.expovariate(0.001), 2) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]] + [(6, None)]
    frame = spark.createDataFrame(rows, "k int, v double").selectExpr("k", "CAST(v AS decimal(10,2)) AS v")
    got = {row.k: row.median for row in exact_medians(frame, ["k"], "v", 1000).collect()}
    assert got.keys() == groups.keys()
    assert all(math.isclose(got[key], statistics.median(values), abs_tol=1e-6) for key, values in groups.items())
