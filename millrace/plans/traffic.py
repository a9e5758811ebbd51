"""Hourly web metrics kept current from new events alone.

Every batch of events is stored as partial results that can be merged: sums
and counts, a sketch of the sessions, a sketch of the durations, and the
distinct users.  Readers merge the batches, so no event is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import midnight_days_before, ts_lit
from millrace.session import DEFAULT_AS_OF
from millrace.sources.lake import Lake

HOURLY_PARTS = "hourly_metric_parts"
HOURLY_USERS = "hourly_metric_users"
GROUP = ("hour", "event_type", "source_system")

# 2^14 registers estimate the sessions within about 0.8 %; a duration sketch
# of this size returns values within about 0.5 % of the exact rank.
SESSION_SKETCH_BITS = 14
DURATION_SKETCH_SIZE = 800


def hourly_parts(events: DataFrame) -> DataFrame:
    """Mergeable metrics of ``events`` per hour, event type and source."""
    duration = F.col("duration_ms").cast("long")
    exact = duration.cast("decimal(19,0)")
    return events.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour"), "event_type", "source_system").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_agg("session_id", SESSION_SKETCH_BITS).alias("sessions"),
        F.kll_sketch_agg_bigint(duration, DURATION_SKETCH_SIZE).alias("durations"),
        F.count(duration).alias("duration_count"),
        F.sum(exact).cast("decimal(38,0)").alias("duration_sum"),
        F.sum(exact * exact).cast("decimal(38,0)").alias("duration_squares"),
        F.collect_set("device_type").alias("device_types"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_count"),
        F.count_if(F.col("success_flag")).alias("success_count"),
    )


def hourly_users(events: DataFrame) -> DataFrame:
    """The distinct users of ``events`` per hour, event type and source."""
    hour = F.date_trunc("hour", "event_timestamp").alias("hour")
    return events.where("user_id IS NOT NULL").select(hour, "event_type", "source_system", "user_id").distinct()


def add_events(lake: Lake, events: DataFrame, batch: int) -> None:
    """Store the partial results of a batch of new events.

    A batch that is stored again, after a stop half way, replaces itself.
    """
    for table, rows in ((HOURLY_PARTS, hourly_parts(events)), (HOURLY_USERS, hourly_users(events))):
        rows = rows.withColumn("batch", F.lit(batch).cast("long"))
        if not lake.exists(table):
            lake.create_empty(table, rows.schema, partition_by=("batch",))
        lake.overwrite_partitions(rows, table)


def read_metrics(lake: Lake, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The hourly metrics since midnight ``days`` days before ``as_of``, merged from all batches.

    Counts, users, devices and spread are exact.  Sessions and percentiles
    come from the merged sketches.
    """
    recent = F.col("hour") >= ts_lit(midnight_days_before(as_of, days))
    merged = lake.table(HOURLY_PARTS).where(recent).groupBy(*GROUP).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_unique_sessions"),
        F.kll_merge_agg_bigint("durations", DURATION_SKETCH_SIZE).alias("_durations"),
        F.sum("duration_count").alias("_n"),
        F.sum("duration_sum").cast("decimal(38,0)").alias("_sum"),
        F.sum("duration_squares").cast("decimal(38,0)").alias("_squares"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("device_types")))).alias("device_types"),
        F.sum("error_count").alias("error_count"),
        F.sum("success_count").alias("success_count"),
    )
    users = lake.table(HOURLY_USERS).where(recent).select(*GROUP, "user_id").distinct()
    users = users.groupBy(*(F.col(x).alias(f"_{x}") for x in GROUP)).agg(F.count(F.lit(1)).alias("_users"))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in GROUP]

    def percentile(share: float) -> F.Column:
        return F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_bigint("_durations", F.lit(share))).cast("int")

    # n * squares - sum^2 is exact, so close values don't cancel out.
    spread = (F.col("_n").cast("decimal(19,0)") * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")
    variance = F.when(F.col("_n") > 1, spread / (F.col("_n").cast("double") * (F.col("_n") - 1)))
    return merged.join(users, same, "left").select(
        *GROUP,
        "event_count",
        F.coalesce("_users", F.lit(0)).alias("unique_users"),
        "approx_unique_sessions",
        percentile(0.5).alias("median_duration"),
        percentile(0.95).alias("p95_duration"),
        "device_types",
        F.sqrt(variance).alias("duration_stddev"),
        variance.alias("duration_variance"),
        "error_count",
        "success_count",
    )


def hourly_metrics_incremental(lake: Lake, events: DataFrame, cut, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the metrics of the events received before ``cut``, then add those received since."""
    late = F.coalesce(F.col("received_at") >= ts_lit(cut), F.lit(True))
    add_events(lake, events.where(~late), 0)
    add_events(lake, events.where(late), 1)
    return read_metrics(lake, as_of)


# The metrics that don't come from sketches.
EXACT_METRICS_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour, event_type, source_system, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users,
       coalesce(list_sort(list(DISTINCT device_type) FILTER (WHERE device_type IS NOT NULL)), []) AS device_types,
       stddev_samp(duration_ms) AS duration_stddev, var_samp(duration_ms) AS duration_variance,
       count(error_code) AS error_count, count(*) FILTER (WHERE success_flag) AS success_count
FROM web_events WHERE event_timestamp >= TIMESTAMPTZ '2024-10-25 00:00:00+00'
GROUP BY ALL
"""
