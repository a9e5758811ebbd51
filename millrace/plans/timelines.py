"""What happened in which order: web sessions on their way to a purchase, payments
that follow each other too far apart, and how long stock kept its level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.sequence import running_scan, with_previous
from millrace.plans.orders import stock_level

EARTH_RADIUS_KM = 6371


# --- web sessions -------------------------------------------------------------
def _next_step(events: DataFrame, event_type: str, before: DataFrame, step: str) -> DataFrame:
    """Per session in ``before`` (session_id, time): the first ``event_type`` at or after that time."""
    return (
        events.where(F.col("event_type") == event_type)
        .join(before.select("session_id", F.col(before.columns[1]).alias("_since")), "session_id")
        .where(F.col("event_timestamp") >= F.col("_since"))
        .groupBy("session_id")
        .agg(F.min("event_timestamp").alias(step))
    )


def conversion_funnel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per traffic source: sessions that viewed a page, then filled a cart, then purchased."""
    events = events.where(F.col("session_id").isNotNull()).select("session_id", "event_type", "event_timestamp")
    viewed = (
        events.where(F.col("event_type") == "page_view").groupBy("session_id").agg(F.min("event_timestamp").alias("viewed_at"))
    )
    carted = _next_step(events, "add_to_cart", viewed, "carted_at")
    purchased = _next_step(events, "purchase", carted, "purchased_at")
    steps = sessions.select("session_id", "traffic_source")
    for step in (viewed, carted, purchased):
        steps = steps.join(step, "session_id", "left")
    micros = F.unix_micros("purchased_at") - F.unix_micros("viewed_at")
    counts = steps.groupBy("traffic_source").agg(
        F.count("*").alias("sessions"),
        F.count("viewed_at").alias("viewed"),
        F.count("carted_at").alias("carted"),
        F.count("purchased_at").alias("purchased"),
        F.sum(micros).alias("_micros"),
    )
    return counts.select(
        "traffic_source",
        "sessions",
        "viewed",
        "carted",
        "purchased",
        F.try_divide("carted", "viewed").alias("cart_rate"),
        F.try_divide("purchased", "carted").alias("purchase_rate"),
        F.try_divide(F.col("_micros") / 1_000_000, F.col("purchased")).alias("avg_seconds_to_purchase"),
    )


CONVERSION_FUNNEL_SQL = """
WITH v AS (
  SELECT session_id, min(event_timestamp) AS t FROM web_events WHERE event_type = 'page_view' GROUP BY 1
), c AS (
  SELECT e.session_id, min(e.event_timestamp) AS t FROM web_events e JOIN v ON e.session_id = v.session_id
  WHERE e.event_type = 'add_to_cart' AND e.event_timestamp >= v.t GROUP BY 1
), p AS (
  SELECT e.session_id, min(e.event_timestamp) AS t FROM web_events e JOIN c ON e.session_id = c.session_id
  WHERE e.event_type = 'purchase' AND e.event_timestamp >= c.t GROUP BY 1
)
SELECT s.traffic_source, count(*) AS sessions, count(v.t) AS viewed, count(c.t) AS carted, count(p.t) AS purchased,
       count(c.t) / nullif(count(v.t), 0) AS cart_rate, count(p.t) / nullif(count(c.t), 0) AS purchase_rate,
       avg(epoch_us(p.t) - epoch_us(v.t)) / 1e6 AS avg_seconds_to_purchase
FROM user_sessions s LEFT JOIN v ON s.session_id = v.session_id
     LEFT JOIN c ON s.session_id = c.session_id LEFT JOIN p ON s.session_id = p.session_id
GROUP BY 1
"""


# --- payments -----------------------------------------------------------------
def distance_km(latitude1: Column, longitude1: Column, latitude2: Column, longitude2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    north = F.sin(F.radians(latitude2 - latitude1) / 2)
    east = F.sin(F.radians(longitude2 - longitude1) / 2)
    part = north * north + F.cos(F.radians(latitude1)) * F.cos(F.radians(latitude2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def impossible_travel(payments: DataFrame, max_speed: float = 900) -> DataFrame:
    """Payments that only somebody faster than ``max_speed`` km/h could have made after the one before."""
    columns = ["transaction_id", "transaction_timestamp", "latitude", "longitude"]
    located = payments.select("customer_id", *columns).dropna(subset=["customer_id", "latitude", "longitude"]).distinct()
    # By the hour, so that one busy customer is spread over many tasks.
    followed = with_previous(
        located, ["customer_id"], ["transaction_timestamp", "transaction_id"], F.date_trunc("hour", "transaction_timestamp"), columns
    ).where(F.col("previous").isNotNull())
    micros = F.unix_micros("transaction_timestamp") - F.unix_micros("previous.transaction_timestamp")
    moved = (F.col("latitude") != F.col("previous.latitude")) | (F.col("longitude") != F.col("previous.longitude"))
    measured = followed.select(
        "transaction_id",
        "customer_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        "transaction_timestamp",
        distance_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude")).alias("distance_km"),
        (micros / 3_600_000_000).alias("hours_between"),
        moved.alias("moved"),
    ).withColumn("speed_kmh", F.try_divide("distance_km", "hours_between"))
    return measured.where((F.col("speed_kmh") > max_speed) | ((F.col("hours_between") == 0) & F.col("moved"))).drop("moved")


IMPOSSIBLE_TRAVEL_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_timestamp AS ts, latitude AS lat, longitude AS lon
  FROM payment_files WHERE customer_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), q AS (
  SELECT *, lag(transaction_id) OVER w AS previous_id, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id)
), d AS (
  SELECT *, (epoch_us(ts) - epoch_us(ts0)) / 3.6e9 AS hours_between,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
             + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS distance_km
  FROM q WHERE previous_id IS NOT NULL
)
SELECT transaction_id, customer_id, previous_id AS previous_transaction_id, ts AS transaction_timestamp, distance_km,
       hours_between, distance_km / nullif(hours_between, 0) AS speed_kmh
FROM d WHERE distance_km / nullif(hours_between, 0) > 900 OR (hours_between = 0 AND (lat != lat0 OR lon != lon0))
"""


# --- stock --------------------------------------------------------------------
def stock_status_history(readings: DataFrame) -> DataFrame:
    """One row per unbroken run of readings with the same stock level, per product and warehouse."""
    item, order, hour = ["product_id", "warehouse_id"], ["last_updated", "update_id"], F.date_trunc("hour", "last_updated")
    levels = (
        readings.where(F.col("last_updated").isNotNull())
        .select(*item, *order, "available_quantity", stock_level(F.col("available_quantity")).alias("stock_status"))
        .distinct()
    )
    followed = with_previous(levels, item, order, hour, ["stock_status"])
    starts = (~F.col("previous.stock_status").eqNullSafe(F.col("stock_status"))).cast("int")
    numbered = running_scan(
        followed.withColumn("starts", starts).drop("previous"), item, order, [hour], "starts", total_col="period_number", total_type="int"
    )
    periods = numbered.groupBy(*item, "period_number").agg(
        F.first("stock_status").alias("stock_status"),
        F.min("last_updated").alias("valid_from"),
        F.count("*").alias("reading_count"),
        F.min("available_quantity").alias("min_quantity"),
    )
    following = periods.select(*item, (F.col("period_number") - 1).alias("period_number"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, [*item, "period_number"], "left").select(
        *item,
        "period_number",
        "stock_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "reading_count",
        "min_quantity",
    )


STOCK_STATUS_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT update_id, product_id, warehouse_id, last_updated, available_quantity AS q,
         CASE WHEN available_quantity = 0 THEN 'Out of Stock' WHEN available_quantity < 20 THEN 'Low Stock'
              WHEN available_quantity < 50 THEN 'Medium Stock' ELSE 'High Stock' END AS stock_status
  FROM stock_updates WHERE last_updated IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(stock_status) OVER w = stock_status THEN 0 ELSE 1 END AS starts
  FROM r WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY last_updated, update_id)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY product_id, warehouse_id ORDER BY last_updated, update_id) AS period_number FROM s
), p AS (
  SELECT product_id, warehouse_id, CAST(period_number AS INTEGER) AS period_number, min(stock_status) AS stock_status,
         min(last_updated) AS valid_from, count(*) AS reading_count, min(q) AS min_quantity
  FROM n GROUP BY 1, 2, 3
)
SELECT product_id, warehouse_id, period_number, stock_status, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, reading_count, min_quantity
FROM p WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY period_number)
"""
