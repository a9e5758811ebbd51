"""Late-arrival report: how much of each feed arrives after its business time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delay (seconds) after which a row counts as late, per feed.
LATE_AFTER_SECONDS = {
    "shop_orders": 86400,
    "web_events": 600,
    "payment_files": 86400,
    "stock_updates": 3600,
}


def _feed(df: DataFrame, name: str, business: Column, arrival: Column) -> DataFrame:
    delay = F.unix_micros(arrival) - F.unix_micros(business)
    return df.select(
        F.lit(name).alias("source"),
        F.to_date(business).alias("business_date"),
        (delay / F.lit(1_000_000)).alias("_delay"),
    ).where(F.col("business_date").isNotNull() & F.col("_delay").isNotNull())


def late_arrivals(orders: DataFrame, events: DataFrame, payments: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows, late rows, late share and largest delay (hours) per feed and business day.

    Business and arrival times: orders - the order date's midnight and
    ``created_at``; events - ``event_timestamp`` and ``received_at``;
    payments - ``transaction_timestamp`` and the landing day in the file
    path (``.../YYYYMMDD/...``); readings - ``last_updated`` and
    ``received_at``.  A row is late when its delay exceeds the feed's limit
    in ``LATE_AFTER_SECONDS``.
    """
    landing_day = F.try_to_timestamp(F.regexp_extract(F.col("landing_file"), r"/(\d{8})/", 1), F.lit("yyyyMMdd"))
    feeds = [
        _feed(orders, "shop_orders", F.col("order_date").cast("timestamp"), F.col("created_at")),
        _feed(events, "web_events", F.col("event_timestamp"), F.col("received_at")),
        _feed(payments, "payment_files", F.to_date("transaction_timestamp").cast("timestamp"), landing_day),
        _feed(readings, "stock_updates", F.col("last_updated"), F.col("received_at")),
    ]
    rows = reduce(DataFrame.unionByName, feeds)
    limit = F.element_at(
        F.create_map(*[x for k, v in LATE_AFTER_SECONDS.items() for x in (F.lit(k), F.lit(v))]), F.col("source")
    )
    return rows.groupBy("source", "business_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > limit).alias("late_rows"),
        (F.count_if(F.col("_delay") > limit) / F.count(F.lit(1))).alias("late_share"),
        F.round(F.max("_delay") / F.lit(3600.0), 3).alias("max_delay_hours"),
    )


LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT 'shop_orders' AS source, order_date AS business_date,
         (epoch_us(created_at) - epoch_us(CAST(order_date AS TIMESTAMPTZ))) / 1e6 AS d, 86400 AS lim
  FROM shop_orders
  UNION ALL
  SELECT 'web_events', CAST(event_timestamp AS DATE),
         (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6, 600 FROM web_events
  UNION ALL
  SELECT 'payment_files', CAST(transaction_timestamp AS DATE),
         (epoch_us(CAST(strptime(regexp_extract(landing_file, '/([0-9]{8})/', 1), '%Y%m%d') AS TIMESTAMPTZ))
          - epoch_us(CAST(CAST(transaction_timestamp AS DATE) AS TIMESTAMPTZ))) / 1e6, 86400
  FROM payment_files WHERE regexp_extract(landing_file, '/([0-9]{8})/', 1) <> ''
  UNION ALL
  SELECT 'stock_updates', CAST(last_updated AS DATE),
         (epoch_us(received_at) - epoch_us(last_updated)) / 1e6, 3600 FROM stock_updates
)
SELECT source, business_date, count(*) AS rows, count(*) FILTER (WHERE d > lim) AS late_rows,
       count(*) FILTER (WHERE d > lim) / count(*) AS late_share, round(max(d) / 3600.0, 3) AS max_delay_hours
FROM r WHERE business_date IS NOT NULL AND d IS NOT NULL
GROUP BY ALL
"""
