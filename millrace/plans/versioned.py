"""The versioned orders table: created empty, loaded, repriced and pruned,
with every version readable and its change rows recorded.

Version ``k`` is committed at ``as_of + k`` minutes.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import ts_lit
from millrace.operators.history import TrackedTable
from millrace.operators.layout import input_bytes
from millrace.session import DEFAULT_AS_OF, to_utc
from millrace.sources.lake import Lake

ORDERS_ADVANCED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_amount", T.DecimalType(10, 2)),
        T.StructField("discount_amount", T.DecimalType(10, 2)),
        T.StructField("net_amount", T.DecimalType(11, 2)),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_quarter", T.StringType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("updated_timestamp", T.TimestampType()),
    ]
)

LOADED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "product_category",
    "order_date",
    "order_amount",
    "discount_amount",
)

# Columns computed from others on every insert and update.
GENERATED = {
    "net_amount": lambda: F.col("order_amount") - F.col("discount_amount"),
    "order_year": lambda: F.year("order_date"),
    "order_quarter": lambda: F.concat(
        F.lit("Q"), F.quarter("order_date").cast("string"), F.lit("-"), F.year("order_date").cast("string")
    ),
}

# Columns filled when an insert leaves them out.
DEFAULTS = {"created_timestamp": lambda clock: ts_lit(clock)}

REPRICE_REGION = "North America"
REPRICE_FACTOR = Decimal("1.1")
SMALL_ORDER_LIMIT = 500


def clock_at(as_of, version: int) -> dt.datetime:
    return to_utc(as_of) + dt.timedelta(minutes=version)


# Bytes of source data per key bucket of the current-rows table, and the most buckets.
BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 4096


def bucket_count(source: DataFrame) -> int:
    """Key buckets for a table loaded from ``source``: one per 256 MiB scanned."""
    return max(1, min(MAX_BUCKETS, math.ceil(input_bytes(source) / BUCKET_BYTES)))


def orders_advanced(lake: Lake, buckets: int = 1) -> TrackedTable:
    return TrackedTable(lake, "orders_advanced", ["order_id"], GENERATED, DEFAULTS, buckets=buckets)


def build_orders_advanced(lake: Lake, orders: DataFrame, as_of=DEFAULT_AS_OF) -> TrackedTable:
    """Versions 0-3: create empty, load the distinct orders, reprice one region
    by 10% (rounded half up to cents), delete orders under 500 (NULL amounts stay).

    The current-rows table gets one key bucket per 256 MiB of orders, so a
    commit rewrites only the buckets its changes touch."""
    table = orders_advanced(lake, bucket_count(orders))
    table.create(ORDERS_ADVANCED_SCHEMA, clock_at(as_of, 0))
    clock1 = clock_at(as_of, 1)
    loaded = orders.select(*LOADED_COLUMNS).distinct().withColumn("updated_timestamp", ts_lit(clock1))
    table.insert(loaded, clock1, {"mode": "Append", "source": "shop_orders"})
    clock2 = clock_at(as_of, 2)
    table.update(
        F.col("region") == REPRICE_REGION,
        {
            "order_amount": F.round(F.col("order_amount") * F.lit(REPRICE_FACTOR), 2),
            "updated_timestamp": ts_lit(clock2),
        },
        clock2,
        {"predicate": f"region = '{REPRICE_REGION}'", "set": f"order_amount * {REPRICE_FACTOR}"},
    )
    table.delete(
        F.col("order_amount") < SMALL_ORDER_LIMIT,
        clock_at(as_of, 3),
        {"predicate": f"order_amount < {SMALL_ORDER_LIMIT}"},
    )
    return table


def compare_versions(table: TrackedTable, other: int = 0) -> DataFrame:
    """Row count and mean order amount (to cents) of the current version and ``other``."""

    def stats(df: DataFrame, label: str) -> DataFrame:
        amount = F.col("order_amount")
        mean = F.try_divide(F.sum(amount), F.count(amount))
        return df.agg(
            F.lit(label).alias("version"),
            F.count(F.lit(1)).alias("record_count"),
            F.round(mean, 2).cast("decimal(14,2)").alias("avg_amount"),
        )

    return stats(table.current(), "Current").unionByName(stats(table.version_as_of(other), f"Version {other}"))


def readable_versions(table: TrackedTable) -> DataFrame:
    """Each readable version with its row count."""
    from functools import reduce

    parts = [
        table.version_as_of(r.version).agg(
            F.lit(r.version).cast("bigint").alias("version"), F.count(F.lit(1)).alias("record_count")
        )
        for r in table.versions()
    ]
    return reduce(DataFrame.unionByName, parts)


_VERSION1 = """
SELECT DISTINCT order_id, customer_id, product_id, region, product_category, order_date, order_amount,
       discount_amount
FROM shop_orders
"""

_GEN = """
CAST(order_amount - discount_amount AS DECIMAL(11,2)) AS net_amount,
CAST(year(order_date) AS INTEGER) AS order_year,
'Q' || quarter(order_date) || '-' || year(order_date) AS order_quarter"""

ORDERS_ADVANCED_V2_SQL = f"""
WITH v1 AS ({_VERSION1}),
v2 AS (
  SELECT order_id, customer_id, product_id, region, product_category, order_date,
         CASE WHEN region = 'North America' THEN CAST(round(order_amount * 1.1, 2) AS DECIMAL(10,2))
              ELSE order_amount END AS order_amount,
         discount_amount,
         TIMESTAMPTZ '2024-11-01 00:01:00+00' AS created_timestamp,
         CASE WHEN region = 'North America' THEN TIMESTAMPTZ '2024-11-01 00:02:00+00'
              ELSE TIMESTAMPTZ '2024-11-01 00:01:00+00' END AS updated_timestamp
  FROM v1
)
SELECT order_id, customer_id, product_id, region, product_category, order_date, order_amount,
       discount_amount, {_GEN}, created_timestamp, updated_timestamp
FROM v2
"""

ORDERS_ADVANCED_SQL = f"""
SELECT * FROM ({ORDERS_ADVANCED_V2_SQL}) WHERE NOT coalesce(order_amount < 500, false)
"""

_VERSION1_FULL = f"""
SELECT order_id, customer_id, product_id, region, product_category, order_date, order_amount,
       discount_amount, {_GEN},
       TIMESTAMPTZ '2024-11-01 00:01:00+00' AS created_timestamp,
       TIMESTAMPTZ '2024-11-01 00:01:00+00' AS updated_timestamp
FROM ({_VERSION1})
"""

RESTORE_VERSION_SQL = _VERSION1_FULL

CAPTURE_CHANGES_SQL = f"""
SELECT *, 1 AS _version, 'insert' AS _change_type FROM ({_VERSION1_FULL})
UNION ALL
SELECT *, 2, 'update_preimage' FROM ({_VERSION1_FULL}) WHERE region = 'North America'
UNION ALL
SELECT *, 2, 'update_postimage' FROM ({ORDERS_ADVANCED_V2_SQL}) WHERE region = 'North America'
UNION ALL
SELECT *, 3, 'delete' FROM ({ORDERS_ADVANCED_V2_SQL}) WHERE order_amount < 500
"""

READ_CHANGES_SQL = f"SELECT * FROM ({CAPTURE_CHANGES_SQL}) WHERE _version BETWEEN 2 AND 3"

COMPARE_VERSIONS_SQL = f"""
SELECT 'Current' AS version, count(*) AS record_count,
       CAST(round(sum(order_amount) / count(order_amount), 2) AS DECIMAL(14,2)) AS avg_amount
FROM ({ORDERS_ADVANCED_SQL})
UNION ALL
SELECT 'Version 0', CAST(0 AS BIGINT), CAST(NULL AS DECIMAL(14,2))
"""

EXPIRE_HISTORY_SQL = f"""
SELECT CAST(2 AS BIGINT) AS version, count(*) AS record_count FROM ({ORDERS_ADVANCED_V2_SQL})
UNION ALL
SELECT CAST(3 AS BIGINT), count(*) FROM ({ORDERS_ADVANCED_SQL})
"""
