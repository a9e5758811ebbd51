"""Streaming feeds into lake tables.

Each job reads a folder of Parquet files as an append-only stream, runs
the same DataFrame transformation the batch job uses, and writes to a lake
table through a checkpoint, so a restart resumes where it stopped and a
rerun with no new files adds nothing.  ``run_available`` processes what is
there now and stops (``trigger(availableNow=True)``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.columns import plain_number, sha256_hex, ts_lit, utc_text
from millrace.operators.upsert import (
    append_first_deliveries,
    create_keyed_table,
    upsert_latest,
)
from millrace.plans.checks import failed_payment_rules
from millrace.plans.payments import PARSED_AMOUNT_SQL, BRONZE_TRANSACTIONS_SQL, bronze_transactions
from millrace.session import DEFAULT_AS_OF
from millrace.sources.lake import Lake


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def reused_batch(merge):
    """Wrap a ``foreachBatch`` function that reads its batch several times:
    the batch is persisted for the call (recomputing a stateful batch per
    action would redo its work) and released afterwards."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def checkpoint_for(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def run_available(writer: DataStreamWriter, lake: Lake, name: str) -> None:
    """Run ``writer`` over all available input, then stop."""
    query = writer.option("checkpointLocation", checkpoint_for(lake, name)).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _append_to_table(stream: DataFrame, lake: Lake, table: str) -> None:
    if not lake.exists(table):
        lake.create_empty(table, stream.schema)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", lake.location(table))
    run_available(writer, lake, table)
    lake.spark.sql(f"REFRESH TABLE {lake.qualified(table)}")


# --- inventory feed -------------------------------------------------------------------
def inventory_feed(readings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Readings with a reading time, a content hash key and change tags.

    ``record_key`` is the SHA-256 of product id, warehouse id and the UTC
    reading time written one after another with no separator.
    """
    key_text = F.concat(
        plain_number(F.col("product_id")), plain_number(F.col("warehouse_id")), utc_text(F.col("last_updated"))
    )
    return readings.where(F.col("last_updated").isNotNull()).select(
        "update_id",
        "product_id",
        "warehouse_id",
        "available_quantity",
        "reserved_quantity",
        "total_quantity",
        "last_updated",
        sha256_hex(key_text).alias("record_key"),
        F.lit("INSERT").alias("change_type"),
        ts_lit(as_of).alias("processed_at"),
    )


def product_inventory_stream(lake: Lake, stream: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append each new inventory reading once to ``product_inventory_stream``."""
    _append_to_table(inventory_feed(stream, as_of), lake, "product_inventory_stream")
    return lake.table("product_inventory_stream")


def payment_bronze_stream(lake: Lake, stream: DataFrame) -> DataFrame:
    """Append each new payment record once to ``bronze_transactions_stream``;
    ``ingestion_time`` is the processing time of the row's micro-batch."""
    _append_to_table(bronze_transactions(stream, F.current_timestamp()), lake, "bronze_transactions_stream")
    return lake.table("bronze_transactions_stream")


# --- payments that break a rule -------------------------------------------------------
BATCH = "_batch"
CLEAN_PAYMENTS, QUARANTINED_PAYMENTS = "clean_payments", "quarantined_payments"


def payment_quarantine_stream(
    lake: Lake, source: str = "bronze_transactions", as_of=DEFAULT_AS_OF, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the stored table ``source`` through the payment rules.

    Rows that keep all of them go to ``clean_payments``, the others to
    ``quarantined_payments`` with the names of the rules they break.  Both
    tables are partitioned by the number of the batch.  A batch that is
    repeated after a stop replaces its own partitions, so that every bronze
    row is in one of the tables exactly once.
    """
    bronze = lake.stream(source, max_files_per_trigger)
    judged = bronze.withColumn("failed_rules", failed_payment_rules(as_of))
    tables = {CLEAN_PAYMENTS: judged.drop("failed_rules"), QUARANTINED_PAYMENTS: judged}
    for table, rows in tables.items():
        if not lake.exists(table):
            lake.create_empty(table, rows.withColumn(BATCH, F.lit(0).cast("bigint")).schema, partition_by=(BATCH,))

    def split(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        failed = F.size("failed_rules") > 0
        lake.overwrite_partitions(numbered.where(~failed), CLEAN_PAYMENTS)
        lake.overwrite_partitions(numbered.where(failed), QUARANTINED_PAYMENTS)

    run_available(judged.writeStream.foreachBatch(split), lake, QUARANTINED_PAYMENTS)
    return lake.table(QUARANTINED_PAYMENTS).drop(BATCH)


# --- first-delivery deduplication ---------------------------------------------------------
def event_dedup_stream(
    lake: Lake, stream: DataFrame, horizon: dt.timedelta = dt.timedelta(days=1), table: str = "web_events_dedup"
) -> DataFrame:
    """Keep the first delivery of each event id.

    Each micro-batch keeps its earliest delivery per id and drops ids
    already stored within ``horizon`` (the seen-id state expires after it).
    The check against stored rows makes a replayed batch a no-op.
    """
    if not lake.exists(table):
        lake.create_empty(table, stream.schema)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        append_first_deliveries(lake, table, batch, "event_id", "received_at", horizon)

    run_available(stream.writeStream.foreachBatch(reused_batch(merge)), lake, table)
    return lake.table(table)


# --- hourly windows with late data -------------------------------------------------------------
def hourly_event_windows(events: DataFrame) -> DataFrame:
    """Event counts per fixed hour of event time, type and source."""
    duration = F.col("duration_ms")
    return events.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "event_type", "source_system").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_count"),
        F.count_if(F.col("success_flag")).alias("success_count"),
        F.sum(duration).cast("bigint").alias("total_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w")


def merged_windows(parts: DataFrame) -> DataFrame:
    """One row per window from the windows of several batches."""
    keys = ["window_start", "window_end", "event_type", "source_system"]
    sums = [F.sum(x).alias(x) for x in ("event_count", "error_count", "success_count", "total_duration_ms")]
    return parts.groupBy(*keys).agg(*sums, F.max("max_duration_ms").alias("max_duration_ms"))


def hourly_metrics_stream(lake: Lake, stream: DataFrame, table: str = "hourly_metrics_stream") -> DataFrame:
    """Maintain hourly windows of event time, however late the events come.

    Every batch stores the windows of its own events in a partition of
    ``table``, and readers add them up.  No window ever closes, and no state is
    kept for it; a batch that is repeated after a stop replaces its partition.
    """
    if not lake.exists(table):
        schema = hourly_event_windows(lake.spark.createDataFrame([], stream.schema)).schema
        lake.create_empty(table, T.StructType([*schema, T.StructField(BATCH, T.LongType())]), partition_by=(BATCH,))

    def store(batch: DataFrame, batch_id: int) -> None:
        lake.overwrite_partitions(hourly_event_windows(batch).withColumn(BATCH, F.lit(batch_id)), table)

    run_available(stream.writeStream.foreachBatch(store), lake, table)
    return merged_windows(lake.table(table))


# --- current stock per product and warehouse -----------------------------------------------------------
STOCK_KEYS = ("product_id", "warehouse_id")
STOCK_COLUMNS = (
    "product_id",
    "warehouse_id",
    "update_id",
    "available_quantity",
    "reserved_quantity",
    "total_quantity",
    "unit_price",
    "last_updated",
)


def stock_snapshot_upsert(
    lake: Lake, stream: DataFrame, buckets: int = 64, table: str = "current_stock"
) -> DataFrame:
    """Upsert readings into one current row per product and warehouse.

    The newest ``last_updated`` wins, then the larger ``update_id``; rows
    without a reading time are ignored.  Late older readings never replace
    newer ones, and replaying a batch changes nothing.
    """
    readings = stream.where(F.col("last_updated").isNotNull()).select(*STOCK_COLUMNS)
    if not lake.exists(table):
        create_keyed_table(lake, table, readings.schema, STOCK_KEYS, buckets)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_latest(lake, table, batch, STOCK_KEYS, ("last_updated", "update_id"), buckets)

    run_available(readings.writeStream.foreachBatch(reused_batch(merge)), lake, table)
    return lake.table(table).drop("_bucket")


# Expected final tables of the feeds, as DuckDB SQL over the source tables.
INVENTORY_FEED_SQL = """
SELECT update_id, product_id, warehouse_id, available_quantity, reserved_quantity, total_quantity,
       last_updated,
       sha256(CAST(product_id AS VARCHAR) || CAST(warehouse_id AS VARCHAR) ||
              strftime(last_updated, '%Y-%m-%d %H:%M:%S') ||
              CASE WHEN microsecond(last_updated) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(microsecond(last_updated) % 1000000 AS VARCHAR), 6, '0'), '0')
              END) AS record_key,
       'INSERT' AS change_type, TIMESTAMPTZ '2024-11-01 00:00:00+00' AS processed_at
FROM stock_updates WHERE last_updated IS NOT NULL
"""

QUARANTINED_PAYMENTS_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (ingestion_time, source_file), list_filter([
    CASE WHEN coalesce({PARSED_AMOUNT_SQL} > 0, false) THEN NULL ELSE 'valid_amount' END,
    CASE WHEN coalesce(currency_code, 'USD') IN ('USD', 'EUR', 'GBP') THEN NULL ELSE 'valid_currency' END,
    CASE WHEN CAST(transaction_timestamp AS DATE) <= DATE '2024-11-01' THEN NULL ELSE 'future_date_check' END],
    lambda x: x IS NOT NULL) AS failed_rules
  FROM ({BRONZE_TRANSACTIONS_SQL})
)
SELECT * FROM p WHERE len(failed_rules) > 0
"""

FIRST_DELIVERY_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, event_type NULLS FIRST, source_system NULLS FIRST, user_id NULLS FIRST,
             session_id NULLS FIRST, device_type NULLS FIRST, event_timestamp NULLS FIRST,
             duration_ms NULLS FIRST, error_code NULLS FIRST, success_flag NULLS FIRST) AS rn
  FROM web_events)
WHERE rn = 1
"""

HOURLY_EVENT_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_timestamp) + INTERVAL 1 HOUR AS window_end,
       event_type, source_system, count(*) AS event_count, count(error_code) AS error_count,
       count(*) FILTER (WHERE success_flag) AS success_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(duration_ms) AS max_duration_ms
FROM web_events GROUP BY ALL
"""

CURRENT_STOCK_SQL = """
SELECT product_id, warehouse_id, update_id, available_quantity, reserved_quantity, total_quantity,
       unit_price, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                               ORDER BY last_updated DESC, update_id DESC) AS rn
  FROM stock_updates WHERE last_updated IS NOT NULL)
WHERE rn = 1
"""
