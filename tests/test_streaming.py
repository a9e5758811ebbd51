"""Streams are fed from a folder the test fills file by file, so batches and
restarts can be placed anywhere in the input."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.streaming import feeds
from millrace.sources.lake import Lake
from millrace.streaming.feeds import CURRENT_STOCK_SQL as STOCK_SQL
from millrace.streaming.feeds import FIRST_DELIVERY_EVENTS_SQL as DEDUP_SQL
from millrace.streaming.feeds import HOURLY_EVENT_WINDOWS_SQL as HOURLY_SQL
from millrace.streaming.feeds import INVENTORY_FEED_SQL as INVENTORY_STREAM_SQL
from tests.conftest import assert_same_rows

def split_into(folder: str, source: str, parts: int, first: int, last: int):
    """Write slices ``first..last-1`` of ``source`` (in stored order) as files."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_sessions(spark, src_path, job, parts=5):
    """Feed the stream in two runs (a stop and restart) of several batches, plus a rerun."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    lake = Lake.scratch(spark, "stream_test")
    schema = spark.read.parquet(src_path).schema
    split_into(folder, src_path, parts, 0, 2)
    job(lake, feeds.file_stream(spark, folder, schema, max_files_per_trigger=1))
    split_into(folder, src_path, parts, 2, parts)
    job(lake, feeds.file_stream(spark, folder, schema, max_files_per_trigger=1))
    return job(lake, feeds.file_stream(spark, folder, schema, max_files_per_trigger=1))


def test_product_inventory_stream(spark, odd, duck_odd):
    out = run_in_two_sessions(spark, f"{odd}/stock_updates.parquet", feeds.product_inventory_stream)
    assert_same_rows(out, duck_odd, INVENTORY_STREAM_SQL)


def test_payment_bronze_stream(spark, odd, duck_odd):
    out = run_in_two_sessions(spark, f"{odd}/payment_files.parquet", feeds.payment_bronze_stream)
    from millrace.plans.payments import BRONZE_TRANSACTIONS_SQL
    assert out.where(F.col("ingestion_time").isNull()).count() == 0
    assert_same_rows(out.drop("ingestion_time"), duck_odd,
                     f"SELECT * EXCLUDE (ingestion_time) FROM ({BRONZE_TRANSACTIONS_SQL})")


def test_event_dedup_stream(spark, sf0001, duck_for_small):
    out = run_in_two_sessions(spark, f"{sf0001}/web_events.parquet", feeds.event_dedup_stream)
    assert_same_rows(out, duck_for_small, DEDUP_SQL)


def test_hourly_metrics_stream(spark, sf0001, duck_for_small):
    out = run_in_two_sessions(spark, f"{sf0001}/web_events.parquet", feeds.hourly_metrics_stream)
    assert_same_rows(out, duck_for_small, HOURLY_SQL)


def test_stock_snapshot_upsert(spark, odd, duck_odd):
    out = run_in_two_sessions(spark, f"{odd}/stock_updates.parquet", feeds.stock_snapshot_upsert)
    assert_same_rows(out, duck_odd, STOCK_SQL)


@pytest.fixture(scope="module")
def duck_for_small(sf0001):
    from tests.conftest import duck_for
    return duck_for(sf0001)


def test_stream_tables_of_two_lakes_stay_apart(spark, odd):
    """A second lake with the same database must not append into the first lake's table."""
    path = f"{odd}/stock_updates.parquet"
    schema = spark.read.parquet(path).schema
    folder = tempfile.mkdtemp(prefix="stream-in-")
    split_into(folder, path, 1, 0, 1)
    first = feeds.product_inventory_stream(Lake.scratch(spark, "shared_db"), feeds.file_stream(spark, folder, schema))
    n = first.count()
    second = feeds.product_inventory_stream(Lake.scratch(spark, "shared_db"), feeds.file_stream(spark, folder, schema))
    assert second.count() == n
    assert first.count() == n


def test_folder_of_part_files_streams_like_one_file(spark, sf0001, tmp_path):
    readings = spark.read.parquet(f"{sf0001}/stock_updates.parquet")
    readings.repartition(3).write.parquet(str(tmp_path / "stock_updates.parquet"))
    from_folder = jobs.product_inventory_stream(spark, str(tmp_path))
    assert from_folder.count() == jobs.product_inventory_stream(spark, sf0001).count() > 0
