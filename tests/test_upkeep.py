"""Writes that stop half way, and jobs that delete rows or files. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import layout
from millrace.operators.erasure import ErasableTables
from millrace.operators.history import TrackedTable
from millrace.operators.storage import CopyLog
from millrace.plans import retail
from millrace.sources.lake import Lake
from millrace.streaming import feeds
from tests.conftest import assert_same_rows
from tests.test_streaming import split_into

NOW = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stopped_partition_overwrite_loses_no_row(spark, monkeypatch):
    lake = Lake.scratch(spark)
    old = [(1, "a b"), (2, "c/d"), (3, None), (4, "e")]
    lake.replace(spark.createDataFrame(old, "n int, part string"), "parted", partition_by=("part",))
    new = lake.table("parted").where("part is null or part in ('a b', 'c/d')").withColumn("n", F.col("n") * 10)
    new = new.unionByName(spark.createDataFrame([(5, "new = 'x'")], "n int, part string"))
    run = spark.sql
    for allowed in range(6):  # stops before ever later catalog changes
        changes = iter(range(allowed))

        def sql(text, *args, **kwargs):
            if text.startswith("ALTER TABLE") and next(changes, None) is None:
                stop()
            return run(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", sql)
        try:
            lake.overwrite_partitions(new.withColumn("n", F.when(F.col("n") < 10, F.col("n") * 10).otherwise(F.col("n"))), "parted")
        except RuntimeError:
            pass
        monkeypatch.setattr(spark, "sql", run)
        rows = {part: n for n, part in lake.table("parted").collect()}
        assert all(rows[part] in (n, *(n * 10**i for i in range(1, 7))) for n, part in old) and rows["e"] == 4
    assert rows["new = 'x'"] == 50


def test_expiry_never_publishes_or_empties_a_version(spark, monkeypatch):
    table = TrackedTable(Lake.scratch(spark), "expiring", ["k"], buckets=2)
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    table.create(schema, "2024-01-01T00:00:00+00:00")
    table.insert(spark.createDataFrame([(1, 100)], schema), "2024-01-01T00:01:00+00:00")
    table.insert(spark.createDataFrame([(2, 5)], schema), "2024-01-01T00:02:00+00:00")
    with monkeypatch.context() as patch:
        patch.setattr(table, "_audit", stop)
        with pytest.raises(RuntimeError):
            table.update(F.col("v") == 100, {"v": F.col("v") * 2}, "2024-01-01T00:03:00+00:00")
    replace = table.lake.replace
    with monkeypatch.context() as patch:  # stops between the change table and the audit table
        patch.setattr(table.lake, "replace", lambda df, name, **more: stop() if name == table.audit_table else replace(df, name, **more))
        with pytest.raises(RuntimeError):
            table.expire(2)
    for _ in range(2):
        assert sorted_rows(table.current()) == [(1, 100), (2, 5)]
        assert [x.version for x in table.versions()] == [2]
        with pytest.raises(LookupError):
            table.version_as_of(1)
        table.expire(2)


def test_storage_is_freed_after_its_retention(spark):
    lake, day = Lake.scratch(spark), dt.timedelta(days=1)
    log = CopyLog(lake)
    for age, n in ((20, 1), (8, 2), (7, 3), (2, 4)):
        log.write(spark.range(n), "numbers", NOW - age * day)
    with pytest.raises(Exception):
        log.write(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), "numbers", NOW - 9 * day)
    assert log.clean(NOW, 7 * day) == 2 and log.clean(NOW, 7 * day) == 0
    assert [(x.state, x.record_count) for x in log.report().collect()] == [("removed", None), ("retained", 2), ("retained", 3), ("current", 4)]
    assert lake.table("numbers").count() == 4
    assert [os.path.exists(x.folder.removeprefix("file:")) for x in log.copies] == [False, True, True, True, False]
    with pytest.raises(ValueError):
        lake.discard(lake.root)


def test_erasure_leaves_no_trace_and_may_be_repeated(spark, monkeypatch):
    lake = Lake.scratch(spark)
    tables = ErasableTables(lake)
    people = spark.range(0, 40, 1, 8).select(F.col("id").alias("person"), F.lit("x").alias("note"))
    visits = people.unionByName(people).unionByName(spark.createDataFrame([(None, "x")] * 3, "person long, note string"))
    tables.store(people, "people", "person")
    tables.store(visits, "visits", "person")
    untouched = {x.path for x in lake.table("people").where("person >= 10").select(F.col("_metadata.file_path").alias("path")).collect()}
    requests = tables.read("people").where("person < 7")
    with monkeypatch.context() as patch:  # stops before the old files are gone
        patch.setattr(tables, "_discard_unused", stop)
        with pytest.raises(RuntimeError):
            tables.erase(requests.select("person"))
    asked = spark.range(7)
    assert sorted_rows(tables.erase(asked)) == [("people", 33, 0, 33), ("visits", 83, 14, 69)]
    assert sorted_rows(tables.erase(asked)) == [("people", 33, 0, 33), ("visits", 69, 0, 69)]
    assert tables.read("visits").where("person is null").count() == 3
    for table in ("people", "visits"):
        stored = spark.read.option("recursiveFileLookup", True).parquet(f"{lake.root}/{table}")
        assert stored.where("person < 7").count() == 0 and stored.count() == lake.count(table)
    assert untouched <= {x.path for x in lake.table("people").select(F.col("_metadata.file_path").alias("path")).collect()}


def test_quarantine_holds_each_payment_once(spark, odd, duck_odd, tmp_path, monkeypatch):
    lake = Lake.scratch(spark)
    split_into(str(tmp_path), f"{odd}/payment_files.parquet", 4, 0, 4)
    parts = [feeds.bronze_transactions(spark.read.parquet(str(x))) for x in sorted(tmp_path.iterdir())]
    lake.replace(parts[0], "bronze_transactions")
    lake.append(parts[1], "bronze_transactions")
    overwrite = lake.overwrite_partitions
    with monkeypatch.context() as patch:  # stops between the two tables
        patch.setattr(lake, "overwrite_partitions", lambda df, table: stop() if "quarantined" in table else overwrite(df, table))
        with pytest.raises(Exception):
            feeds.payment_quarantine_stream(lake, max_files_per_trigger=1)
    feeds.payment_quarantine_stream(lake, max_files_per_trigger=1)
    for part in parts[2:]:
        lake.append(part, "bronze_transactions")
    found = feeds.payment_quarantine_stream(lake)
    assert_same_rows(found.drop("ingestion_time", "source_file"), duck_odd, feeds.QUARANTINED_PAYMENTS_SQL)
    both = lake.table("clean_payments").drop("_batch").unionByName(found.drop("failed_rules"))
    assert both.exceptAll(lake.table("bronze_transactions")).count() == 0 and both.count() == lake.count("bronze_transactions")


def test_late_events_always_count(spark, tmp_path):
    schema = "event_timestamp timestamp, event_type string, source_system string, error_code string, success_flag boolean, duration_ms int"
    lake = Lake.scratch(spark)
    for time in ("2024-10-30 10:00:00", "2024-10-30 10:59:00", "2023-01-01 00:00:00", "2024-10-30 10:20:00", "2023-01-01 00:10:00"):
        row = spark.createDataFrame([(dt.datetime.fromisoformat(time), "view", None, None, True, 5)], schema)
        row.coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
        found = feeds.hourly_metrics_stream(lake, feeds.file_stream(spark, str(tmp_path / "events"), row.schema))
    assert sorted(x.event_count for x in found.collect()) == [2, 3]


def test_shared_folder_outlives_its_table(spark, odd, duck_odd, tmp_path):
    folder = str(tmp_path / "shared")
    orders, customers = (spark.read.parquet(f"{odd}/{x}.parquet") for x in ("shop_orders", "customers"))
    for _ in range(2):  # the second run replaces the rows
        lake = Lake.scratch(spark)
        shared = retail.share_customer_analytics(lake, orders, customers, folder)
        assert_same_rows(shared, duck_odd, retail.CUSTOMER_ANALYTICS_SQL)
        assert not lake.exists("customer_analytics")
        assert spark.read.parquet(folder).count() == shared.count()
    spark.range(3).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(Exception):
        retail.share_customer_analytics(lake, orders, customers, str(tmp_path / "foreign"))
    assert spark.read.parquet(str(tmp_path / "foreign")).count() == 3


def test_compaction_packs_only_crowded_partitions(spark):
    lake = Lake.scratch(spark)
    rows = spark.range(20_000).select(F.xxhash64("id").alias("n"), F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("part"))
    lake.replace(rows.where("part = 1").coalesce(1).unionByName(rows.where("part is null or part > 1").repartition(12)), "parted", ("part",), arranged=True)

    def files():
        found = lake.table("parted").select("part", F.col("_metadata.file_path").alias("path")).distinct().collect()
        return {part: sorted(x.path for x in found if x.part == part) for part in (None, 1, 2, 3)}

    before, wanted = files(), sorted_rows(lake.table("parted"))
    assert sorted_rows(layout.compact_table(lake, "parted", 1 << 20)) == wanted
    after = files()
    assert before[1] == after[1] and [len(after[x]) for x in (None, 2, 3)] == [1, 1, 1] and len(before[2]) == 12
    layout.compact_table(lake, "parted", 1 << 20)
    assert files() == after
