import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.operators.history import DuplicateKeyError, TrackedTable, VersionNotFound
from millrace.plans import versioned
from millrace.sources.lake import Lake
from tests.conftest import assert_same_rows
from tests.test_plans import formatted


@pytest.fixture(scope="module")
def table(spark, sf001):
    lake = Lake.scratch(spark, "history_test")
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    return versioned.build_orders_advanced(lake, src)


def test_versions_read_back(table, duck001):
    assert_same_rows(table.current(), duck001, versioned.ORDERS_ADVANCED_SQL)
    assert_same_rows(table.version_as_of(3), duck001, versioned.ORDERS_ADVANCED_SQL)
    assert_same_rows(table.version_as_of(2), duck001, versioned.ORDERS_ADVANCED_V2_SQL)
    assert table.version_as_of(0).count() == 0
    assert_same_rows(table.timestamp_as_of("2024-11-01T00:02:30+00:00"), duck001, versioned.ORDERS_ADVANCED_V2_SQL)
    with pytest.raises(VersionNotFound):
        table.version_as_of(7)
    with pytest.raises(VersionNotFound):
        table.timestamp_as_of("2024-10-31T23:59:00+00:00")


def test_change_rows(table, duck001):
    assert_same_rows(table.changes(), duck001, versioned.CAPTURE_CHANGES_SQL)
    assert_same_rows(table.changes(2, 3), duck001, versioned.READ_CHANGES_SQL)


def test_history_rows(table):
    rows = table.history().collect()
    assert [r.version for r in rows] == [3, 2, 1, 0]
    assert [r.operation for r in rows] == ["DELETE", "UPDATE", "WRITE", "CREATE TABLE"]
    assert [r.readVersion for r in rows] == [2, 1, 0, None]


def test_compare_versions(table, duck001):
    assert_same_rows(versioned.compare_versions(table, 0), duck001, versioned.COMPARE_VERSIONS_SQL)


def test_duplicate_key_fails(table, spark):
    dup = table.current().limit(1).drop("net_amount", "order_year", "order_quarter")
    with pytest.raises(DuplicateKeyError):
        table.insert(dup, "2024-11-01T01:00:00+00:00")


def test_restore_and_expire(spark, sf001, duck001):
    lake = Lake.scratch(spark, "history_restore")
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    t = versioned.build_orders_advanced(lake, src)
    t.restore(1, "2024-11-01T00:04:00+00:00")
    assert_same_rows(t.current(), duck001, versioned.RESTORE_VERSION_SQL)
    v4 = t.changes(4, 4)
    kinds = {r[0]: r[1] for r in v4.groupBy("_change_type").count().collect()}
    deleted = t.changes(3, 3).count()
    assert kinds.get("insert", 0) == deleted
    assert_same_rows(t.version_as_of(2), duck001, versioned.ORDERS_ADVANCED_V2_SQL)
    t.expire(2)
    with pytest.raises(VersionNotFound):
        t.version_as_of(1)
    assert_same_rows(t.version_as_of(2), duck001, versioned.ORDERS_ADVANCED_V2_SQL)
    assert_same_rows(t.version_as_of(3), duck001, versioned.ORDERS_ADVANCED_SQL)


def test_update_delete_null_conditions(spark):
    lake = Lake.scratch(spark, "history_small")
    t = TrackedTable(lake, "small", ["k"])
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.IntegerType())])
    t.create(schema, "2024-01-01T00:00:00+00:00")
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 30)], schema)
    t.insert(rows, "2024-01-01T00:01:00+00:00")
    t.update(F.col("v") > 15, {"v": F.col("v") + 1}, "2024-01-01T00:02:00+00:00")
    t.update(F.col("v") > 1000, {"v": F.lit(0)}, "2024-01-01T00:03:00+00:00")
    t.delete(F.col("v") < 20, "2024-01-01T00:04:00+00:00")
    assert sorted(t.current().collect()) == [(2, None), (3, 31)]
    assert sorted(t.version_as_of(1).collect()) == [(1, 10), (2, None), (3, 30)]
    assert t.changes(3, 3).count() == 0


def test_expire_history_job(spark, sf001, duck001):
    assert_same_rows(jobs.expire_history(spark, sf001), duck001, versioned.EXPIRE_HISTORY_SQL)


def test_random_operations_match_a_python_model(spark):
    """Seeded random inserts, updates, deletes and a restore; every version must
    read back as the model recorded it."""
    import random

    from pyspark.sql import types as T

    rng = random.Random(11)
    lake = Lake.scratch(spark, "history_model")
    t = TrackedTable(lake, "model", ["k"], buckets=3)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    t.create(schema, "2024-01-01T00:00:00+00:00")
    state, versions, next_key = {}, {0: {}}, 0
    for step in range(1, 9):
        clock = f"2024-01-01T00:{step:02d}:00+00:00"
        kind = "insert" if step < 3 else rng.choice(["insert", "update", "delete"])
        if kind == "insert":
            rows = [(next_key + i, rng.choice([None, rng.randint(0, 9)])) for i in range(rng.randint(1, 6))]
            next_key += len(rows)
            t.insert(spark.createDataFrame(rows, schema), clock)
            state.update({k: v for k, v in rows})
        elif kind == "update":
            cut = rng.randint(0, 9)
            t.update(F.col("v") > cut, {"v": F.col("v") + 100}, clock)
            state = {k: (v + 100 if v is not None and v > cut else v) for k, v in state.items()}
        else:
            cut = rng.randint(0, 9)
            t.delete(F.col("v") < cut, clock)
            state = {k: v for k, v in state.items() if not (v is not None and v < cut)}
        versions[step] = dict(state)
    for version, expected in versions.items():
        got = {r.k: r.v for r in t.version_as_of(version).collect()}
        assert got == expected, version
    t.restore(3, "2024-01-01T00:30:00+00:00")
    assert {r.k: r.v for r in t.current().collect()} == versions[3]
    assert {r.k: r.v for r in t.version_as_of(8).collect()} == versions[8]


def test_a_stopped_commit_changes_nothing(spark, monkeypatch):
    lake = Lake.scratch(spark, "history_stopped")
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    t = TrackedTable(lake, "stopped", ["k"], buckets=2)
    t.create(schema, "2024-01-01T00:00:00+00:00")
    first = [(1, 100), (2, None), (3, 5)]
    t.insert(spark.createDataFrame(first, schema), "2024-01-01T00:01:00+00:00")

    def stop(*args):
        raise RuntimeError("stopped")

    writes = [
        (lambda: t.update(F.col("v") > 50, {"v": F.col("v") * 2}, "2024-01-01T00:02:00+00:00"), [(1, 200), (2, None), (3, 5)]),
        (lambda: t.insert(spark.createDataFrame([(4, 4)], schema), "2024-01-01T00:03:00+00:00"), [(1, 200), (2, None), (3, 5), (4, 4)]),
        (lambda: t.delete(F.lit(True), "2024-01-01T00:04:00+00:00"), []),
    ]
    before = first
    for version, (write, after) in enumerate(writes, 2):
        for step in ("_write_buckets", "_audit"):
            with monkeypatch.context() as patch:
                patch.setattr(t, step, stop)
                with pytest.raises(RuntimeError):
                    write()
            assert sorted(t.current().collect()) == before
            assert sorted(t.version_as_of(version - 1).collect()) == before
        assert write() == version
        assert sorted(t.current().collect()) == after
        before = after


def test_commits_read_the_stored_rows_once(spark, monkeypatch):
    lake = Lake.scratch(spark, "history_reads")
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    t = TrackedTable(lake, "reads", ["k"], generated={"v": lambda: F.col("v") * 10}, buckets=2)
    t.create(schema, "2024-01-01T00:00:00+00:00")
    overwrite, plans = lake.overwrite_partitions, []

    def seen(df, table):
        plans.append(formatted(df))
        return overwrite(df, table)

    monkeypatch.setattr(lake, "overwrite_partitions", seen)
    t.insert(spark.createDataFrame([(1, 1), (2, None)], schema), "2024-01-01T00:01:00+00:00")
    t.insert(spark.createDataFrame([(3, 3)], schema), "2024-01-01T00:02:00+00:00")
    assert not any("Join" in p for p in plans)
    plans.clear()
    t.update(F.col("k") < 3, {"v": F.col("v") + 1}, "2024-01-01T00:03:00+00:00")
    assert plans[0].count("Location:") == 1
    images = t.changes(3, 3).select("k", "v", "_change_type").collect()
    assert sorted(images, key=str) == [
        (1, 10, "update_preimage"), (1, 110, "update_postimage"), (2, None, "update_postimage"), (2, None, "update_preimage")
    ]


def test_a_missing_key_matches_no_row(spark):
    lake = Lake.scratch(spark, "history_null_key")
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    t = TrackedTable(lake, "null_key", ["k"], buckets=2)
    t.create(schema, "2024-01-01T00:00:00+00:00")
    t.insert(spark.createDataFrame([(None, 1), (1, 1)], schema), "2024-01-01T00:01:00+00:00")
    with pytest.raises(DuplicateKeyError):
        t.insert(spark.createDataFrame([(None, 5)], schema), "2024-01-01T00:02:00+00:00")
    t.insert(spark.createDataFrame([], schema), "2024-01-01T00:02:00+00:00")
    t.update(F.col("v") == 1, {"v": F.lit(2)}, "2024-01-01T00:03:00+00:00")
    assert sorted(t.current().collect(), key=str) == [(1, 2), (None, 1), (None, 2)]
    t.delete(F.col("v") == 2, "2024-01-01T00:04:00+00:00")
    assert sorted(t.current().collect(), key=str) == [(None, 1), (None, 2)]
    assert sorted(t.version_as_of(1).collect(), key=str) == [(1, 1), (None, 1)]
    assert sorted(t.version_as_of(3).collect(), key=str) == [(1, 2), (None, 2)]


def test_expiry_leaves_later_changes_in_their_files(spark):
    lake = Lake.scratch(spark, "history_kept")
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    t = TrackedTable(lake, "kept", ["k"], buckets=2)
    t.create(schema, "2024-01-01T00:00:00+00:00")
    t.insert(spark.createDataFrame([(1, 1), (None, 2)], schema), "2024-01-01T00:01:00+00:00")
    t.delete(F.lit(True), "2024-01-01T00:02:00+00:00")
    t.insert(spark.createDataFrame([(3, 3), (4, None)], schema), "2024-01-01T00:03:00+00:00")
    t.update(F.col("k") == 3, {"v": F.lit(30)}, "2024-01-01T00:04:00+00:00")

    def state(first):
        changes = lake.table(t.changes_table).where(F.col("_version") > first)
        paths = {row[0] for row in changes.select("_metadata.file_path").collect()}
        return paths, [sorted(t.version_as_of(v).collect(), key=str) for v in range(first, 5)]

    for keep_from, baseline in ((2, []), (3, [(3, 3), (4, None)])):
        before = state(keep_from)
        t.expire(keep_from)
        assert state(keep_from) == before
        rows = t.changes(end=keep_from).select("k", "v", "_version", "_change_type").collect()
        assert sorted(rows, key=str) == [(*row, keep_from, "insert") for row in baseline]
    t.insert(spark.createDataFrame([(5, 5)], schema), "2024-01-01T00:05:00+00:00")
    assert sorted(t.current().collect(), key=str) == sorted([(3, 30), (4, None), (5, 5), (None, 2)], key=str)


def test_the_oldest_rows_are_read_without_grouping(spark):
    lake = Lake.scratch(spark, "history_oldest")
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    t = TrackedTable(lake, "oldest", ["k"])
    t.create(schema, "2024-01-01T00:00:00+00:00")
    t.insert(spark.createDataFrame([(1, 1), (None, 2), (3, None)], schema), "2024-01-01T00:01:00+00:00")
    t.delete(F.col("k") == 1, "2024-01-01T00:02:00+00:00")
    assert t.version_as_of(0).count() == 0
    first = t.version_as_of(1)
    assert "Aggregate" not in formatted(first)
    assert sorted(first.collect(), key=str) == [(1, 1), (3, None), (None, 2)]
    t.restore(1, "2024-01-01T00:03:00+00:00")
    assert sorted(t.version_as_of(2).collect(), key=str) == [(3, None), (None, 2)]
