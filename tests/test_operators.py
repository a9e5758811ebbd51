"""Operators checked against brute-force Python on small made-up rows with a
hot key, NULL keys, ties and NULL values."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators.dedup import first_delivery, latest_per_key
from millrace.operators.incremental import refresh_partitions
from millrace.operators.quality import reconcile_totals
from millrace.operators.sequence import rank_desc, running_scan
from millrace.operators.upsert import create_keyed_table, upsert_latest
from millrace.sources.lake import Lake


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(3000):
        # About a third of all rows belong to customer 1; some have no customer.
        cust = 1 if rng.random() < 0.33 else (None if rng.random() < 0.05 else rng.randint(2, 40))
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        amount = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 90000)) / 100
        out.append((i // 3 if rng.random() < 0.1 else i, cust, day, amount))
    return out


def test_running_scan_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, amount decimal(10,2)")
    got = running_scan(
        df, ["customer_id"], ["order_date", "order_id"],
        [F.col("order_date"), F.shiftright(F.col("order_id"), 4)], "amount",
        total_type="decimal(20,2)",
    ).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    want = set()
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[0]))
        total, prev = None, None
        for n, r in enumerate(items, 1):
            if r[3] is not None:
                total = (total or 0) + r[3]
            want.add((r[0], key, r[2], r[3], n, prev, total))
            prev = r[3]
    have = {(r.order_id, r.customer_id, r.order_date, r.amount, r.seq, r.prev_value, r.running_total) for r in got}
    # Rows tied on (date, id) may swap positions; compare the tie-free part exactly.
    tied = {(r[1], r[2], r[0]) for r in rows if sum(1 for s in rows if (s[1], s[2], s[0]) == (r[1], r[2], r[0])) > 1}
    assert {w for w in want if (w[1], w[2], w[0]) not in tied} == {h for h in have if (h[1], h[2], h[0]) not in tied}
    assert len(got) == len(rows)


def test_rank_desc_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(r[0], "A" if (r[1] or 0) % 2 else None, r[3]) for r in rows], "id long, grp string, v decimal(10,2)"
    )
    got = {(r.id, r.grp, r.v, r.rank) for r in rank_desc(df, ["grp"], "v", "rank", tiles=8).collect()}
    want = set()
    for g in ("A", None):
        values = [r[3] for r in rows if ("A" if (r[1] or 0) % 2 else None) == g]
        non_null = [v for v in values if v is not None]
        for r in rows:
            if ("A" if (r[1] or 0) % 2 else None) != g:
                continue
            v = r[3]
            rank = 1 + (sum(1 for x in non_null if x > v) if v is not None else len(non_null))
            want.add((r[0], g, v, rank))
    assert got == want


def test_first_delivery_and_latest(spark):
    # Made-up deliveries: event e1 delivered three times, e2 once.
    t = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = [("e1", 3, t + dt.timedelta(minutes=5)), ("e1", 1, t), ("e1", 2, t + dt.timedelta(hours=2)), ("e2", 9, t)]
    df = spark.createDataFrame(rows, "event_id string, v int, received_at timestamp")
    assert sorted((r.event_id, r.v) for r in first_delivery(df, "event_id", "received_at").collect()) == [("e1", 1), ("e2", 9)]
    latest = latest_per_key(df, ["event_id"], ["received_at", "v"]).collect()
    assert sorted((r.event_id, r.v) for r in latest) == [("e1", 2), ("e2", 9)]


def test_upsert_is_order_free_and_idempotent(spark):
    lake = Lake.scratch(spark, "upsert_test")
    schema = "k long, w int, u long, q int, ts timestamp"
    t = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(k % 7, k % 2, k, k * 10, t + dt.timedelta(minutes=k % 11)) for k in range(200)]
    batches = [rows[i::4] for i in range(4)]
    df0 = spark.createDataFrame(rows[:1], schema)
    create_keyed_table(lake, "current", df0.schema, ["k", "w"], buckets=4)
    for b in reversed(batches):
        upsert_latest(lake, "current", spark.createDataFrame(b, schema), ["k", "w"], ["ts", "u"], 4)
    upsert_latest(lake, "current", spark.createDataFrame(batches[1], schema), ["k", "w"], ["ts", "u"], 4)
    got = sorted(tuple(r)[:4] for r in lake.table("current").drop("_bucket").collect())
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[4], r[2]) > (best[key][4], best[key][2]):
            best[key] = r
    assert got == sorted(v[:4] for v in best.values())


def test_refresh_keeps_untouched_partitions(spark):
    lake = Lake.scratch(spark, "refresh_test")
    src = spark.createDataFrame([(d, v) for d in range(5) for v in range(3)], "d int, v int")
    agg = lambda rows: rows.groupBy("d").agg(F.sum("v").alias("s"))
    lake.replace(agg(src), "totals", partition_by=("d",))

    def files_by_day():
        rows = lake.table("totals").groupBy("d").agg(F.collect_set("_metadata.file_path")).collect()
        return {d: set(paths) for d, paths in rows}

    root = lake.location("totals").replace("file:", "")
    before = {p: os.listdir(os.path.join(root, p)) for p in os.listdir(root) if p.startswith("d=")}
    read_before = files_by_day()
    more = spark.createDataFrame([(1, 100), (7, 5)], "d int, v int")
    both = src.unionByName(more)
    out = refresh_partitions(lake, "totals", "d", [1, 7], agg, both, "d")
    assert sorted(tuple(r) for r in out.select("s", "d").collect()) == sorted(
        tuple(r) for r in agg(both).select("s", "d").collect()
    )
    after = {p: os.listdir(os.path.join(root, p)) for p in os.listdir(root) if p.startswith("d=")}
    for p in ("d=0", "d=2", "d=3", "d=4"):
        assert before[p] == after[p]
    # Refreshed partitions lie in a new folder, so what counts is which files the table reads.
    read_after = files_by_day()
    assert all(read_before[d] == read_after[d] for d in (0, 2, 3, 4))
    assert read_before[1].isdisjoint(read_after[1])


def test_reconcile_flags_one_sided_groups(spark):
    # Made-up totals: group (b, NULL) only in the source, (a, x) off by 5.
    summary = spark.createDataFrame([("a", "x", Decimal("10.00")), ("c", None, None)], "r string, c string, t decimal(20,2)")
    source = spark.createDataFrame(
        [("a", "x", Decimal("15.00")), ("b", None, Decimal("1.00")), ("c", None, None)], "r string, c string, t decimal(10,2)"
    )
    got = {(r.r, r.c): r.mismatch for r in reconcile_totals(summary, source, ["r", "c"], "t", "t").collect()}
    assert got == {("a", "x"): True, ("b", None): True, ("c", None): False}


def test_running_scan_with_date_and_boolean_keys(spark):
    # Made-up rows: NULL dates, NULL flags and a hot (date, flag) key.
    rows = [(i, None if i % 5 == 0 else dt.date(2024, 1, 1 + i % 3), None if i % 7 == 0 else i % 2 == 0, i)
            for i in range(60)]
    df = spark.createDataFrame(rows, "id long, d date, flag boolean, v int")
    got = {(r.id, r.seq, r.running_total) for r in running_scan(
        df, ["d", "flag"], ["id"], [F.shiftright(F.col("id"), 3)], "v", total_type="bigint").collect()}
    want = set()
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    for items in groups.values():
        total = 0
        for n, r in enumerate(sorted(items), 1):
            total += r[3]
            want.add((r[0], n, total))
    assert got == want
