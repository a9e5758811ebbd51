import os

from pyspark.sql import functions as F

from millrace import jobs
from millrace.operators import layout
from millrace.plans import payments, retail
from millrace.sources.lake import Lake
from tests.conftest import assert_same_rows


def parquet_files(location):
    root = location.replace("file:", "")
    out = []
    for folder, _, files in os.walk(root):
        out += [os.path.join(folder, f) for f in files if f.endswith(".parquet") and not f.startswith(".")]
    return out


def test_sized_write_targets_file_size(spark, sf001, duck001):
    lake = Lake.scratch(spark, "layout_test")
    events = spark.read.parquet(f"{sf001}/web_events.parquet").repartition(16)
    out = layout.sized_write(lake, events, "events_sized", target_bytes=64 * 1024)
    assert_same_rows(out, duck001, "SELECT * FROM web_events")
    files = parquet_files(lake.location("events_sized"))
    total = sum(os.path.getsize(f) for f in files)
    assert abs(len(files) - total / (64 * 1024)) <= max(2, 0.3 * len(files))
    assert len(files) < 16 or total / (64 * 1024) > 12


def test_compact_table(spark, sf001, duck001):
    lake = Lake.scratch(spark, "layout_test")
    lake.replace(spark.read.parquet(f"{sf001}/web_events.parquet").repartition(200), "events_small")
    before = len(parquet_files(lake.location("events_small")))
    out = layout.compact_table(lake, "events_small", target_bytes=256 * 1024)
    files = parquet_files(lake.location("events_small"))
    total = sum(os.path.getsize(f) for f in files)
    assert before >= 200
    assert len(files) <= -(-total // (256 * 1024)) + 1
    assert_same_rows(out, duck001, "SELECT * FROM web_events")


def test_zorder_table_narrows_files(spark, sf001, duck001):
    out = jobs.zorder_table(spark, sf001)
    assert_same_rows(out, duck001, retail.SALES_SUMMARY_SQL)
    per_file = out.select(F.input_file_name().alias("f"), "region", "product_category")
    stats = per_file.groupBy("f").agg(
        F.count_distinct("region").alias("r"), F.count_distinct("product_category").alias("c")
    ).collect()
    files = len(stats)
    regions = out.select("region").distinct().count()
    cats = out.select("product_category").distinct().count()
    assert files >= 4
    assert sum(s.r for s in stats) < 0.75 * files * regions
    assert sum(s.c for s in stats) < 0.75 * files * cats


def test_bloom_filter_write_and_lookup(spark, odd, duck_odd):
    lake = Lake.scratch(spark, "layout_test")
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    out = layout.bloom_filter_write(lake, orders, "orders_bloom", "customer_id")
    assert_same_rows(out, duck_odd, "SELECT * FROM shop_orders")
    some = [r[0] for r in orders.where("customer_id IS NOT NULL").select("customer_id").distinct().limit(5).collect()]
    for cid in some:
        want = duck_odd.sql(f"SELECT count(*) FROM shop_orders WHERE customer_id = {cid}").fetchall()[0][0]
        assert layout.lookup(lake, "orders_bloom", "customer_id", cid).count() == want
    assert layout.lookup(lake, "orders_bloom", "customer_id", -12345).count() == 0
    # The same rows written without the filter give smaller files: the bloom
    # filter bytes are there in every file.
    lake.replace(
        orders.sortWithinPartitions("customer_id"), "orders_plain",
        options={"parquet.enable.dictionary#customer_id": "false"},
    )
    with_filter = parquet_files(lake.location("orders_bloom"))
    plain = parquet_files(lake.location("orders_plain"))
    assert len(with_filter) == len(plain)
    assert sum(os.path.getsize(f) for f in with_filter) > sum(os.path.getsize(f) for f in plain) + 256 * len(plain)


def test_analyze_table(spark, odd, duck_odd):
    rows = {r.column_name: r for r in jobs.analyze_table(spark, odd).collect()}
    n = duck_odd.sql("SELECT count(*) FROM shop_orders").fetchall()[0][0]
    c = rows["customer_id"]
    assert c.table_rows == n and c.max_length == 8
    assert c.null_count == duck_odd.sql("SELECT count(*) FROM shop_orders WHERE customer_id IS NULL").fetchall()[0][0]
    assert c.min_value == str(duck_odd.sql("SELECT min(customer_id) FROM shop_orders").fetchall()[0][0])
    r = rows["region"]
    want = duck_odd.sql("SELECT min(region), max(region), count(DISTINCT region), max(octet_length(encode(region))) FROM shop_orders").fetchall()[0]
    assert (r.min_value, r.max_value) == (want[0], want[1])
    assert abs(r.distinct_count - want[2]) <= 0.1 * want[2]
    assert r.max_length == want[3]


def test_statistics_are_stored_with_the_table(spark, odd):
    lake = Lake.scratch(spark)
    lake.replace(spark.read.parquet(f"{odd}/shop_orders.parquet"), "shop_orders")
    layout.analyze_table(lake, "shop_orders", ["region"])
    stored = dict(tuple(x) for x in spark.sql(f"DESCRIBE EXTENDED {lake.qualified('shop_orders')} region").collect())
    assert int(stored["distinct_count"]) > 0 and int(stored["max_col_len"]) > 0


def test_table_detail(spark, sf001):
    row = jobs.table_detail(spark, sf001).first()
    files = parquet_files(row.location)
    assert row.format == "parquet" and row.partition_columns == ["summary_date"]
    assert row.num_files == len(files)
    assert row.size_in_bytes == sum(os.path.getsize(f) for f in files)


def test_list_partitions(spark, odd, duck_odd):
    got = {tuple(r) for r in jobs.list_partitions(spark, odd).collect()}
    want = duck_odd.sql("""
      SELECT DISTINCT nullif(c.customer_segment, ''), nullif(o.region, '')
      FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id""").fetchall()
    assert got == {tuple(r) for r in want}


def test_table_properties(spark, odd):
    got = {r.key: r.value for r in jobs.table_properties(spark, odd).collect()}
    assert got == {
        "delta.autoOptimize.optimizeWrite": "true",
        "delta.autoOptimize.autoCompact": "true",
        "delta.enableChangeDataFeed": "true",
    }


def test_evolve_schema(spark, odd, duck_odd):
    out = jobs.evolve_schema(spark, odd)
    assert out.columns[:2] == ["customer_id", "customer_tier"]
    assert "email_address" in out.columns and "email" not in out.columns
    sql = retail.ADVANCED_CUSTOMER_PROFILE_SQL
    cols = ", ".join(c if c != "email_address" else "email AS email_address" for c in out.columns)
    assert_same_rows(out, duck_odd, f"SELECT {cols} FROM ({sql})")


def test_sales_summary_incremental(spark, sf001, duck001):
    assert_same_rows(jobs.sales_summary_incremental(spark, sf001), duck001, retail.SALES_SUMMARY_SQL)


def test_merchant_summary_incremental(spark, sf001, duck001):
    assert_same_rows(
        jobs.merchant_summary_incremental(spark, sf001), duck001, payments.GOLD_DAILY_MERCHANT_SUMMARY_SQL
    )


def test_sales_clustered_files_are_sorted_ranges(spark, sf001):
    import pyarrow.parquet as pq

    lake = Lake.scratch(spark, "clustered_test")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    retail.store_sales_clustered(lake, orders)
    files = parquet_files(lake.location("sales_clustered"))
    assert files
    spans = []
    for f in files:
        t = pq.read_table(f, columns=["region", "product_category", "order_date"]).to_pylist()
        keys = [(r["region"] is not None, r["region"] or "", r["product_category"] is not None,
                 r["product_category"] or "", r["order_date"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            spans.append((keys[0], keys[-1]))
    spans.sort()
    for (_, end), (start, _) in zip(spans, spans[1:]):
        assert end <= start


def test_zorder_on_long_texts_and_partitions(spark):
    lake = Lake.scratch(spark, "zorder_texts")
    rows = spark.range(6400).selectExpr(
        "concat('Warehouse-', id % 8) AS warehouse", "concat('Category-', id div 8 % 8) AS category", "id AS n", "id % 2 AS half"
    )
    for parts in ([], ["half"]):
        lake.replace(rows.repartition(8), "stock", partition_by=parts)
        out = layout.zorder_table(lake, "stock", ["warehouse", "category"], files=16)
        assert lake.partition_columns("stock") == parts
        assert out.select(*rows.columns).exceptAll(rows).count() == 0 and out.count() == 6400
        boxes = out.groupBy(F.input_file_name()).agg(F.count_distinct("warehouse").alias("w"), F.count_distinct("category").alias("c")).collect()
        assert len(boxes) >= 12
        # A random split would have all 8 of each in every file.
        assert sum(b.w for b in boxes) <= 5 * len(boxes) and sum(b.c for b in boxes) <= 5 * len(boxes)


def test_table_detail_leaves_out_dropped_partitions(spark):
    lake = Lake.scratch(spark, "detail_dropped")
    lake.replace(spark.range(40).selectExpr("id", "id % 4 AS part"), "parts", partition_by=["part"])
    lake.drop_partitions("parts", [{"part": 0}, {"part": 1}])
    row = layout.table_detail(lake, "parts").first()
    assert (row.num_rows, row.num_files) == (20, lake.table("parts").select("_metadata.file_path").distinct().count())


def test_table_in_a_named_folder(spark):
    lake = Lake.scratch(spark, "named_folder")
    folder = f"{lake.root}/elsewhere/shared"
    lake.replace(spark.range(3).toDF("id"), "shared", location=folder)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [0, 1, 2]
