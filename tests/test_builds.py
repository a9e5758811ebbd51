from pyspark.sql import functions as F

from millrace import jobs
from millrace.sources import generate
from tests.conftest import assert_same_rows


def test_script_tables_build_twice(spark, sf0001):
    from millrace.plans import builds
    from millrace.sources.lake import Lake
    from millrace.sources.shop import Sources
    from millrace.streaming import feeds

    lake, src = Lake.scratch(spark, "build_test"), Sources(spark, sf0001)
    schema = src.stock_updates.schema

    def build():
        stream = feeds.file_stream(spark, sf0001, schema, glob="stock_updates.parquet")
        rows = builds.build_script_tables(
            lake, src.shop_orders, src.customers, src.web_events, src.payment_files, stream
        ).collect()
        return {r.table_name: r.record_count for r in rows}

    first = build()
    snapshot = lake.table("sales_clustered").collect()
    assert build() == first
    assert sorted(lake.table("sales_clustered").collect()) == sorted(snapshot)
    assert set(first) == {
        "sales_summary", "customer_analytics", "product_inventory_stream", "hourly_metrics",
        "sales_clustered", "bronze_transactions", "silver_transactions",
        "gold_daily_merchant_summary", "advanced_customer_profile",
    }
    n_stock = spark.read.parquet(f"{sf0001}/stock_updates.parquet").where("last_updated IS NOT NULL").count()
    assert first["product_inventory_stream"] == n_stock
    assert first["bronze_transactions"] == spark.read.parquet(f"{sf0001}/payment_files.parquet").count()


def test_generators_ignore_partitioning(spark):
    one = spark.range(1, 501, numPartitions=1).select("id", generate.draw(7, "x").alias("u"))
    many = spark.range(1, 501, numPartitions=7).select("id", generate.draw(7, "x").alias("u"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    u = [r.u for r in one.collect()]
    assert 0 <= min(u) and max(u) < 1 and 0.4 < sum(u) / len(u) < 0.6
    tables = generate.generate_all(spark, {k: 200 for k in (
        "orders", "customers", "inventory", "events", "transactions", "products", "merchants", "sessions")})
    assert len(tables) == 10
    orders = tables["raw_orders"]
    assert orders.agg(F.min("order_amount"), F.max("order_amount")).first()[0] >= 10
    inv = tables["product_inventory_raw"]
    assert inv.where("total_quantity != available_quantity + reserved_quantity").count() == 0
    sessions = tables["user_sessions"]
    assert sessions.where("session_end < session_start").count() == 0
    assert tables["orders"].count() == orders.count()


def test_generate_source_tables_job(spark, sf0001):
    rows = {r.table_name: r.record_count for r in jobs.generate_source_tables(spark, sf0001).collect()}
    assert rows["raw_orders"] == spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()


def test_layer_refresh_reruns_replace(spark, sf0001):
    from millrace.operators.quality import layer_counts
    from millrace.plans import orders, payments
    from millrace.sources.lake import Lake
    from millrace.sources.shop import Sources

    lake, src = Lake.scratch(spark, "layers_test"), Sources(spark, sf0001)
    first = sorted(layer_counts(orders.build_order_layers(lake, src.shop_orders)).collect())
    assert sorted(layer_counts(orders.build_order_layers(lake, src.shop_orders)).collect()) == first
    pay = sorted(layer_counts(payments.build_payment_layers(lake, src.payment_files)).collect())
    assert sorted(layer_counts(payments.build_payment_layers(lake, src.payment_files)).collect()) == pay


def test_build_counts_match_sql(spark, sf0001):
    from millrace.plans import builds, orders, payments
    from tests.conftest import assert_same_rows, duck_for
    duck = duck_for(sf0001)
    assert_same_rows(jobs.order_layers_refresh(spark, sf0001), duck, orders.ORDER_LAYERS_REFRESH_SQL)
    assert_same_rows(jobs.payment_layers_refresh(spark, sf0001), duck, payments.PAYMENT_LAYERS_REFRESH_SQL)
    assert_same_rows(jobs.script_tables_build(spark, sf0001), duck, builds.SCRIPT_TABLES_BUILD_SQL)


def test_command_line_lists_every_job():
    from millrace.__main__ import job_names
    names = job_names()
    assert "sales_summary" in names and "customer_cohorts" in names
    assert all(callable(getattr(jobs, n)) for n in names)
