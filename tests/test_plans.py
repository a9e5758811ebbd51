"""Physical-plan properties that matter at scale: filters reach the Parquet
scan, only needed columns are read, big inputs are scanned once, and the
sketch aggregates are not multiplied by Spark's distinct rewrite."""

import contextlib
import io

from millrace.plans import orders, payments, retail


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sales_summary_pushes_filter_and_prunes(spark, sf001):
    plan = formatted(retail.sales_summary(spark.read.parquet(f"{sf001}/shop_orders.parquet")))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<region:string,product_category:string,order_date:date,order_amount:decimal(10,2)>"]


def test_customer_analytics_scans_each_table_once(spark, sf001):
    o = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    c = spark.read.parquet(f"{sf001}/customers.parquet")
    plan = formatted(retail.customer_analytics(o, c))
    assert plan.count("shop_orders.parquet") == 1
    assert plan.count("customers.parquet") == 1


def test_sketch_aggregates_avoid_the_distinct_rewrite(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    assert "Expand" not in formatted(retail.hourly_metrics(events))
    raw = spark.read.parquet(f"{sf001}/payment_files.parquet")
    gold = payments.gold_daily_merchant_summary(payments.silver_transactions(payments.bronze_transactions(raw)))
    assert "Expand" not in formatted(gold)


def test_order_summary_has_one_shuffle(spark, sf001):
    plan = formatted(orders.order_summary_basic(spark.read.parquet(f"{sf001}/shop_orders.parquet")))
    tree = [line for line in plan.splitlines() if "+- " in line or ":- " in line]
    assert sum(1 for line in tree if "Exchange (" in line) == 1
