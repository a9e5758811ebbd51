import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.operators.history import TrackedTable
from millrace.plans import customers, timelines, totals
from millrace.sources.lake import Lake
from tests.conftest import assert_same_rows

JOBS = [
    (jobs.customer_360, customers.CUSTOMER_360_SQL),
    (jobs.mailing_list, customers.MAILING_LIST_SQL),
    (jobs.conversion_funnel, timelines.CONVERSION_FUNNEL_SQL),
    (jobs.impossible_travel, timelines.IMPOSSIBLE_TRAVEL_SQL),
    (jobs.stock_status_history, timelines.STOCK_STATUS_HISTORY_SQL),
    (jobs.order_totals_from_changes, totals.ORDER_TOTALS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, sf001, duck001, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_duplicate_customers_match_a_plain_search(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/customers.parquet").select("customer_id", "email", "phone").collect()
    master = {r.customer_id: r.customer_id for r in rows}
    changed = True
    while changed:
        changed, lowest = False, {}
        contacts = [(r.customer_id, c) for r in rows for c in (("e", (r.email or "").strip(" ").lower()), ("p", (r.phone or "").strip(" "))) if c[1]]
        for customer, contact in contacts:
            lowest[contact] = min(lowest.get(contact, customer), master[customer])
        for customer, contact in contacts:
            if lowest[contact] < master[customer]:
                master[customer], changed = lowest[contact], True
    sizes = {}
    for m in master.values():
        sizes[m] = sizes.get(m, 0) + 1
    got = {r.customer_id: (r.master_id, r.group_size) for r in jobs.duplicate_customers(spark, sf001).collect()}
    assert got == {c: (m, sizes[m]) for c, m in master.items()}


def test_duplicate_customers_over_a_chain(spark):
    # Made-up contacts; each customer shares one with the next.
    rows = [(i, f" A{i // 2}@x.org" if i % 2 else f"a{i // 2}@X.org ", f"55{(i + 1) // 2}") for i in range(1, 40)] + [(99, "", None), (98, None, " ")]
    found = customers.duplicate_customers(spark.createDataFrame(rows, "customer_id long, email string, phone string"))
    assert {tuple(r) for r in found.collect()} == {(i, 1, 39) for i in range(1, 40)} | {(99, 99, 1), (98, 98, 1)}


def test_mailing_list_follows_the_table(spark):
    lake = Lake.scratch(spark, "mailing")
    schema = "customer_id long, first_name string, email string, customer_segment string, email_opt_in boolean, marketing_opt_in boolean, updated_at timestamp"
    lake.replace(spark.createDataFrame([], schema), "customers")
    view = customers.create_mailing_list(lake, pattern="a_\\b%@%")
    assert view.count() == 0
    # Made-up customers.
    rows = [(1, "A", "aX\\b@x.org", None, True, True, None), (2, "B", "aXYb@x.org", None, True, True, None)]
    lake.replace(spark.createDataFrame(rows, schema), "customers")
    assert [r.customer_id for r in lake.table("mailing_list").collect()] == [1]


def test_order_totals_apply_each_version_once(spark):
    lake = Lake.scratch(spark, "totals")
    orders = TrackedTable(lake, "small", ["order_id"])
    schema = "order_id bigint, region string, product_category string, order_amount decimal(10,2), net_amount decimal(11,2)"
    rows = spark.sql("SELECT id AS order_id, IF(id < 3, 'r', NULL) AS region, 'c' AS product_category, "
                     "IF(id = 4, NULL, 1.5 * id) AS order_amount, CAST(NULL AS decimal(11,2)) AS net_amount FROM range(1, 5)")
    orders.create(spark.createDataFrame([], schema).schema, "2024-01-01T00:00:00+00:00")
    orders.insert(rows, "2024-01-01T00:01:00+00:00")
    first = sorted(tuple(map(str, r)) for r in totals.refresh_order_totals(orders).collect())
    assert first == [("None", "c", "2", "4.50", "None", "1"), ("r", "c", "2", "4.50", "None", "1")]
    assert sorted(tuple(map(str, r)) for r in totals.refresh_order_totals(orders).collect()) == first
    orders.delete(F.col("region") == "r", "2024-01-01T00:02:00+00:00")
    orders.delete(F.col("order_amount") > 4, "2024-01-01T00:03:00+00:00")
    orders.expire(3)
    assert [tuple(map(str, r)) for r in totals.refresh_order_totals(orders).collect()] == [("None", "c", "1", "None", "None", "3")]
