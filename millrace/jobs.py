"""Runnable jobs: each takes ``(spark, source_dir)``, reads the shop's source
tables from ``source_dir``, builds what it needs in a fresh lake under the
session's checkpoint directory and returns its result as a DataFrame.

These are the entry points a scheduler calls; the logic lives in
``millrace.plans``, ``millrace.operators`` and ``millrace.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import dedup, layout, quality
from millrace.plans import (
    arrivals,
    builds,
    checks,
    customers,
    enriched,
    orders,
    payments,
    products,
    reports,
    retail,
    timelines,
    totals,
    traffic,
    versioned,
)
from millrace.session import DEFAULT_AS_OF
from millrace.streaming import feeds
from millrace.sources import files, generate
from millrace.sources.lake import Lake
from millrace.sources.shop import SOURCE_TIME_COLUMNS, Sources


def _setup(spark: SparkSession, source_dir: str) -> tuple[Lake, Sources]:
    return Lake.scratch(spark), Sources(spark, source_dir)


# --- retail marts --------------------------------------------------------------
def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per region and category since 2024-01-01, stored as ``sales_summary``."""
    lake, src = _setup(spark, source_dir)
    return retail.store_sales_summary(lake, src.shop_orders)


def customer_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer value, recency and segment, stored partitioned by year and month."""
    lake, src = _setup(spark, source_dir)
    return retail.store_customer_analytics(lake, src.shop_orders, src.customers)


def external_table(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Customer analytics as files in ``folder`` (a new one in the lake, if none is named), read through a shared table."""
    lake, src = _setup(spark, source_dir)
    return retail.share_customer_analytics(lake, src.shop_orders, src.customers, folder or f"{lake.root}/shared/customer_analytics")


def sales_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with per-customer sequence and running spend, stored clustered."""
    lake, src = _setup(spark, source_dir)
    return retail.store_sales_clustered(lake, src.shop_orders)


def advanced_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles with age, tenure and loyalty tier."""
    lake, src = _setup(spark, source_dir)
    return retail.store_advanced_customer_profile(lake, src.customers)


def hourly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly web traffic over the last seven days, stored as a materialized aggregate."""
    lake, src = _setup(spark, source_dir)
    return retail.store_hourly_metrics(lake, src.web_events)


# --- order marts and layers ----------------------------------------------------------
def order_summary_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and date range per region and category, highest revenue first."""
    lake, src = _setup(spark, source_dir)
    return orders.store_order_summary_basic(lake, src.shop_orders)


def customer_analytics_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and order region, stored partitioned by segment and region."""
    lake, src = _setup(spark, source_dir)
    return orders.store_customer_analytics_partitioned(lake, src.customers, src.shop_orders)


def inventory_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inventory reading classified by stock level and price tier."""
    lake, src = _setup(spark, source_dir)
    return orders.store_inventory_status(lake, src.stock_updates)


def inventory_restate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock adjustment of chosen products, appended to the status table."""
    lake, src = _setup(spark, source_dir)
    return orders.inventory_restate(lake, src.stock_updates)


def order_analytics_materialized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored per region and category order statistics."""
    lake, src = _setup(spark, source_dir)
    return orders.store_order_analytics_materialized(lake, src.shop_orders)


def order_statistics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded statistics read from the stored order analytics."""
    lake, src = _setup(spark, source_dir)
    return orders.order_statistics_report(orders.store_order_analytics_materialized(lake, src.shop_orders))


def orders_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and revenue per region, highest revenue first."""
    _, src = _setup(spark, source_dir)
    return orders.orders_by_region(src.shop_orders)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows landed with ingestion time, source label and record id."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(orders.bronze_orders(src.shop_orders), "bronze_orders")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders, built from the stored bronze table."""
    lake, src = _setup(spark, source_dir)
    return orders.build_order_layers(lake, src.shop_orders, through="silver")["silver"]


def gold_regional_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional summary of valid silver orders, partitioned by geographic region."""
    lake, src = _setup(spark, source_dir)
    return orders.build_order_layers(lake, src.shop_orders)["gold"]


def order_layers_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze, silver and gold order tables and count each layer."""
    lake, src = _setup(spark, source_dir)
    return quality.layer_counts(orders.build_order_layers(lake, src.shop_orders))


def regional_kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI report read from the stored gold order summary."""
    lake, src = _setup(spark, source_dir)
    return orders.regional_kpi_report(orders.build_order_layers(lake, src.shop_orders)["gold"])


# --- payment layers ------------------------------------------------------------------
def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments landed with ingestion time, source file and record hash."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(payments.bronze_transactions(src.payment_files), "bronze_transactions")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments from the stored bronze table, partitioned by date."""
    lake, src = _setup(spark, source_dir)
    return payments.build_payment_layers(lake, src.payment_files, through="silver")["silver"]


def gold_daily_merchant_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily merchant summary of the last 30 days of valid payments."""
    lake, src = _setup(spark, source_dir)
    return payments.build_payment_layers(lake, src.payment_files)["gold"]


def payment_layers_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze, silver and gold payment tables and count each layer."""
    lake, src = _setup(spark, source_dir)
    return quality.layer_counts(payments.build_payment_layers(lake, src.payment_files))


def deduplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment records with replays removed, stored as ``payment_files_deduplicated``."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(payments.deduplicate_transactions(src.payment_files), "payment_files_deduplicated")


def check_payment_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the cleaned-payment write constraints; the checked write of
    ``silver_transactions_checked`` is rejected when any rule fails."""
    lake, src = _setup(spark, source_dir)
    silver = payments.build_payment_layers(lake, src.payment_files, through="silver")["silver"]
    rules = checks.payment_constraint_rules()
    try:
        return checks.checked_write(lake, silver, "silver_transactions_checked", rules, ("transaction_date",))
    except quality.ConstraintViolation:
        return quality.count_violations(silver, rules)


# --- reports -----------------------------------------------------------------------------
def regional_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-region revenue report from the stored daily sales summary."""
    lake, src = _setup(spark, source_dir)
    return reports.regional_revenue(retail.store_sales_summary(lake, src.shop_orders))


def segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-segment report from the stored customer analytics."""
    lake, src = _setup(spark, source_dir)
    return reports.segment_report(retail.store_customer_analytics(lake, src.shop_orders, src.customers))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and active customers from the stored customer analytics."""
    lake, src = _setup(spark, source_dir)
    return reports.monthly_revenue(retail.store_customer_analytics(lake, src.shop_orders, src.customers))


def spending_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and mean spend per spending band."""
    _, src = _setup(spark, source_dir)
    return reports.spending_segments(src.customers)


# --- quality checks --------------------------------------------------------------------
def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and time range of every source table."""
    _, src = _setup(spark, source_dir)
    return quality.profile_sources({n: (getattr(src, n), c) for n, c in SOURCE_TIME_COLUMNS.items()})


def profile_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct dimension values and measure totals of three stored marts."""
    lake, src = _setup(spark, source_dir)
    return quality.profile_outputs(
        [
            ("sales_summary", retail.store_sales_summary(lake, src.shop_orders), "region", "total_revenue"),
            (
                "customer_analytics",
                retail.store_customer_analytics(lake, src.shop_orders, src.customers),
                "customer_segment",
                "lifetime_value",
            ),
            ("hourly_metrics", retail.store_hourly_metrics(lake, src.web_events), "event_type", "event_count"),
        ]
    )


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL dates and revenues in the stored daily sales summary."""
    lake, src = _setup(spark, source_dir)
    return checks.sales_summary_nulls(retail.store_sales_summary(lake, src.shop_orders))


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-analytics rows with a segment outside the allowed set."""
    lake, src = _setup(spark, source_dir)
    return checks.segment_domain(retail.store_customer_analytics(lake, src.shop_orders, src.customers))


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows passing the four basic rules."""
    _, src = _setup(spark, source_dir)
    return quality.basic_rule_checks(src.customers, src.shop_orders, src.web_events, src.payment_files)


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored sales summary against raw orders per region and category."""
    lake, src = _setup(spark, source_dir)
    return checks.reconcile_sales(retail.store_sales_summary(lake, src.shop_orders), src.shop_orders)


def check_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored running totals of clustered sales beside a recomputation."""
    lake, src = _setup(spark, source_dir)
    return checks.recheck_running_total(retail.store_sales_clustered(lake, src.shop_orders))


# --- previews and deduplication ------------------------------------------------------------
def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 orders by order id (a top-k, not a full sort)."""
    _, src = _setup(spark, source_dir)
    return dedup.first_rows(src.shop_orders, "order_id", 20)


def deduplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web events with each event id's first delivery only, stored as ``web_events_deduplicated``."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(dedup.first_delivery(src.web_events, "event_id", "received_at"), "web_events_deduplicated")


# --- versioned orders ----------------------------------------------------------------------
def _versioned(spark: SparkSession, source_dir: str):
    lake, src = _setup(spark, source_dir)
    return versioned.build_orders_advanced(lake, src.shop_orders)


def orders_advanced_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions 0-3 of the orders table; returns the current rows."""
    return _versioned(spark, source_dir).current()


def capture_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change row of versions 1-3 of the versioned orders table."""
    return _versioned(spark, source_dir).changes()


def read_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows of versions 2 to 3, for downstream incremental jobs."""
    return _versioned(spark, source_dir).changes(2, 3)


def version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned orders table as of version 2."""
    return _versioned(spark, source_dir).version_as_of(2)


def timestamp_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned orders table as of 150 seconds after the first commit."""
    table = _versioned(spark, source_dir)
    return table.timestamp_as_of(versioned.clock_at(DEFAULT_AS_OF, 0) + dt.timedelta(seconds=150))


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned orders table's history, newest version first."""
    return _versioned(spark, source_dir).history()


def compare_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and mean amount of the current version against version 0."""
    return versioned.compare_versions(_versioned(spark, source_dir), 0)


def restore_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore version 1 as version 4; returns the rows afterwards."""
    table = _versioned(spark, source_dir)
    table.restore(1, versioned.clock_at(DEFAULT_AS_OF, 4))
    return table.current()


def expire_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold versions below 2 into a baseline; returns the readable versions and their sizes."""
    table = _versioned(spark, source_dir)
    table.expire(2)
    return versioned.readable_versions(table)


# --- streaming -----------------------------------------------------------------------------
# Files per micro-batch: a large backlog is taken in bounded batches.
STREAM_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table as a stream, be it a folder of part files or a single file."""
    sources = Sources(spark, source_dir)
    schema, path = getattr(sources, name).schema, sources.path(name)
    if files.is_folder(spark, path):
        return feeds.file_stream(spark, path, schema, max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return feeds.file_stream(
        spark, source_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=STREAM_FILES_PER_BATCH
    )


def product_inventory_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory readings appended once each to a checkpointed streaming table."""
    lake = Lake.scratch(spark)
    return feeds.product_inventory_stream(lake, _stream(spark, source_dir, "stock_updates"))


def payment_bronze_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment records landed once each in a checkpointed bronze streaming table."""
    lake = Lake.scratch(spark)
    return feeds.payment_bronze_stream(lake, _stream(spark, source_dir, "payment_files"))


def payment_quarantine_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze payments that break a rule, streamed from the stored table, with the rules they break."""
    lake, src = _setup(spark, source_dir)
    payments.build_payment_layers(lake, src.payment_files, through="bronze")
    return feeds.payment_quarantine_stream(lake).drop("ingestion_time", "source_file")


def event_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming first-delivery deduplication of web events."""
    lake = Lake.scratch(spark)
    return feeds.event_dedup_stream(lake, _stream(spark, source_dir, "web_events"))


def hourly_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming hourly event-time windows that absorb late events."""
    lake = Lake.scratch(spark)
    return feeds.hourly_metrics_stream(lake, _stream(spark, source_dir, "web_events"))


def stock_snapshot_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per product and warehouse, upserted from the reading feed."""
    lake = Lake.scratch(spark)
    return feeds.stock_snapshot_upsert(lake, _stream(spark, source_dir, "stock_updates"))


# --- layout and table maintenance ------------------------------------------------------------
def sized_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web events written in files near 128 MiB."""
    lake, src = _setup(spark, source_dir)
    return layout.sized_write(lake, src.web_events, "web_events_sized")


def zorder_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales summary rewritten with joint locality on region and category."""
    lake, src = _setup(spark, source_dir)
    retail.store_sales_summary(lake, src.shop_orders)
    return layout.zorder_table(lake, "sales_summary", ["region", "product_category"], files=8)


def bloom_filter_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders written with per-file bloom filters on customer id."""
    lake, src = _setup(spark, source_dir)
    return layout.bloom_filter_write(lake, src.shop_orders, "shop_orders_bloom", "customer_id")


def analyze_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored statistics of orders on customer id and region."""
    lake, src = _setup(spark, source_dir)
    lake.replace(src.shop_orders, "shop_orders")
    return layout.analyze_table(lake, "shop_orders", ["customer_id", "region"])


def table_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical detail of the stored daily merchant summary."""
    lake, src = _setup(spark, source_dir)
    payments.build_payment_layers(lake, src.payment_files)
    return layout.table_detail(lake, "gold_daily_merchant_summary")


def list_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partitions of the customer analytics table partitioned by segment and region."""
    lake, src = _setup(spark, source_dir)
    orders.store_customer_analytics_partitioned(lake, src.customers, src.shop_orders)
    return layout.list_partitions(lake, "customer_analytics_partitioned")


def table_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-set properties of the sales summary, one added after creation."""
    lake, src = _setup(spark, source_dir)
    retail.store_sales_summary(lake, src.shop_orders)
    lake.set_properties("sales_summary", {"delta.enableChangeDataFeed": "true"})
    return layout.user_properties(lake, "sales_summary")


def evolve_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profile table with ``email`` renamed and the tier moved forward."""
    lake, src = _setup(spark, source_dir)
    stored = retail.store_advanced_customer_profile(lake, src.customers)
    renames = {"email": "email_address"}
    order = layout.move_after([renames.get(c, c) for c in stored.columns], "customer_tier", "customer_id")
    return layout.evolve_schema(lake, "advanced_customer_profile", renames, order)


# --- incremental refresh ------------------------------------------------------------------------
SALES_CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
PAYMENT_CUT = "landing/payments/20241020/"
EVENT_CUT = dt.datetime(2024, 10, 30, tzinfo=dt.timezone.utc)


def sales_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales summary built from orders received before 2024-07-01, then refreshed
    for the order dates that later (and late) orders touch."""
    lake, src = _setup(spark, source_dir)
    return retail.sales_summary_incremental(lake, src.shop_orders, SALES_CUT)


def merchant_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily merchant summary built from payment files landed before a cut, then
    refreshed for the dates the later files touch."""
    lake, src = _setup(spark, source_dir)
    return payments.merchant_summary_incremental(lake, src.payment_files, PAYMENT_CUT)


def hourly_metrics_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly web metrics from stored sketches and sums, to which the events
    received since 2024-10-30 are added without reading earlier ones again."""
    lake, src = _setup(spark, source_dir)
    return traffic.hourly_metrics_incremental(lake, src.web_events, EVENT_CUT)


# Expected rows of the maintenance jobs (equal to their input), as DuckDB SQL.
WEB_EVENTS_SQL = "SELECT * FROM web_events"
SHOP_ORDERS_SQL = "SELECT * FROM shop_orders"
LIST_PARTITIONS_SQL = """
SELECT DISTINCT nullif(c.customer_segment, '') AS customer_segment, nullif(o.region, '') AS region
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""
TABLE_PROPERTIES_SQL = """
SELECT * FROM (VALUES ('delta.autoOptimize.optimizeWrite', 'true'),
                      ('delta.autoOptimize.autoCompact', 'true'),
                      ('delta.enableChangeDataFeed', 'true')) AS t(key, value)
"""
EVOLVE_SCHEMA_SQL = f"""
SELECT customer_id, customer_tier, first_name, last_name, full_name, email AS email_address, phone,
       birth_date, age_years, registration_date, years_active, total_spent, total_orders, address_city,
       address_state, address_country, latitude, longitude, preferences, email_opt_in, sms_opt_in,
       marketing_opt_in, profile_updated_at
FROM ({retail.ADVANCED_CUSTOMER_PROFILE_SQL})
"""


# --- files -----------------------------------------------------------------------------------
def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles exported as CSV with a header, read back with their schema."""
    lake, src = _setup(spark, source_dir)
    path = f"{lake.root}/exports/customers_csv"
    files.export_csv(src.customers, path)
    return files.read_csv(spark, path, src.customers.schema)


# --- whole builds and generation --------------------------------------------------------------
def script_tables_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the nine derived tables in dependency order; row count per table."""
    lake, src = _setup(spark, source_dir)
    return builds.build_script_tables(
        lake,
        src.shop_orders,
        src.customers,
        src.web_events,
        src.payment_files,
        _stream(spark, source_dir, "stock_updates"),
    )


def generate_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate the ten synthetic source tables, each as large as its counterpart
    in ``source_dir``, store them, and report their row counts."""
    lake, src = _setup(spark, source_dir)
    sizes = {
        "orders": src.shop_orders.count(),
        "customers": src.customers.count(),
        "inventory": src.stock_updates.count(),
        "events": src.web_events.count(),
        "transactions": src.payment_files.count(),
        "products": src.products.count(),
        "merchants": src.merchants.count(),
        "sessions": src.user_sessions.count(),
    }
    tables = generate.generate_all(spark, sizes)
    return quality.table_counts({name: lake.replace(df, f"generated_{name}") for name, df in tables.items()})
CUSTOMERS_SQL = "SELECT * FROM customers"


# --- enriched marts ----------------------------------------------------------------------------
def merchant_daily_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily merchant summary with merchant descriptions."""
    lake, src = _setup(spark, source_dir)
    gold = payments.build_payment_layers(lake, src.payment_files)["gold"]
    return lake.replace(enriched.merchant_daily_enriched(gold, src.merchants), "merchant_daily_enriched")


def stock_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock valued at catalog price per category and warehouse."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(enriched.stock_value_by_category(src.stock_updates, src.products), "stock_value_by_category")


def session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, users, page views and durations per traffic source and device."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(enriched.session_metrics(src.user_sessions), "session_metrics")


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows per feed and business day."""
    lake, src = _setup(spark, source_dir)
    report = arrivals.late_arrivals(src.shop_orders, src.web_events, src.payment_files, src.stock_updates)
    return lake.replace(report, "late_arrivals")


def product_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product ranked within its catalog category."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(products.product_sales_ranking(src.shop_orders, src.products), "product_sales_ranking")


def session_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web sessions with the events attributed to them."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(products.session_activity(src.user_sessions, src.web_events), "session_activity")


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration-month cohorts with activity per month since registration."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(products.customer_cohorts(src.shop_orders, src.customers), "customer_cohorts")


def merchant_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant-days with high invalid or refund shares, from the stored silver payments."""
    lake, src = _setup(spark, source_dir)
    silver = payments.build_payment_layers(lake, src.payment_files, through="silver")["silver"]
    return lake.replace(payments.merchant_risk_flags(silver), "merchant_risk_flags")


# --- customers and timelines -------------------------------------------------------------------
def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per customer across orders, payments, sessions and events."""
    lake, src = _setup(spark, source_dir)
    profiles = customers.customer_360(src.customers, src.shop_orders, src.payment_files, src.user_sessions, src.web_events)
    return lake.replace(profiles, "customer_360")


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that share contacts, with one master id per group."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(customers.duplicate_customers(src.customers), "customer_masters")


def mailing_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view of customers who may be mailed, over the stored customer table."""
    lake, src = _setup(spark, source_dir)
    lake.replace(src.customers, "customers")
    return customers.create_mailing_list(lake)


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web sessions from page view to cart to purchase, per traffic source."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(timelines.conversion_funnel(src.user_sessions, src.web_events), "conversion_funnel")


def impossible_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments too far from the customer's previous one for the time between."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(timelines.impossible_travel(src.payment_files), "impossible_travel")


def stock_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each product stayed at which stock level in each warehouse."""
    lake, src = _setup(spark, source_dir)
    return lake.replace(timelines.stock_status_history(src.stock_updates), "stock_status_history")


def order_totals_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals per region and category, kept current from the versioned table's changes."""
    lake, src = _setup(spark, source_dir)
    return totals.refresh_order_totals(versioned.build_orders_advanced(lake, src.shop_orders))
