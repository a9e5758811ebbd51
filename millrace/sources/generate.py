"""Synthetic source tables generated on the cluster at any row count.

Every value is a *draw*: a number in [0, 1) hashed from (seed, column, row
id), so the output does not depend on how rows are partitioned and the same
seed always gives the same tables.  Rows come from ``spark.range``, split
over as many tasks as the cluster offers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import date_lit, ts_lit
from millrace.session import DEFAULT_AS_OF, to_date

# Value lists of the generated tables.
REGIONS = ("North", "South", "East", "West", "Central")
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Sports", "Beauty")
CITIES = ("New York", "Los Angeles", "Chicago", "Houston", "Phoenix")
STATES = ("NY", "CA", "IL", "TX", "AZ")
DEVICES = ("desktop", "mobile", "tablet")
EVENT_TYPES = ("page_view", "click", "purchase", "signup", "logout")
SOURCE_SYSTEMS = ("web", "mobile_app", "api", "batch")
CHANNELS = ("online", "referral", "social", "direct")
CONTACT = ("email", "sms", "phone")
FREQUENCIES = ("weekly", "monthly", "quarterly")
CURRENCIES = ("USD", "EUR", "GBP", "CAD")
BRANDS = ("Brand_A", "Brand_B", "Brand_C", "Brand_D")
MERCHANT_CATEGORIES = ("Retail", "Food", "Services", "Online", "Gas Station")
BROWSERS = ("Chrome", "Safari", "Firefox", "Edge")
SYSTEMS = ("Windows", "macOS", "iOS", "Android", "Linux")
TRAFFIC = ("organic", "paid", "direct", "social", "referral")

_SCALE = float(2**53)


def draw(seed: int, column: str, row_id: Column | None = None) -> Column:
    """A uniform number in [0, 1) from (seed, column, row id)."""
    rid = F.col("id") if row_id is None else row_id
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), rid), F.lit(2**53)).cast("double") / F.lit(_SCALE)


def between(seed: int, column: str, low: int, high: int, row_id: Column | None = None) -> Column:
    """A whole number in [low, high]."""
    return (F.lit(low) + F.floor(draw(seed, column, row_id) * (high - low + 1))).cast("int")


def pick(seed: int, column: str, values) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw(seed, column) * len(values)) + 1).cast("int"))


def chance(seed: int, column: str, p: float) -> Column:
    return draw(seed, column) < F.lit(p)


def money(seed: int, column: str, low: float, span: float) -> Column:
    return F.round(F.lit(low) + draw(seed, column) * F.lit(span), 2)


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1)


def gen_raw_orders(spark, n: int, customers: int, seed: int = 42, start=dt.date(2024, 1, 1), as_of=DEFAULT_AS_OF):
    """Orders over 300 days from ``start``, amounts 10-1010."""
    return _ids(spark, n).select(
        F.col("id").alias("order_id"),
        between(seed, "customer_id", 1, customers).alias("customer_id"),
        pick(seed, "region", REGIONS).alias("region"),
        pick(seed, "product_category", CATEGORIES).alias("product_category"),
        F.date_add(date_lit(start), between(seed, "order_date", 0, 300)).alias("order_date"),
        money(seed, "order_amount", 10, 1000).alias("order_amount"),
        ts_lit(as_of).alias("created_at"),
    )


def gen_customers(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Customer profiles with metadata and preference JSON."""
    today = date_lit(to_date(as_of))
    ident = F.col("id").cast("string")
    metadata = F.to_json(
        F.struct(
            pick(seed, "channel", CHANNELS).alias("acquisition_channel"),
            F.struct(pick(seed, "communication", CONTACT).alias("communication")).alias("preferences"),
        )
    )
    preferences = F.to_json(
        F.struct(
            pick(seed, "communication_preference", CONTACT).alias("communication_preference"),
            pick(seed, "newsletter_frequency", FREQUENCIES).alias("newsletter_frequency"),
        )
    )
    return _ids(spark, n).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("First"), ident).alias("first_name"),
        F.concat(F.lit("Last"), ident).alias("last_name"),
        F.concat(F.lit("customer"), ident, F.lit("@example.com")).alias("email"),
        F.concat(F.lit("555-"), F.lpad(F.pmod(F.col("id"), F.lit(10000)).cast("string"), 4, "0")).alias("phone"),
        F.date_sub(today, between(seed, "birth_date", 18 * 365, 48 * 365)).alias("birth_date"),
        F.date_sub(today, between(seed, "registration_date", 365, 6 * 365)).alias("registration_date"),
        money(seed, "total_spent", 500, 50000).alias("total_spent"),
        between(seed, "total_orders", 1, 50).alias("total_orders"),
        pick(seed, "address_city", CITIES).alias("address_city"),
        pick(seed, "address_state", STATES).alias("address_state"),
        F.lit("USA").alias("address_country"),
        F.round(draw(seed, "latitude") * 180 - 90, 6).alias("latitude"),
        F.round(draw(seed, "longitude") * 360 - 180, 6).alias("longitude"),
        metadata.alias("customer_metadata"),
        preferences.alias("preferences"),
        chance(seed, "email_opt_in", 0.8).alias("email_opt_in"),
        chance(seed, "sms_opt_in", 0.3).alias("sms_opt_in"),
        chance(seed, "marketing_opt_in", 0.6).alias("marketing_opt_in"),
    )


def gen_orders(raw_orders: DataFrame, customers: DataFrame, seed: int = 42) -> DataFrame:
    """Orders with their customer's metadata and a product id (inner join on customer)."""
    return raw_orders.join(customers.select("customer_id", "customer_metadata"), "customer_id").select(
        "order_id",
        "customer_id",
        between(seed, "product_id", 1, 200, F.col("order_id").cast("long")).alias("product_id"),
        "region",
        "product_category",
        "order_date",
        "order_amount",
        "customer_metadata",
        "created_at",
    )


def gen_inventory(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Stock per product in ten warehouses, readings within a day of ``as_of``."""
    available = between(seed, "available_quantity", 0, 1000)
    reserved = between(seed, "reserved_quantity", 0, 100)
    return _ids(spark, n).select(
        F.col("id").alias("product_id"),
        between(seed, "warehouse_id", 1, 10).alias("warehouse_id"),
        available.alias("available_quantity"),
        reserved.alias("reserved_quantity"),
        (available + reserved).alias("total_quantity"),
        F.timestamp_add("SECOND", between(seed, "last_updated", -86400, 86400), ts_lit(as_of)).alias("last_updated"),
    )


def gen_events(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """A week of events; one in ten carries an error code."""
    error = chance(seed, "has_error", 0.1)
    return _ids(spark, n).select(
        F.concat(F.lit("event_"), F.col("id").cast("string")).alias("event_id"),
        pick(seed, "event_type", EVENT_TYPES).alias("event_type"),
        pick(seed, "source_system", SOURCE_SYSTEMS).alias("source_system"),
        between(seed, "user_id", 1, 100).alias("user_id"),
        F.concat(F.lit("session_"), between(seed, "session_id", 1, 50).cast("string")).alias("session_id"),
        pick(seed, "device_type", DEVICES).alias("device_type"),
        F.timestamp_add("SECOND", -between(seed, "event_timestamp", 0, 7 * 86400), ts_lit(as_of)).alias(
            "event_timestamp"
        ),
        between(seed, "duration_ms", 100, 5100).alias("duration_ms"),
        F.when(error, F.concat(F.lit("ERROR_"), between(seed, "error_code", 1, 5).cast("string"))).alias("error_code"),
        chance(seed, "success_flag", 0.9).alias("success_flag"),
    )


def gen_customer_raw_data(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers without metadata plus tenure in years."""
    today = date_lit(to_date(as_of))
    return customers.drop("customer_metadata").withColumn(
        "years_active", F.datediff(today, F.col("registration_date")) / F.lit(365.25)
    )


def gen_transactions(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Thirty days of payments with amounts as text."""
    return _ids(spark, n).select(
        F.concat(F.lit("txn_"), F.format_string("%06d", "id")).alias("transaction_id"),
        between(seed, "customer_id", 1, 50).alias("customer_id"),
        between(seed, "merchant_id", 1, 100).alias("merchant_id"),
        F.format_string("%.2f", money(seed, "amount", 1, 2000)).alias("amount"),
        pick(seed, "currency_code", CURRENCIES).alias("currency_code"),
        F.timestamp_add("SECOND", -between(seed, "transaction_timestamp", 0, 30 * 86400), ts_lit(as_of)).alias(
            "transaction_timestamp"
        ),
        F.round(draw(seed, "latitude") * 180 - 90, 6).alias("latitude"),
        F.round(draw(seed, "longitude") * 360 - 180, 6).alias("longitude"),
    )


def gen_products(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Product catalog."""
    return _ids(spark, n).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("Product_"), F.col("id").cast("string")).alias("product_name"),
        pick(seed, "category", CATEGORIES).alias("category"),
        pick(seed, "brand", BRANDS).alias("brand"),
        money(seed, "unit_price", 10, 500).alias("unit_price"),
        between(seed, "stock_quantity", 0, 1000).alias("stock_quantity"),
        ~chance(seed, "is_active", 0.2).alias("is_active"),
        F.timestamp_add("SECOND", -between(seed, "created_at", 0, 365 * 86400), ts_lit(as_of)).alias("created_at"),
    )


def gen_merchants(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Merchants with locations."""
    return _ids(spark, n).select(
        F.col("id").alias("merchant_id"),
        F.concat(F.lit("Merchant_"), F.col("id").cast("string")).alias("merchant_name"),
        pick(seed, "merchant_category", MERCHANT_CATEGORIES).alias("merchant_category"),
        pick(seed, "city", CITIES).alias("city"),
        pick(seed, "state", STATES).alias("state"),
        F.round(draw(seed, "latitude") * 180 - 90, 6).alias("latitude"),
        F.round(draw(seed, "longitude") * 360 - 180, 6).alias("longitude"),
        F.date_sub(date_lit(to_date(as_of)), between(seed, "registration_date", 0, 3650)).alias("registration_date"),
        ~chance(seed, "is_active", 0.05).alias("is_active"),
    )


def gen_user_sessions(spark, n: int, seed: int = 42, as_of=DEFAULT_AS_OF):
    """Web sessions; each ends its drawn duration after it starts."""
    start = F.timestamp_add("SECOND", -between(seed, "session_start", 0, 30 * 86400), ts_lit(as_of))
    seconds = between(seed, "session_duration_seconds", 30, 1830)
    return _ids(spark, n).select(
        F.concat(F.lit("session_"), F.col("id").cast("string")).alias("session_id"),
        between(seed, "user_id", 1, 100).alias("user_id"),
        start.alias("session_start"),
        F.timestamp_add("SECOND", seconds, start).alias("session_end"),
        pick(seed, "device_type", DEVICES).alias("device_type"),
        pick(seed, "browser", BROWSERS).alias("browser"),
        pick(seed, "operating_system", SYSTEMS).alias("operating_system"),
        pick(seed, "traffic_source", TRAFFIC).alias("traffic_source"),
        between(seed, "page_views", 1, 20).alias("page_views"),
        seconds.cast("double").alias("session_duration_seconds"),
    )


def generate_all(spark: SparkSession, sizes: dict, seed: int = 42, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ten source tables, sized by ``sizes`` (keys ``orders``, ``customers``,
    ``inventory``, ``events``, ``transactions``, ``products``, ``merchants``, ``sessions``)."""
    customers = gen_customers(spark, sizes["customers"], seed, as_of)
    raw_orders = gen_raw_orders(spark, sizes["orders"], sizes["customers"], seed, as_of=as_of)
    return {
        "raw_orders": raw_orders,
        "customers": customers,
        "orders": gen_orders(raw_orders, customers, seed),
        "product_inventory_raw": gen_inventory(spark, sizes["inventory"], seed, as_of),
        "events": gen_events(spark, sizes["events"], seed, as_of),
        "customer_raw_data": gen_customer_raw_data(customers, as_of),
        "mock_transaction_files": gen_transactions(spark, sizes["transactions"], seed, as_of),
        "products": gen_products(spark, sizes["products"], seed, as_of),
        "merchants": gen_merchants(spark, sizes["merchants"], seed, as_of),
        "user_sessions": gen_user_sessions(spark, sizes["sessions"], seed, as_of),
    }
