"""Customer views across channels: one profile each, shared contacts, and who may be mailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import connected_components
from millrace.sources.lake import Lake

# Where a customer can be active; the first one counts when two are equally recent.
CHANNELS = ("order", "payment", "session", "event")


def _activity(rows: DataFrame, channel: str, customer: str, key: str, time: Column, revenue: Column) -> DataFrame:
    """Per customer: distinct ``key`` values, revenue, first and last time."""
    # Repeats of a row are merged first, so that nothing counts twice.
    once = (
        rows.where(F.col(customer).isNotNull())
        .groupBy(F.col(customer).alias("customer_id"), key)
        .agg(F.max(revenue).alias("revenue"), F.min(time).alias("first"), F.max(time).alias("last"))
    )
    return once.groupBy("customer_id").agg(
        F.lit(channel).alias("channel"),
        F.count(key).alias("rows"),
        F.sum("revenue").alias("revenue"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def customer_360(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per customer with what they did in every channel, and where they were last seen."""
    nothing = F.lit(None).cast("decimal(10,2)")
    activity = (
        _activity(orders, "order", "customer_id", "order_id", F.col("order_date").cast("timestamp"), F.col("order_amount"))
        .unionByName(_activity(payments, "payment", "customer_id", "transaction_id", F.col("transaction_timestamp"), nothing))
        .unionByName(_activity(sessions, "session", "user_id", "session_id", F.col("session_start"), nothing))
        .unionByName(_activity(events, "event", "user_id", "event_id", F.col("event_timestamp"), nothing))
    )
    # At most four rows per customer are left to combine.
    place = F.array_position(F.array(*[F.lit(c) for c in CHANNELS]), F.col("channel"))
    seen = activity.groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("channel") == c, F.col("rows"))).alias(f"{c}_count") for c in CHANNELS],
        F.max("revenue").alias("order_revenue"),
        F.min("first").alias("first_activity"),
        F.max("last").alias("last_activity"),
        F.max_by("channel", F.struct("last", -place)).alias("last_channel"),
    )
    return customers.join(seen, "customer_id", "left").select(
        "customer_id",
        "email",
        "customer_segment",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        "order_revenue",
        *[F.coalesce(f"{c}_count", F.lit(0)).alias(f"{c}_count") for c in CHANNELS[1:]],
        "first_activity",
        "last_activity",
        F.when(F.col("last_activity").isNotNull(), F.col("last_channel")).alias("last_channel"),
    )


CUSTOMER_360_SQL = """
WITH o AS (
  SELECT customer_id, count(*) AS n, sum(order_amount) AS revenue,
         CAST(min(order_date) AS TIMESTAMPTZ) AS a, CAST(max(order_date) AS TIMESTAMPTZ) AS b
  FROM (SELECT DISTINCT customer_id, order_id, order_amount, order_date FROM shop_orders) GROUP BY 1
), p AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS n, min(transaction_timestamp) AS a, max(transaction_timestamp) AS b
  FROM payment_files GROUP BY 1
), s AS (
  SELECT user_id AS customer_id, count(*) AS n, min(session_start) AS a, max(session_start) AS b
  FROM user_sessions GROUP BY 1
), e AS (
  SELECT user_id AS customer_id, count(DISTINCT event_id) AS n, min(event_timestamp) AS a, max(event_timestamp) AS b
  FROM web_events GROUP BY 1
)
SELECT c.customer_id, c.email, c.customer_segment, coalesce(o.n, 0) AS order_count, o.revenue AS order_revenue,
       coalesce(p.n, 0) AS payment_count, coalesce(s.n, 0) AS session_count, coalesce(e.n, 0) AS event_count,
       least(o.a, p.a, s.a, e.a) AS first_activity, greatest(o.b, p.b, s.b, e.b) AS last_activity,
       CASE greatest(o.b, p.b, s.b, e.b) WHEN o.b THEN 'order' WHEN p.b THEN 'payment'
            WHEN s.b THEN 'session' WHEN e.b THEN 'event' END AS last_channel
FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN p USING (customer_id)
     LEFT JOIN s USING (customer_id) LEFT JOIN e USING (customer_id)
"""


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group customers that share an email or a phone, directly or through others.

    Every customer points at the smallest id with the same contact, so a
    contact that many share costs one link each.  ``master_id`` is the
    smallest id of the group.
    """
    contacts = customers.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
                F.struct(F.lit("phone").alias("kind"), F.trim("phone").alias("value")),
            )
        ).alias("contact"),
    ).where("contact.value != ''")
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first_id"))
    links = contacts.join(first, "contact").select(F.col("customer_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "customer_id")
    named = customers.select("customer_id").join(groups, "customer_id", "left")
    named = named.select("customer_id", F.coalesce("root", "customer_id").alias("master_id"))
    return named.join(named.groupBy("master_id").agg(F.count("*").alias("group_size")), "master_id").select(
        "customer_id", "master_id", "group_size"
    )


def create_mailing_list(lake: Lake, customers_table: str = "customers", pattern: str = "%@%") -> DataFrame:
    """Create the view ``mailing_list`` over a stored customer table and return its rows.

    It holds customers who opted in to email and marketing and whose email
    matches ``pattern`` (``%`` any text, ``_`` any character), one per
    address: the one updated last.
    """
    like = pattern.replace("\\", "\\\\").replace("\\", "\\\\").replace("'", "\\'")
    return lake.create_view(
        "mailing_list",
        f"""
        SELECT email_address, latest.customer_id, latest.first_name, latest.customer_segment
        FROM (
          SELECT lower(trim(email)) AS email_address,
                 max_by(struct(customer_id, first_name, customer_segment), struct(updated_at, -customer_id)) AS latest
          FROM {lake.qualified(customers_table)}
          WHERE email_opt_in AND marketing_opt_in AND email LIKE '{like}'
          GROUP BY lower(trim(email))
        )""",
    )


MAILING_LIST_SQL = """
SELECT lower(trim(email, ' ')) AS email_address, customer_id, first_name, customer_segment
FROM customers WHERE email_opt_in AND marketing_opt_in AND email LIKE '%@%'
QUALIFY row_number() OVER (PARTITION BY lower(trim(email, ' ')) ORDER BY updated_at DESC, customer_id) = 1
"""
