"""Order totals kept current from the change rows of the versioned orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.history import CHANGE, VERSION, TrackedTable
from millrace.plans.versioned import CAPTURE_CHANGES_SQL, ORDERS_ADVANCED_SQL

TOTALS_TABLE = "order_totals"
APPLIED = "applied_version"
GROUP = ["region", "product_category"]
# Columns that are summed, with their types; the counts tell a sum of nothing from 0.
SUMS = {
    "order_count": "bigint",
    "total_revenue": "decimal(20,2)",
    "revenue_count": "bigint",
    "total_net": "decimal(21,2)",
    "net_count": "bigint",
}


def _delta(changes: DataFrame) -> DataFrame:
    """What the change rows add to each group and take from it."""
    added = F.col(CHANGE).isin("insert", "update_postimage")
    sign = F.when(added, 1).otherwise(-1)

    def signed(column: str):
        return F.sum(F.coalesce(F.when(added, F.col(column)).otherwise(-F.col(column)), F.lit(0).cast("decimal(2,0)")))

    return changes.groupBy(*GROUP).agg(
        F.sum(sign).alias("order_count"),
        signed("order_amount").alias("total_revenue"),
        F.sum(F.when(F.col("order_amount").isNotNull(), sign).otherwise(0)).alias("revenue_count"),
        signed("net_amount").alias("total_net"),
        F.sum(F.when(F.col("net_amount").isNotNull(), sign).otherwise(0)).alias("net_count"),
        F.max(VERSION).alias("last_version"),
    )


def refresh_order_totals(orders: TrackedTable) -> DataFrame:
    """Apply the versions that the stored totals have not seen yet, one at a time.

    The number of the last applied version is a property of the totals
    table and changes in the same step as its rows, so a restart neither
    skips nor repeats a version.  If that version has expired meanwhile, the
    totals start anew from the oldest readable one, which holds all rows.
    """
    lake = orders.lake
    versions = [row.version for row in orders.versions()]
    applied, totals = -1, None
    if lake.exists(TOTALS_TABLE):
        applied = int({r.key: r.value for r in lake.properties(TOTALS_TABLE).collect()}[APPLIED])
        totals = lake.table(TOTALS_TABLE) if applied >= versions[0] else None
    for version in versions:
        if version > applied or totals is None:
            delta = _delta(orders.changes(version, version))
            rows = delta if totals is None else totals.unionByName(delta)
            merged = rows.groupBy(*GROUP).agg(
                *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()], F.max("last_version").alias("last_version")
            )
            totals = lake.replace(merged.where("order_count > 0"), TOTALS_TABLE, properties={APPLIED: str(version)})
    return totals.select(
        *GROUP,
        "order_count",
        F.when(F.col("revenue_count") > 0, F.col("total_revenue")).alias("total_revenue"),
        F.when(F.col("net_count") > 0, F.col("total_net")).alias("total_net"),
        "last_version",
    )


ORDER_TOTALS_SQL = f"""
SELECT o.region, o.product_category, count(*) AS order_count, sum(o.order_amount) AS total_revenue,
       sum(o.net_amount) AS total_net, any_value(v.last_version) AS last_version
FROM ({ORDERS_ADVANCED_SQL}) o
JOIN (SELECT region, product_category, max(_version) AS last_version FROM ({CAPTURE_CHANGES_SQL}) GROUP BY 1, 2) v
  ON o.region IS NOT DISTINCT FROM v.region AND o.product_category IS NOT DISTINCT FROM v.product_category
GROUP BY 1, 2
"""
