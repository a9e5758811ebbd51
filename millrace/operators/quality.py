"""Data-quality checks and profiles.

Each check is one aggregation pass per table (``count_if`` per rule), and
multi-table profiles are unions of one-row aggregates, so nothing larger
than the result ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import parse_amount


def profile_table(df: DataFrame, name: str, time_col: str) -> DataFrame:
    """Row count and earliest / latest non-null value of ``time_col``, as timestamps
    (a date reads as midnight UTC)."""
    t = F.col(time_col).cast("timestamp")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("record_count"),
        F.min(t).alias("min_date"),
        F.max(t).alias("max_date"),
    )


def profile_sources(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One profile row per ``name -> (frame, time column)``."""
    return reduce(DataFrame.unionByName, [profile_table(df, n, c) for n, (df, c) in tables.items()])


def profile_outputs(specs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Rows, distinct dimension values and measure total per (name, frame, dimension, measure)."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(dim).alias("distinct_values"),
            F.sum(F.col(measure).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total"),
        )
        for name, df, dim, measure in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def check_nulls(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Total rows and NULLs per column; ``columns`` maps output name -> column."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(c).isNull()).alias(out) for out, c in columns.items()],
    )


def check_domain(df: DataFrame, column: str, allowed: Sequence[str], out: str = "invalid_values") -> DataFrame:
    """Total rows and non-null values outside ``allowed`` (exact comparison)."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(c.isNotNull() & ~c.isin(list(allowed))).alias(out),
    )


def count_passing(rules: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Rows passing each ``(check_name, frame, rule)``; a NULL rule result fails."""
    parts = [
        df.agg(F.lit(name).alias("check_name"), F.count_if(F.coalesce(rule, F.lit(False))).alias("count"))
        for name, df, rule in rules
    ]
    return reduce(DataFrame.unionByName, parts)


def basic_rule_checks(customers, orders, events, payments) -> DataFrame:
    """Customers with an ``@`` in the email, orders with a positive amount, events
    with a timestamp, payments whose text amount parses to a positive value."""
    return count_passing(
        [
            ("Customers with valid emails", customers, F.col("email").contains("@")),
            ("Orders with positive amounts", orders, F.col("order_amount") > 0),
            ("Events with valid timestamps", events, F.col("event_timestamp").isNotNull()),
            ("Transactions with valid amounts", payments, parse_amount(F.col("amount")) > 0),
        ]
    )


def reconcile_totals(
    summary: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    summary_measure: str,
    source_measure: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare totals per ``keys`` group from two sides.

    Both sides are rolled up to ``keys`` first, then full-outer joined with
    NULL-safe key equality, so groups present on one side only show up.
    ``mismatch`` is true when the difference exceeds ``tolerance`` or
    exactly one side is NULL.
    """
    s = summary.groupBy(*keys).agg(F.sum(summary_measure).alias("summary_revenue"))
    r = source.groupBy(*keys).agg(F.sum(source_measure).alias("source_revenue"))
    s = s.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "summary_revenue")
    cond = reduce(lambda a, b: a & b, [F.col(f"_s_{k}").eqNullSafe(r[k]) for k in keys])
    joined = s.join(r, cond, "full")
    sv, rv = F.col("summary_revenue"), F.col("source_revenue")
    diff = F.abs(sv - rv)
    return joined.select(
        *[F.coalesce(F.col(f"_s_{k}"), F.col(k)).alias(k) for k in keys],
        sv,
        rv,
        diff.alias("difference"),
        (F.coalesce(diff > F.lit(tolerance), F.lit(False)) | (sv.isNull() != rv.isNull())).alias("mismatch"),
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Per rule: rows violating it (a NULL result violates) and rows checked."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(
        f"stack({len(rules)}, {stack}) AS (constraint_name, violation_count)", "_total AS total_rows"
    )


class ConstraintViolation(Exception):
    """A checked write was rejected because rows break its constraints."""

    def __init__(self, report: list):
        self.report = report
        super().__init__(f"constraint violations: {report}")


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in each named layer table."""
    parts = [df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("record_count")) for name, df in layers.items()]
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in each named table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("record_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
