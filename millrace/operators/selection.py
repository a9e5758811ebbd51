"""Exact order statistics of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, width: int, name: str = "median") -> DataFrame:
    """The exact median of ``value`` per group (``keys``, not null) as a double; null values don't count.

    Rows are first counted per distinct value, then per range of values that
    is ``width`` wide.  The range counts tell which ranges hold the middle
    ranks, and only their values are put in order.  So a task sees the ranges
    of a group or the values of one range, never all values of the group: for
    a DECIMAL(10,2), 1000 gives at most 100,000 of either per sign.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / F.lit(width)).cast("long"))
    group = Window.partitionBy(*keys)
    ranges = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum("_n").alias("_held"))
        .withColumn("_before", F.sum("_held").over(group.orderBy("_range")) - F.col("_held"))
        .withColumn("_total", F.sum("_held").over(group))
        # The two middle ranks, which are the same for an odd number of rows.
        .withColumn("_low", F.expr("(_total + 1) div 2"))
        .withColumn("_high", F.expr("_total div 2 + 1"))
        .where("_before < _high AND _before + _held >= _low")
        .select(*keys, "_range", "_before", "_low", "_high")
    )
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    middle = counts.join(ranges, [*keys, "_range"]).withColumn("_upto", upto).where("_upto - _n < _high AND _upto >= _low")
    return middle.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))
