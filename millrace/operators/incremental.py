"""Refreshing stored aggregates partition by partition.

Exact distinct counts and medians cannot be merged from partial results,
so a refresh recomputes whole partitions: those the new rows touch are
rebuilt from all source rows of the same partitions, written to a new folder
and switched over one by one.  Untouched partitions keep their files, and a
refresh that stops half way can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.lake import Lake


def touched_values(rows: DataFrame, column: str) -> list:
    """Distinct values of ``column`` in ``rows`` - the partitions a refresh rewrites.

    One entry per partition, so the list is as small as the partition
    catalog itself.
    """
    return [r[0] for r in rows.select(column).distinct().collect() if r[0] is not None]


def refresh_partitions(
    lake: Lake,
    table: str,
    partition: str,
    touched: list,
    rebuild: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    source_partition: str,
) -> DataFrame:
    """Rebuild the ``touched`` partitions of ``table`` from ``source``.

    ``rebuild`` turns source rows into table rows; it is given only the
    source rows whose ``source_partition`` value is touched.  Touched
    partitions that end up with no rows are dropped.
    """
    if not touched:
        return lake.table(table)
    fresh = rebuild(source.where(F.col(source_partition).isin(touched)))
    kept = {row[partition] for row in lake.overwrite_partitions(fresh, table)}
    emptied = [v for v in touched if v not in kept]
    lake.drop_partitions(table, [{partition: v} for v in emptied])
    return lake.table(table)
