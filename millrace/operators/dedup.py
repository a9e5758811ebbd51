"""Deduplication and top-k previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.ArrayType, T.StructType, T.BinaryType))


def first_delivery(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``time_col``.

    Done as a ``min_by`` aggregate, which combines partially before the
    shuffle, so a key delivered millions of times costs one row per task
    rather than a whole group in one task.  Rows tied on the time are
    ordered by their other columns in turn (NULL first), so the pick is
    the same on every run.
    """
    others = [c for c in df.columns if c != key]
    tie_break = [c for c in others if c != time_col and _orderable(df.schema[c].dataType)]
    order = F.struct(F.col(time_col), *[F.col(c) for c in tie_break])
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), order).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order`` tuple (partial aggregate)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows that come first by ``order_col``; repeats count as rows.

    ``orderBy().limit()`` plans as a top-k per task plus one merge, so only
    ``n`` rows per task move.
    """
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
