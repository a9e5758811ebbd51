"""Keyed merges into lake tables: keep-latest upserts and first-delivery
appends.  Both are idempotent, so replaying a batch after a restart changes
nothing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ts_lit
from millrace.operators.dedup import first_delivery, latest_per_key
from millrace.sources.lake import Lake

BUCKET = "_bucket"


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add the hash bucket of ``keys`` that the keyed tables are partitioned by."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def create_keyed_table(lake: Lake, table: str, schema, keys: Sequence[str], buckets: int) -> None:
    """An empty table for :func:`upsert_latest`, partitioned by key bucket."""
    from pyspark.sql import types as T

    lake.create_empty(
        table, T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())]), partition_by=(BUCKET,)
    )


def upsert_latest(
    lake: Lake, table: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int
) -> None:
    """Merge ``batch`` into ``table``, keeping per key the row with the largest
    ``order`` tuple.

    Only the key buckets the batch touches are read and rewritten (their
    number is at most ``buckets``, so the list of touched partitions is
    small); the merge is a ``max_by`` aggregate, so a stale reading never
    replaces a newer one and a replayed batch changes nothing.
    """
    latest = with_bucket(latest_per_key(batch, list(keys), list(order)), keys, buckets)
    touched = [r[0] for r in with_bucket(batch.select(*keys), keys, buckets).select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = lake.table(table).where(F.col(BUCKET).isin(touched))
    merged = latest_per_key(stored.unionByName(latest), list(keys) + [BUCKET], list(order))
    lake.overwrite_partitions(merged, table)


def append_first_deliveries(
    lake: Lake, table: str, batch: DataFrame, key: str, time_col: str, horizon: dt.timedelta
) -> None:
    """Append the first delivery of each ``key`` not already stored.

    Within the batch the earliest ``time_col`` wins; keys stored with a time
    no more than ``horizon`` before the batch's earliest row count as seen
    (redeliveries arrive within that horizon).  Re-running a batch appends
    nothing new.
    """
    first = first_delivery(batch, key, time_col)
    low = batch.agg(F.min(time_col)).first()[0]
    if low is None:
        return
    seen = lake.table(table).where(F.col(time_col) >= ts_lit(low) - F.expr(f"INTERVAL {int(horizon.total_seconds())} SECONDS"))
    lake.append(first.join(seen.select(key), key, "left_anti"), table)
