"""Per-key sequence numbers, previous values and running sums without hot tasks.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key
to one task, so one customer holding a third of all orders would hold a
third of the job in one task.  ``running_scan`` splits each key into
*chunks* - runs of rows that are contiguous in the sort order, such as one
customer's orders of one day - and does the scan in two levels:

1. a window per chunk gives local positions, local running sums and the
   previous value inside the chunk;
2. a per-chunk summary (row count, sum, last value), scanned per key in
   chunk order, gives each chunk's offsets, which are joined back.

The chunk summary has one row per chunk, far fewer than the input; it is
aggregated map-side from the key, order and value columns, so the full
rows are shuffled once (for the local window) and the join attaches the
small offsets to them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe_parts(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable key columns by (value-or-default, is-null) pairs, so that
    NULL keys form one group and joins stay plain equi-joins."""
    names = []
    for i, name in enumerate(by):
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, T.DateType):
            default = F.lit(dt.date(1970, 1, 1))
        elif isinstance(dtype, T.TimestampType):
            default = F.timestamp_seconds(F.lit(0))
        elif isinstance(dtype, T.BooleanType):
            default = F.lit(False)
        else:
            default = F.lit(0).cast(dtype)
        df = df.withColumns(
            {f"_k{i}v": F.coalesce(F.col(name), default), f"_k{i}n": F.col(name).isNull()}
        )
        names += [f"_k{i}v", f"_k{i}n"]
    return df, names


def running_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    value: str,
    seq_col: str = "seq",
    prev_col: str = "prev_value",
    total_col: str = "running_total",
    total_type: str | None = None,
) -> DataFrame:
    """Add position, previous value and running sum of ``value`` per ``by`` key.

    Rows are ordered by the ``order`` columns (ascending) within each key;
    NULL keys form one key.
    ``chunk`` are expressions that are non-decreasing along ``order`` within
    a key (for example the order date, or ``order_id`` shifted right); rows
    sharing them form a chunk.  ``seq_col`` is the 1-based position,
    ``prev_col`` the value of the preceding row (NULL on the first) and
    ``total_col`` the sum of non-null values so far (NULL while all are
    NULL).  Rows tied on every ``order`` column get distinct positions in
    an arbitrary order.
    """
    base, key_cols = _null_safe_parts(df, by)
    chunk_cols = []
    for i, expr in enumerate(chunk):
        base = base.withColumn(f"_c{i}", expr)
        chunk_cols.append(f"_c{i}")
    keys = key_cols + chunk_cols
    v = F.col(value)
    local = Window.partitionBy(*keys).orderBy(*order)
    scanned = base.withColumns(
        {
            "_lseq": F.row_number().over(local),
            "_lsum": F.sum(v).over(local.rowsBetween(Window.unboundedPreceding, 0)),
            "_lprev": F.lag(v).over(local),
        }
    )

    # The chunk summary is aggregated from the input rows, not from the
    # window's output: it reads only the key, order and value columns and
    # combines map-side, so its shuffle carries one row per chunk and task.
    order_key = F.struct(*[F.col(o) for o in order])
    summary = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(v).alias("_s"),
        F.max_by(v, order_key).alias("_last"),
    )
    across = Window.partitionBy(*key_cols).orderBy(*chunk_cols)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(before).alias("_off_s"),
        F.lag("_last").over(across).alias("_prev_last"),
    )

    out = scanned.join(offsets, on=keys, how="inner")
    total = F.when(
        F.col("_off_s").isNull() & F.col("_lsum").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_off_s"), F.lit(0)) + F.coalesce(F.col("_lsum"), F.lit(0)))
    if total_type is None:
        total_type = scanned.schema["_lsum"].dataType.simpleString()
    value_type = df.schema[value].dataType.simpleString()
    out = out.withColumns(
        {
            seq_col: (F.col("_off_n") + F.col("_lseq")).cast("int"),
            prev_col: F.when(F.col("_lseq") == 1, F.col("_prev_last"))
            .otherwise(F.col("_lprev"))
            .cast(value_type),
            total_col: total.cast(total_type),
        }
    )
    return out.drop(*keys, "_lseq", "_lsum", "_lprev", "_off_n", "_off_s", "_prev_last")


def rank_desc(df: DataFrame, by: Sequence[str], value: str, rank_col: str = "rank", tiles: int = 64) -> DataFrame:
    """``RANK()`` of ``value`` descending (NULLs last) within each ``by`` group.

    Equal values share a rank and leave a gap after them.  A window over a
    whole group would put each group - for example every customer of one
    segment and region - into a single task.  Instead, rows are first
    counted per distinct value, each group's values are cut into ``tiles``
    ranges at approximate quantiles, and a :func:`running_scan` over the
    value counts (chunked by tile) gives the number of rows above each
    value.  The result is exact; the quantiles only balance the work.
    """
    v = F.col(value)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / tiles for i in range(1, tiles)]
    bounds = counts.groupBy(*by).agg(F.percentile_approx(v, probs, 1000).alias("_bounds"))
    keyed, key_cols = _null_safe_parts(counts, by)
    bkeyed, _ = _null_safe_parts(bounds, by)
    keyed = keyed.join(bkeyed.drop(*by), on=key_cols, how="left")
    below = F.size(F.filter(F.col("_bounds"), lambda b: b < v))
    # Descending with NULLs last, as ascending columns: (is NULL, minus value).
    keyed = keyed.withColumns(
        {
            "_tile": F.when(v.isNull(), F.lit(tiles)).otherwise(F.lit(tiles - 1) - below),
            "_o1": v.isNull(),
            "_o2": -v,
        }
    ).drop("_bounds", *key_cols)
    scanned = running_scan(
        keyed,
        by=list(by),
        order=["_o1", "_o2"],
        chunk=[F.col("_tile")],
        value="_cnt",
        seq_col="_pos",
        prev_col="_prev_cnt",
        total_col="_through",
        total_type="bigint",
    )
    ranks = scanned.select(
        *by, value, (F.col("_through") - F.col("_cnt") + 1).cast("int").alias(rank_col)
    )
    left, lkeys = _null_safe_parts(df, list(by) + [value])
    right, rkeys = _null_safe_parts(ranks, list(by) + [value])
    right = right.drop(*by, value)
    return left.join(right, on=lkeys, how="inner").drop(*lkeys)


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the row before, per ``by`` key in ``order``.

    It is NULL on a key's first row.  The ``by`` columns and ``chunk`` must not
    be NULL; ``chunk`` is non-decreasing along ``order``, as in
    :func:`running_scan`, and only its last rows travel between chunks.
    """
    keys, values = [*by, "_chunk"], F.struct(*columns)
    chunked = df.withColumn("_chunk", chunk)
    last = chunked.groupBy(*keys).agg(F.max_by(values, F.struct(*order)).alias("_last"))
    carried = last.select(*keys, F.lag("_last").over(Window.partitionBy(*by).orderBy("_chunk")).alias("_carried"))
    within = chunked.withColumn("_within", F.lag(values).over(Window.partitionBy(*keys).orderBy(*order)))
    return (
        within.join(carried, keys)
        .withColumn(name, F.coalesce("_within", "_carried"))
        .drop("_chunk", "_within", "_carried")
    )
