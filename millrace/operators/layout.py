"""File layout jobs: sized writes, compaction, multi-column clustering,
bloom filters, statistics and table detail.

Every rewrite goes to a new folder and the catalog entry is swapped only
after the files are complete (see :class:`millrace.sources.lake.Lake`), so
readers never see a half-written table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.lake import Lake
from millrace.sources.staging import new_folder, stored

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


# --- listing ---------------------------------------------------------------------
def data_files(spark: SparkSession, location: str) -> DataFrame:
    """Path and size of every Parquet data file under ``location`` (hidden and
    underscore-prefixed files excluded), listed by Spark."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path", "length")
    )


def file_stats(spark: SparkSession, location: str) -> tuple[int, int]:
    """(number of data files, total bytes) under ``location``."""
    row = data_files(spark, location).agg(F.count(F.lit(1)), F.sum("length")).first()
    return int(row[0]), int(row[1] or 0)


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` scans."""
    files = df.inputFiles()
    if not files:
        return 0
    spark = df.sparkSession
    return int(spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0)


# --- sized writes and compaction ---------------------------------------------------------
def file_count_for(total_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def sized_write(
    lake: Lake,
    df: DataFrame,
    table: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    bytes_per_row: float | None = None,
) -> DataFrame:
    """Write ``df`` as ``table`` in files near ``target_bytes``.

    The output size is estimated from the size of the scanned files (or
    ``bytes_per_row``); rows are then spread evenly over that many write
    tasks, one file each, regardless of how many input splits there were.
    """
    rows = df.count()
    if bytes_per_row is None:
        bytes_per_row = input_bytes(df) / rows if rows else 0
    files = file_count_for(int(rows * bytes_per_row), target_bytes)
    return lake.replace(df.repartition(files), table)


def compact_table(lake: Lake, table: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Gather the small files of ``table`` into files near ``target_bytes``.

    Whole files are packed into bins, one new file each, in one pass over
    the table.  Partitions that need no fewer files than they have keep
    theirs; the others are written to a new folder and switched to it when
    it is complete.
    """
    parts = lake.partition_columns(table)
    rows = lake.table(table)
    columns = rows.columns
    path, size = F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size")
    files = stored(rows.select(*parts, path, size).distinct(), "table-files")
    target_bytes = target_bytes / _shrinkage(lake, rows, files, target_bytes)

    in_part = Window.partitionBy(*(parts or [F.lit(0)]))
    before = F.sum("_size").over(in_part.orderBy("_path")) - F.col("_size")
    bins = files.withColumns({"_bin": F.floor(before / target_bytes), "_files": F.count("*").over(in_part)})
    bins = bins.withColumn("_bins", F.size(F.collect_set("_bin").over(in_part))).where("_files > _bins")
    # Numbers for the new files, of which there is one for each bin: a short list, unlike that of the old ones.
    numbers = bins.select(*parts, "_bin").distinct()
    numbers = numbers.withColumn("_number", (F.row_number().over(Window.orderBy(*parts, "_bin")) - 1).cast("int"))
    same = [bins[c].eqNullSafe(numbers[c]) for c in [*parts, "_bin"]]
    places = stored(bins.join(numbers, reduce(lambda x, y: x & y, same)).select("_path", "_number"), "file-bins")
    count = places.agg(F.max("_number")).first()[0]
    if count is None:
        return rows
    packed = rows.select(*columns, path).join(places, "_path").repartitionById(count + 1, F.col("_number")).select(*columns)
    if parts:
        lake.overwrite_partitions(packed, table)
    else:
        lake.replace(packed, table, properties=_user_properties(lake, table))
    return lake.table(table)


def _shrinkage(lake: Lake, rows: DataFrame, files: DataFrame, target_bytes: int) -> float:
    """How much smaller rows get in one large file: measured on small files that fill about one."""
    sample = files.where(F.col("_size") < target_bytes).orderBy("_size", "_path").limit(1000).collect()
    chosen, total = [], 0
    for row in sample:
        if total < target_bytes:
            chosen.append(row["_path"])
            total += row["_size"]
    if len(chosen) < 2:
        return 1.0
    folder = new_folder(lake.spark, "compaction-sample")
    rows.where(F.col("_metadata.file_path").isin(chosen)).coalesce(1).write.parquet(folder)
    return min(file_stats(lake.spark, folder)[1] / total, 1.0)


# --- multi-column clustering (Z-order) ----------------------------------------------------------------
def _ordinal(col: Column, dtype: T.DataType) -> Column:
    """An order-preserving number for a column value."""
    if isinstance(dtype, T.DateType):
        value = F.unix_date(col)
    elif isinstance(dtype, T.TimestampType):
        value = F.unix_micros(col)
    elif isinstance(dtype, T.BooleanType):
        value = col.cast("int")
    else:
        value = col
    return value.cast("double")


def _text_cuts(df: DataFrame, column: str, levels: int) -> list[str]:
    """Values that cut the distinct texts of ``column`` into at most ``levels`` ranges of like size."""
    texts = df.select(column).dropna().distinct().repartitionByRange(levels, column)
    ranges = texts.withColumn("_range", F.spark_partition_id()).groupBy("_range").agg(F.max(column).alias("last"))
    return sorted(row.last for row in ranges.collect())[:-1]


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8) -> Column:
    """An interleaved-bits key over ``columns``, each first mapped to ``2**bits``
    ranks (NULL lowest) so that every column weighs alike.

    At most ``2**bits - 1`` boundaries per column reach the driver and are
    inlined as literals: approximate quantiles for numbers and times, whole
    values for text.
    """
    levels = 2**bits
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    values = {c: F.col(c) if c in texts else _ordinal(F.col(c), df.schema[c].dataType) for c in columns}
    cuts = {c: _text_cuts(df, c, levels) for c in texts}
    if numbers := [c for c in columns if c not in texts]:
        probs = [i / levels for i in range(1, levels)]
        bounds = df.agg(*[F.percentile_approx(values[c], probs, 10000).alias(c) for c in numbers]).first()
        cuts |= {c: sorted(set(bounds[c] or [])) for c in numbers}
    ranks = []
    for c in columns:
        kind, value = "string" if c in texts else "double", values[c]
        below = F.size(F.filter(F.array(*[F.lit(x) for x in cuts[c]]).cast(f"array<{kind}>"), lambda cut: cut < value))
        # Few distinct values are spread over all ranks.
        ranks.append(F.floor(below * levels / (len(cuts[c]) + 1)).cast("long"))
    k = len(columns)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, r in enumerate(ranks):
            bit = F.shiftleft(F.shiftright(r, i).bitwiseAND(F.lit(1)), i * k + (k - 1 - j))
            z = z.bitwiseOR(bit)
    return z


def zorder_table(lake: Lake, table: str, columns: Sequence[str], files: int = 8) -> DataFrame:
    """Rewrite ``table`` so each of ``files`` files covers a small box of ``columns``.

    Rows are range-partitioned on the Z-order key and sorted by it (and the
    columns) within each file, so Parquet min/max statistics of every
    clustering column stay narrow per file and per row group.  A partitioned
    table stays so, and is laid out within each partition.
    """
    current, parts = lake.table(table), lake.partition_columns(table)
    z = zorder_key(current, columns)
    # A row hash after the key lets the range cut fall inside a very common
    # key value, so one hot box can span several files instead of one.
    keyed = current.withColumns({"_z": z, "_t": F.xxhash64(*current.columns)})
    ranged = keyed.repartitionByRange(files, *parts, "_z", "_t").sortWithinPartitions(*parts, "_z", *columns)
    properties = _user_properties(lake, table)
    return lake.replace(ranged.drop("_z", "_t"), table, partition_by=parts, properties=properties, arranged=True)


# --- bloom filters ------------------------------------------------------------------------------
def bloom_filter_write(
    lake: Lake, df: DataFrame, table: str, column: str, fpp: float = 0.01, distinct: int | None = None
) -> DataFrame:
    """Write ``table`` with a Parquet bloom filter on ``column`` in every file.

    The filter is sized for the column's approximate distinct count (or
    ``distinct``) at false-positive rate ``fpp``; rows are sorted by the
    column within each file so row-group min/max statistics help too.
    """
    if distinct is None:
        distinct = df.agg(F.approx_count_distinct(column)).first()[0] or 1
    # Parquet writers leave out the bloom filter of a column chunk that is
    # entirely dictionary-encoded, so the column is written without a dictionary.
    options = {
        f"parquet.enable.dictionary#{column}": "false",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(int(distinct)),
        f"parquet.bloom.filter.fpp#{column}": str(fpp),
    }
    return lake.replace(df.sortWithinPartitions(column), table, options=options)


def lookup(lake: Lake, table: str, column: str, value) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals ``value`` (pushed to the Parquet reader)."""
    return lake.table(table).where(F.col(column) == F.lit(value))


# --- statistics and detail ------------------------------------------------------------------------
def analyze_table(lake: Lake, table: str, columns: Sequence[str]) -> DataFrame:
    """Compute and store table and column statistics; return one row per column.

    ``ANALYZE TABLE ... FOR COLUMNS`` stores the statistics in the catalog
    for the optimizer.  The returned rows come from one aggregation pass:
    rows, NULLs, min and max as text (code-point order for text), distinct
    count (HyperLogLog++, 2% standard error) and the largest UTF-8 byte
    length for text or the fixed width for other types.
    """
    name = lake.qualified(table)
    lake.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}")
    df = lake.table(table)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        col = F.col(c)
        dtype = df.schema[c].dataType
        width = F.max(F.octet_length(col)) if isinstance(dtype, T.StringType) else F.lit(_width(dtype))
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.min(col).cast("string").alias(f"{c}__min"),
            F.max(col).cast("string").alias(f"{c}__max"),
            F.approx_count_distinct(col, 0.02).alias(f"{c}__distinct"),
            width.cast("bigint").alias(f"{c}__width"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("table_rows"),
            F.col(f"{c}__nulls").alias("null_count"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__distinct").alias("distinct_count"),
            F.col(f"{c}__width").alias("max_length"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


# Bytes a value of each fixed-width type takes.
_FIXED_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
}


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return _FIXED_WIDTHS.get(type(dtype), 8)


def table_detail(lake: Lake, table: str) -> DataFrame:
    """Format, location, partition columns, data files, bytes and rows of ``table``.

    Counts the files that the table reads rows from; what dropped partitions
    left in its folder is not part of it.
    """
    files = (
        lake.table(table)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy("path")
        .agg(F.first("bytes").alias("bytes"), F.count("*").alias("rows"))
    )
    return files.agg(
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("size_in_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("num_rows"),
    ).select(
        F.lit("parquet").alias("format"),
        F.lit(lake.location(table)).alias("location"),
        F.array(*[F.lit(p) for p in lake.partition_columns(table)]).cast("array<string>").alias("partition_columns"),
        "num_files",
        "size_in_bytes",
        "num_rows",
    )


def list_partitions(lake: Lake, table: str) -> DataFrame:
    """Partition values of ``table`` that hold rows (only partition columns are read)."""
    return lake.table(table).select(*lake.partition_columns(table)).distinct()


# Property keys Spark adds to tables on its own.
ENGINE_PROPERTY_PREFIXES = ("spark.sql.", "transient_lastDdlTime", "option.")


def user_properties(lake: Lake, table: str) -> DataFrame:
    """The properties set on ``table`` by users, as (key, value)."""
    props = lake.properties(table)
    engine = None
    for prefix in ENGINE_PROPERTY_PREFIXES:
        test = F.col("key").startswith(prefix)
        engine = test if engine is None else engine | test
    return props.where(~engine)


def _user_properties(lake: Lake, table: str) -> dict:
    return {r.key: r.value for r in user_properties(lake, table).collect()}


def evolve_schema(
    lake: Lake, table: str, renames: Mapping[str, str], order: Sequence[str] | None = None
) -> DataFrame:
    """Rename columns of ``table`` and reorder them, values unchanged.

    ``order`` lists the new column order (by new names); columns it omits
    keep their relative order after the listed ones.  The table is
    rewritten to a new folder and swapped, so readers by name see only the
    new schema.
    """
    current = lake.table(table).withColumnsRenamed(dict(renames))
    listed = list(order or [])
    rest = [c for c in current.columns if c not in listed]
    parts = [renames.get(p, p) for p in lake.partition_columns(table)]
    properties = _user_properties(lake, table)
    return lake.replace(current.select(*listed, *rest), table, partition_by=parts, properties=properties)


def move_after(columns: Sequence[str], column: str, anchor: str) -> list[str]:
    """``columns`` with ``column`` moved to follow ``anchor``."""
    rest = [c for c in columns if c != column]
    at = rest.index(anchor) + 1
    return rest[:at] + [column] + rest[at:]
