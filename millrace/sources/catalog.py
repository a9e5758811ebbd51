"""Loading frames into a database, and typed tables filled from literal rows."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.lake import Lake

# Table names the catalog accepts: letters, digits and underscores.
TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# A quoted text or a bare word or number in a row of literals.
LITERAL = r"(?s)'(?:[^'\\]++|\\.)*+'|[^\s,()']++"

LOAD_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
    ]
)


def check_table_name(name: str) -> str:
    if not TABLE_NAME.match(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def load_frames(lake: Lake, frames: Mapping[str, object]) -> DataFrame:
    """Overwrite one table per frame (rows and schema) in the lake's database.

    Frames are Spark DataFrames or pandas DataFrames (converted through
    Arrow).  A frame that cannot be stored is reported as ``failed`` and the
    rest still load.  Returns ``table_name, status, record_count`` per
    frame, the count being read from the stored table.
    """
    report = []
    for name, frame in frames.items():
        try:
            if not isinstance(frame, DataFrame):
                frame = lake.spark.createDataFrame(frame)
            stored = lake.replace(frame, check_table_name(name))
            report.append((name, "success", stored.count()))
        except Exception:
            report.append((name, "failed", None))
    return lake.spark.createDataFrame(report, LOAD_STATUS_SCHEMA)


def insert_values(lake: Lake, table: str, literals: DataFrame, schema: T.StructType) -> DataFrame:
    """Create ``table`` empty with ``schema`` and insert the rows that ``literals`` holds as text.

    The only column of ``literals`` has one row of literals in each of its
    rows, such as ``(1, 'a', '2024-01-31', true, NULL)``, one per column in
    schema order; a backslash in quotes escapes the next character.  Each
    literal is cast to its column's type, so date text becomes a date and
    number text the column's numeric type.  Spark reads and inserts the rows
    in parallel, however many there are.
    """
    lake.create_empty(check_table_name(table), schema)
    found = literals.select(F.regexp_extract_all(F.col(literals.columns[0]), F.lit(LITERAL), F.lit(0)).alias("found"))

    def value(place: int) -> F.Column:
        text = F.col("found")[place]
        unquoted = F.regexp_replace(text.substr(F.lit(2), F.length(text) - 2), r"(?s)\\(.)", "$1")
        return F.when(text.startswith("'"), unquoted).when(F.upper(text) != "NULL", text)

    lake.append(found.select(*(value(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema))), table)
    return lake.table(table)
