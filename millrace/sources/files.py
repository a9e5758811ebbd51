"""Files in and out: CSV export that reads back losslessly, and JSON ingest
with a declared schema and per-record source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings used both ways: RFC 4180 quoting (a quote inside a value is
# doubled), white space kept, NULL as an empty field and empty text as "",
# values with line breaks allowed, ISO-8601 UTC timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is the parser's NULL marker and a quoted
# empty field is empty text; the marker is a control-character string that
# ordinary text does not contain, so the two stay apart.
NULL_MARKER = "\u0001null\u0001"
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row under ``path`` (no index column)."""
    writer = df.write.mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`export_csv` with a declared schema."""
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever store Spark finds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(target).isDirectory()


def ingest_json(spark: SparkSession, folder: str, schema: T.StructType, file_column: str = "landing_file") -> DataFrame:
    """Read JSON-lines files under ``folder`` with ``schema`` (no inference).

    A key missing from a record gives NULL.  ``file_column`` records each
    row's file path relative to ``folder``.
    """
    root = folder.rstrip("/")
    # The folder without its scheme, as it appears inside the file URIs.
    tail = (root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root).lstrip("/") + "/"
    # The path is a URI; a plus sign in it is a plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.locate(tail, path)
    relative = F.substring(path, start + F.lit(len(tail)), F.length(path))
    data = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .json(root)
    )
    return data.withColumn(file_column, F.when(start > 0, relative))
