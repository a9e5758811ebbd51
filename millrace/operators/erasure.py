"""Erasing people from stored tables, files included.

A table that people can be erased from is stored in segments: partitions
numbered by the task that wrote them, so that storing needs no shuffle.  A
request rewrites only the segments that hold a requested id, switches the table
to the new ones and deletes the old.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.lake import Lake
from millrace.sources.staging import stored

SEGMENT = "_segment"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_erased", T.LongType()),
        T.StructField("rows_left", T.LongType()),
    ]
)


class ErasableTables:
    """Tables of one lake that hold ids of people, and the folders written for them."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.id_columns: dict[str, str] = {}
        self.folders: dict[str, list[str]] = {}

    def store(self, df: DataFrame, table: str, id_column: str) -> None:
        """Store ``df`` as ``table``; ``id_column`` says whose row it is."""
        self.id_columns[table] = id_column
        self.folders[table] = [self.lake.new_location(table)]
        rows = df.withColumn(SEGMENT, F.spark_partition_id())
        self.lake.replace(rows, table, partition_by=(SEGMENT,), location=self.folders[table][0], arranged=True)

    def read(self, table: str) -> DataFrame:
        return self.lake.table(table).drop(SEGMENT)

    def erase(self, requests: DataFrame) -> DataFrame:
        """Remove the rows whose id is in the one column of ``requests``; report what each table lost.

        Rows without an id stay.  The requests are stored first, as they may
        be read from one of the tables.  If a run stops, the same requests can
        simply be made again: tables done already lose nothing more, and files
        left behind go then.
        """
        ids = stored(requests.toDF("_requested").where("_requested is not null").distinct(), "erasure-requests")
        report = [(table, *self._erase(table, ids)) for table in self.id_columns]
        return self.lake.spark.createDataFrame(report, REPORT_SCHEMA)

    def _erase(self, table: str, ids: DataFrame) -> tuple[int, int, int]:
        rows = self.lake.table(table)
        before = rows.count()
        requested = F.col(self.id_columns[table]) == F.col("_requested")
        held = rows.join(ids, requested, "left_semi").select(SEGMENT).distinct()
        segments = [row[SEGMENT] for row in held.collect()]
        if segments:
            kept = rows.where(F.col(SEGMENT).isin(segments)).join(ids, requested, "left_anti")
            self.folders[table].append(self.lake.new_location(table))
            written = self.lake.overwrite_partitions(kept.hint("rebalance", SEGMENT), table, self.folders[table][-1])
            emptied = set(segments) - {row[SEGMENT] for row in written}
            self.lake.drop_partitions(table, [{SEGMENT: x} for x in emptied])
        self._discard_unused(table)
        left = self.lake.count(table)
        return before, before - left, left

    def _discard_unused(self, table: str) -> None:
        """Delete the segments that the table no longer reads, of all folders written for it."""
        files = self.lake.table(table).select(SEGMENT, F.col("_metadata.file_path").alias("path"))
        paths = (row["path"] for row in files.groupBy(SEGMENT).agg(F.min("path").alias("path")).collect())
        used = {unquote(path).rpartition("/")[0] for path in paths}
        for folder in self.folders[table]:
            for part in self.lake.subfolders(folder):
                if not any(x.endswith(f"{folder}/{part}") for x in used):
                    self.lake.discard(f"{folder}/{part}")
