"""Freeing storage: copies of tables that nothing has used for long enough.

Every write of a lake table goes to a new folder and leaves the old one
behind, for readers that still use it.  The log below remembers since when a
folder is out of use and deletes it once its retention time is over.  It
covers the copies that the running process wrote, and no others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.session import to_utc
from millrace.sources.lake import Lake

COPIES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("replaced_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("record_count", T.LongType()),
    ]
)


@dataclass
class StoredCopy:
    """One write of a table; ``replaced_at`` is empty while the table uses it."""

    table: str
    folder: str
    written_at: dt.datetime
    finished: bool = False
    removed: bool = False
    replaced_at: dt.datetime | None = None

    @property
    def unused_since(self) -> dt.datetime | None:
        return self.replaced_at if self.finished else self.written_at

    @property
    def state(self) -> str:
        return "removed" if self.removed else "retained" if self.replaced_at else "current"


class CopyLog:
    """Writes tables and remembers the folders of their copies."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.copies: list[StoredCopy] = []

    def write(self, df: DataFrame, table: str, clock) -> DataFrame:
        """Replace ``table`` with ``df``; its copy until now is out of use from ``clock`` on."""
        copy = StoredCopy(table, self.lake.new_location(table), to_utc(clock))
        self.copies.append(copy)
        stored = self.lake.replace(df, table, location=copy.folder)
        for old in self.copies:
            if old.table == table and old.finished and old.replaced_at is None:
                old.replaced_at = copy.written_at
        copy.finished = True
        return stored

    def clean(self, clock, retain: dt.timedelta) -> int:
        """Delete the copies out of use for more than ``retain``, and what unfinished writes left; return how many."""
        expired = [
            x for x in self.copies if not x.removed and x.unused_since is not None and to_utc(clock) - x.unused_since > retain
        ]
        for copy in expired:
            self.lake.discard(copy.folder)
            copy.removed = True
        return len(expired)

    def report(self) -> DataFrame:
        """A row per finished write: its times, its state and how many rows its files still hold."""
        read = self.lake.spark.read
        rows = [
            (x.table, x.written_at, x.replaced_at, x.state, None if x.removed else read.parquet(x.folder).count())
            for x in self.copies
            if x.finished
        ]
        return self.lake.spark.createDataFrame(rows, COPIES_SCHEMA)
