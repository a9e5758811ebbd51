"""The shop's source tables: one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the shop and the main time column of each.
SOURCE_TIME_COLUMNS = {
    "shop_orders": "order_date",
    "customers": "registration_date",
    "products": "created_at",
    "merchants": "registration_date",
    "stock_updates": "last_updated",
    "web_events": "event_timestamp",
    "payment_files": "transaction_timestamp",
    "user_sessions": "session_start",
}

SOURCE_TABLES = tuple(SOURCE_TIME_COLUMNS)


def source_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir``."""
    return spark.read.parquet(source_path(source_dir, name))


class Sources:
    """Lazy access to every source table of one folder: ``Sources(spark, d).shop_orders``.

    Each table is opened once (one file listing and schema read) and the
    same DataFrame is handed out afterwards.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def path(self, name: str) -> str:
        return source_path(self.source_dir, name)
