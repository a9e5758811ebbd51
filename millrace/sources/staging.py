"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a folder that does not exist yet, in the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a reader of the files.

    What follows starts from shared files, so a lost executor costs a re-read
    and not a recomputation, and several consumers share one computation.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for every row in the column ``name``, stored so that it stays the same."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "keyed-rows")
