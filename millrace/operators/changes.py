"""Row-level changes expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE condition`` as one projection.

    Every right-hand side sees the old row; assigned values keep the
    column's type; rows whose condition is NULL are left unchanged.
    """
    hit = F.coalesce(condition, F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE ... WHERE condition``: rows whose condition is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))
