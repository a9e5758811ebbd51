"""The best rows of many groups at once, kept while blocks of rows come in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "number long, id long, score long"


class TopRows:
    """The ``size`` highest scores of every group; of equal ones those with the smallest ids.

    ``limits`` holds the score that a row of each group has to reach to be among them.
    """

    def __init__(self, groups: int, size: int, least: int = np.iinfo(np.int64).min):
        self.size = size
        self.limits = np.full(groups, least)
        self.groups = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.limits[groups]
        groups, ids, scores = (
            np.concatenate((old, new[good])) for old, new in ((self.groups, groups), (self.ids, ids), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, groups))
        place = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        order, place = order[place < self.size], place[place < self.size]
        self.groups, self.ids, self.scores = groups[order], ids[order], scores[order]
        full = place == self.size - 1
        self.limits[self.groups[full]] = self.scores[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.groups, self.ids, self.scores)], ["number", "id", "score"])


def ranked(rows: DataFrame, group: str, size: int) -> DataFrame:
    """``rows`` (group, id, score), a few for each group and task, with their rank; the first ``size`` of each group."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
