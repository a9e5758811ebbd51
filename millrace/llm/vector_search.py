"""Exact search for the vectors with the highest inner products.

A vector is cut into segments, and of each segment only the mean and the
deviation are compared at first. They bound the distance of two vectors from
below, and with their lengths the inner product from above. Pairs that can't
reach a query's best ones so far are left out, from few segments to many, and
what is left is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.top_rows import SCHEMA, TopRows, ranked
from millrace.sources.staging import stored

BLOCK_NUMBERS = 1 << 22  # components of the queries sent to the executors at once
PAIRS = 1 << 22  # compared at once
SEGMENT_LENGTHS = (8, 4, 2)


class Vectors:
    """Integer vectors of one length with the statistics of their segments."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.norms = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
        self.levels = [_segments(values, x) for x in SEGMENT_LENGTHS if x < values.shape[1]]

    def part(self, start: int, end: int) -> Vectors:
        part = object.__new__(Vectors)
        part.ids, part.values, part.norms = self.ids[start:end], self.values[start:end], self.norms[start:end]
        part.levels = [x[start:end] for x in self.levels]
        return part


def _segments(values: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, each times the root of the segment's length.

    For two vectors the sum of the squared differences of these numbers is at
    most their squared distance. The squares of one vector's numbers add up to
    its squared length, so their products add up to at least the inner product.
    """
    starts = np.arange(0, values.shape[1], length)
    sizes = np.diff(starts, append=values.shape[1])
    values = values.astype(np.float64)
    sums = np.add.reduceat(values, starts, axis=1)
    spread = np.add.reduceat((values - np.repeat(sums / sizes, sizes, axis=1)) ** 2, starts, axis=1)
    return np.concatenate((sums / np.sqrt(sizes), np.sqrt(spread)), axis=1).astype(np.float32)


def compare(queries: Vectors, first: int, vectors: Vectors, best: TopRows) -> None:
    """Add to ``best`` the vectors that may be among the best of the queries, which are numbered from ``first``."""
    limits = best.limits[first : first + len(queries.ids)]
    # Half the squared lengths less half the squared distance is the inner product, so that
    # a lower bound of the distance gives an upper one here. The slack covers rounding.
    reach = (limits - 1e-4 * queries.norms * vectors.norms.max() - 1).astype(np.float32)[:, None]
    alive = np.ones((len(queries.ids), len(vectors.ids)), bool)
    for ours, theirs in zip(queries.levels, vectors.levels, strict=True):
        alive &= ours @ theirs.T >= reach
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    if not len(rows):
        return
    # No sum on the way to an inner product exceeds the product of the lengths, so floats hold it exactly up to their precision.
    largest = queries.norms.max() * vectors.norms.max()
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    scores = queries.values[rows].astype(kind) @ vectors.values[columns].astype(kind).T
    good = (scores >= limits[rows, None]) & alive[np.ix_(rows, columns)]
    row, column = np.nonzero(good)
    scores = scores[row, column].astype(np.int64)
    row, column = rows[row], columns[column]
    other = queries.ids[row] != vectors.ids[column]
    best.add(row[other] + first, vectors.ids[column[other]], scores[other])


def by_length(batch: pa.RecordBatch, scale: int) -> Iterator[Vectors]:
    """The vectors of a batch (id, vector) as integers, floor(scale * x), those of one length together."""
    lists = batch["vector"].cast(pa.list_(pa.float64()))
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    starts = np.cumsum(lengths) - lengths
    ids = batch["id"].to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        whole = np.isfinite(matrix).all(axis=1)
        yield Vectors(ids[rows[whole]], np.floor(scale * matrix[whole]).astype(np.int64))


def nearest_vectors(vectors: DataFrame, asks: Column, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 5, scale: int = 256) -> DataFrame:
    """For every row that ``asks``, the ``size`` other rows with the highest inner products: query_id, rank, vec_id, score.

    Components count as floor(scale * x), so scores are whole numbers and
    exact as long as they fit into 64 bits. Equal scores are ranked by id.
    Rows take no part if the id or the vector is null, or if the vector is
    empty or holds a null or a number that isn't finite. Vectors of different
    lengths are never compared. Of rows that ask under one id the smallest
    vector does, and no row with that id is an answer; other repeated ids are
    answers as often as they occur. Other columns are ignored.

    Queries are sent to the executors in blocks of bounded size, and each
    block is held against all rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), asks.alias("asks"))
    rows = rows.where("id is not null and vector is not null")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    queries = stored(rows.where("asks").where(usable).groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries")
    blocks = math.ceil((queries.agg(F.sum(F.size("vector"))).first()[0] or 0) / BLOCK_NUMBERS)
    found = None
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sent = queries.sparkSession.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            groups = {x.values.shape[1]: (x, TopRows(len(x.ids), size)) for part in sent.value.to_batches() for x in by_length(part, scale)}
            for batch in batches:
                for rows in by_length(batch, scale):
                    if rows.values.shape[1] in groups:
                        _search_block(*groups[rows.values.shape[1]], rows)
            for asked, best in groups.values():
                best.groups = asked.ids[best.groups]
                yield best.batch()

        part = rows.select("id", "vector").mapInArrow(search, SCHEMA)
        found = part if found is None else found.union(part)
    if found is None:
        found = queries.sparkSession.createDataFrame([], SCHEMA)
    return ranked(found, "number", size).select(F.col("number").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def _search_block(queries: Vectors, best: TopRows, vectors: Vectors) -> None:
    """Compare in blocks; a small one first, so that the others find limits to reach."""
    done, width = 0, 64
    while done < len(vectors.ids):
        part = vectors.part(done, done + width)
        height = max(PAIRS // width, 1)
        for first in range(0, len(queries.ids), height):
            compare(queries.part(first, first + height), first, part, best)
        done, width = done + width, min(width * 4, 4096)
