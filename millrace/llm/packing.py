"""Packing documents into sequences of a fixed number of tokens with little waste.

Lengths are whole numbers up to the capacity, so the corpus is planned from a
histogram with at most ``capacity`` rows, whatever its size. Linear grouping:
the large lengths are cut into groups of equal cardinality and rounded up to
the longest of their group; for those few sizes a linear program chooses how
often to use each configuration of a sequence; actual documents then take the
places of the rounded ones, and the rest goes best-fit into what is free.

Sequences that look alike are planned together as one run, so the plan stays
as small as the histogram. Each document finds its place by its rank among the
documents of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.staging import stored
from millrace.llm.token_ids import token_ids

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"
RANK_BLOCK = 100_000


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text): one, or several of ``capacity`` tokens for a longer document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = (x.as_py() for x in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(texts), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, n, n * capacity, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of ``capacity`` tokens as the method finds.

    Returns a row per piece: doc_id, piece, start (tokens of its document
    before it), length, ids_crc32, sequence_id, offset (place in the sequence,
    gapless from 0). A null or empty text is a document of its end id alone.
    Null and repeated doc_ids are packed like any other; other columns are
    ignored; an empty table gives an empty result.
    """
    cut = stored(pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    lengths = cut.groupBy("length").count().collect()  # at most `capacity` rows
    plan = plan_sequences({x["length"]: x["count"] for x in lengths}, capacity)
    return _placed(_ranked(cut, sum(x["count"] for x in lengths)), plan)


def _ranked(cut: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0. Blocks by hash share a length that many pieces have."""
    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(total // RANK_BLOCK + 1))
    cut = cut.withColumn("block", block)
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = cut.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "block"])
    return ranked.withColumn("rank", F.col("base") + F.col("rank")).drop("base", "block")


def _placed(ranked: DataFrame, plan: np.ndarray) -> DataFrame:
    """Look up each piece's run of the plan by length and rank."""
    names = PACKED_SCHEMA.replace(",", "").split()[::2]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, _, first_sequence, offset = plan.T
        keys = length << 48 | first_rank
        for batch in batches:
            rank = batch["rank"].to_numpy()
            run = np.searchsorted(keys, batch["length"].to_numpy() << 48 | rank, "right") - 1
            found = [pa.array(first_sequence[run] + rank - first_rank[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names[:5]), *found], names)

    return ranked.mapInArrow(place, PACKED_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 24, large: float = 1 / 3) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows (length, first rank, count, first sequence, offset).

    The pieces of a row lie at one offset of consecutive sequences.
    """
    plan = _Plan(counts, capacity)
    bounds, demand = _linear_groups({x: n for x, n in counts.items() if capacity * large < x < capacity}, groups)
    if bounds:
        for pattern, uses in _configurations(np.array(bounds), np.array(demand, float), capacity):
            plan.use(pattern, bounds, uses)
    plan.fill()
    rows = np.array(plan.rows or np.empty((0, 5)), np.int64)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _linear_groups(counts: dict[int, int], groups: int) -> tuple[list[int], list[int]]:
    """Upper bounds and sizes of groups of equal cardinality; a length belongs to one group."""
    bounds, sizes, share = [], [], sum(counts.values()) / groups
    for length in sorted(counts, reverse=True):
        if not sizes or sizes[-1] >= share:
            bounds.append(length)
            sizes.append(0)
        sizes[-1] += counts[length]
    return bounds, sizes


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which configuration: the linear program by column generation, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * len(sizes)):
        uses = np.linalg.solve(basis, demand)
        value = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern = _best_pattern(sizes, value, capacity)
        if pattern @ value <= 1 + 1e-6:
            break
        step = np.linalg.solve(basis, pattern)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(step > 1e-9, uses / step, np.inf)
        basis[:, ratio.argmin()] = pattern
    uses = np.linalg.solve(basis, demand)
    return [(basis[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(uses) if n >= 1 - 1e-6]


def _best_pattern(sizes: np.ndarray, value: np.ndarray, capacity: int) -> np.ndarray:
    """The configuration of highest value that fits: a knapsack over every capacity up to the whole."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    useful = np.flatnonzero(value > 1e-12)
    useful = useful[np.argsort(sizes[useful])]
    for room in range(int(sizes.min()), capacity + 1):
        fits = useful[: np.searchsorted(sizes[useful], room, "right")]
        best[room] = best[room - 1]
        if len(fits):
            gains = best[room - sizes[fits]] + value[fits]
            if gains[top := gains.argmax()] > best[room]:
                best[room], chosen[room] = gains[top], fits[top]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern


class _Plan:
    """Runs of equally filled sequences, by their free room."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = dict(counts)
        self.rank: dict[int, int] = defaultdict(int)
        self.capacity = capacity
        self.sequences = 0
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.rows: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, first: int, count: int, room: int) -> None:
        """One piece into each of ``count`` sequences that have ``room``."""
        self.rows.append((length, self.rank[length], count, first, self.capacity - room))
        self.rank[length] += count
        self.left[length] -= count

    def use(self, pattern: np.ndarray, bounds: list[int], uses: int) -> None:
        """Open ``uses`` sequences of a configuration and give its places to actual lengths, longest first.

        The shortest place stays open: actual lengths leave more room than the
        rounded ones, and `fill` finds the length that suits that room best.
        """
        runs = [(self.sequences, uses, self.capacity)]
        self.sequences += uses
        lower = [*bounds[1:], 0]
        for group in np.repeat(np.arange(len(pattern)), pattern)[:-1]:
            queue = [x for x in range(bounds[group], lower[group], -1) if self.left.get(x)]
            filled = []
            while runs:
                first, count, room = runs.pop()
                while queue and not self.left[queue[0]]:
                    queue.pop(0)
                if not queue:
                    filled.append((first, count, room))
                    continue
                length = queue[0]
                taken = min(count, self.left[length])
                self.put(length, first, taken, room)
                filled.append((first, taken, room - length))
                if taken < count:
                    runs.append((first + taken, count - taken, room))
            runs = filled
        for first, count, room in runs:
            self.free[room].append((first, count))

    def fill(self) -> None:
        """Best fit for all that is left, longest first; sequences open as needed."""
        for length in sorted(self.left, reverse=True):
            room = length
            while self.left[length]:
                while room <= self.capacity and not self.free[room]:
                    room += 1
                if room > self.capacity:
                    opened = -(-self.left[length] // (self.capacity // length))
                    self.free[self.capacity].append((self.sequences, opened))
                    self.sequences += opened
                    room = self.capacity
                first, count = self.free[room].pop()
                each = min(room // length, self.left[length])
                taken = min(count, self.left[length] // each)
                for layer in range(each):
                    self.put(length, first, taken, room - layer * length)
                if taken < count:
                    self.free[room].append((first + taken, count - taken))
                self.free[room - each * length].append((first, taken))
                room = length
