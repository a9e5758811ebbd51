"""Near-duplicate documents, by bottom-k sketches of their word shingles.

1. One hash function maps a document's shingles to numbers; the smallest k are
   its sketch. Documents with equal sets form a class and go on as one.
2. Inverted lists of the retained values bring classes together. A pair over
   the threshold shares most of its sketch, so it meets even if each class
   enters only the lists of its rarest values (a prefix filter).
3. Inside a list, the share of common values in the sketch of the union
   estimates the similarity; classes that may be similar form clusters.
4. Inside a cluster, the similarity is computed on full sets.

Lists and clusters are dealt out in blocks of bounded size. A block reports
which of its members hang together (a row for each member), never all its
pairs. A long list is dealt out twice at random, which links nearly all copies
of one text. Only members outside the largest group found so then meet all
others, so the work for a crowd of copies grows with its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import connected_components
from millrace.sources.staging import stored, with_row_keys
from millrace.llm.memory import forget
from millrace.llm.words import Words, free_name

SKETCH_SIZE = 32
# Standard deviations that a sketch may fall short of the similarity it estimates.
TOLERANCE = 4.5
BLOCK_MEMBERS = 500
ROWS_AT_ONCE = 500
VALUES_AT_ONCE = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one shingle, one without words none.
    """
    found = Words(texts, lower=True)
    of_word = found.hashes()[found.ids]
    factors = np.random.default_rng(words).integers(0, 1 << 62, words, np.uint64) * np.uint64(2) + np.uint64(1)
    ends = np.searchsorted(found.rows, np.arange(len(texts) + 1))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        own, n = of_word[start:end], min(words, end - start)
        shingles = np.zeros(end - start - n + 1 if n else 0, np.uint64)
        for place in range(n):
            shingles += own[place : place + len(shingles)] * factors[place]
        # Mix, so that the smallest numbers are a random choice.
        shingles ^= shingles >> np.uint64(31)
        shingles *= np.uint64(0x9FB21C651E98DF25)
        yield np.unique(shingles ^ shingles >> np.uint64(32))


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _least_overlap(size: np.ndarray | int, similarity: float) -> np.ndarray:
    """Values that the sketches of a similar pair have in common, at least."""
    return np.maximum(np.floor(similarity * size - TOLERANCE * np.sqrt(similarity * (1 - similarity) * size)), 1)


def _common(members: list[np.ndarray]) -> np.ndarray:
    """How many values each two members have in common."""
    _, where, counts = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(members)), [len(x) for x in members])
    keep = np.flatnonzero(counts[where] > 1)
    keep = keep[np.argsort(where[keep], kind="stable")]
    rows, places = rows[keep], shared[where[keep]]
    common = np.zeros((len(members), len(members)), np.float32)
    # Members may share a great many values, so the table of who holds which is made in parts.
    for first in range(0, n_shared := int(shared[-1]) + 1, VALUES_AT_ONCE):
        width = min(VALUES_AT_ONCE, n_shared - first)
        start, end = np.searchsorted(places, (first, first + width))
        table = np.zeros((len(members), width), np.float32)
        table[rows[start:end], places[start:end] - first] = 1
        common += table @ table.T
    return common


def _hanging_together(linked: np.ndarray) -> Iterator[np.ndarray]:
    """The connected groups of two or more members."""
    left = np.ones(len(linked), bool)
    for first in range(len(linked)):
        if left[first]:
            group, edge = np.zeros(len(linked), bool), np.zeros(len(linked), bool)
            edge[first] = True
            while edge.any():
                group |= edge
                edge = linked[edge].any(axis=0) & ~group
            left &= ~group
            if group.sum() > 1:
                yield np.flatnonzero(group)


def _block_edges(members: DataFrame, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect what is linked in each block of ``members`` (block, set_id, hashes)."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        block, ids, sets = None, [], []

        def close() -> list[tuple[int, int]]:
            distinct = dict(zip(ids, sets, strict=True))
            if len(distinct) < 2:
                return []
            names, arrays = list(distinct), [np.frombuffer(x, np.uint64) for x in distinct.values()]
            together = linked(_common(arrays), np.array([len(x) for x in arrays]))
            return [(names[group[0]], names[x]) for group in _hanging_together(together) for x in group[1:]]

        found: list[tuple[int, int]] = []
        for batch in batches:
            for key, set_id, hashes in zip(batch["block"].to_pylist(), batch["set_id"].to_pylist(), batch["hashes"].to_pylist(), strict=True):
                if key != block:
                    found += close()
                    block, ids, sets = key, [], []
                ids.append(set_id)
                sets.append(hashes)
            yield _edge_batch(found)
            found = []
        yield _edge_batch(close())

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(edges, "a long, b long").distinct()


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = list(zip(*edges, strict=True)) or [[], []]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["a", "b"])


def _linked(members: DataFrame, with_hashes: Callable[[DataFrame], DataFrame], linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect all linked members of each list in ``members`` (list, set_id).

    ``with_hashes`` turns rows (set_id, blocks) into rows (block, set_id, hashes).
    """
    sizes = members.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
    sized = members.join(sizes, "list")
    parts = F.ceil(F.col("members") / BLOCK_MEMBERS)
    deals = [F.xxhash64("list", F.lit(deal), F.pmod(F.xxhash64("set_id", F.lit(deal)), parts)) for deal in (1, 2)]
    dealt = sized.select("set_id", F.when(parts > 1, F.array(*deals)).otherwise(F.array(F.xxhash64("list"))).alias("blocks"))
    edges = stored(_block_edges(with_hashes(dealt), linked), "block-edges")
    if sizes.where(parts > 1).isEmpty():
        return edges
    groups = stored(connected_components(edges), "block-groups")
    grouped = sized.where(parts > 1).select("list", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = stored(grouped.withColumn("root", F.coalesce("root", "set_id")), "long-lists")
    counts = grouped.groupBy("list", "root").agg(F.count("*").alias("n"))
    largest = counts.groupBy("list").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("members")).where("members > top.n")
    # Parts of the largest group have negative numbers. They meet the other parts, but not each other.
    top_parts, other_parts = F.ceil(F.col("top.n") / BLOCK_MEMBERS), F.ceil((F.col("members") - F.col("top.n")) / BLOCK_MEMBERS)
    in_top = F.col("root") == F.col("top.root")
    own = F.when(in_top, -1 - F.pmod(F.xxhash64("set_id"), top_parts)).otherwise(F.pmod(F.xxhash64("set_id"), other_parts))
    met = F.sequence(F.when(in_top, F.lit(0).cast("long")).otherwise(-top_parts), other_parts - 1)
    blocks = F.transform(met, lambda part: F.xxhash64("list", F.least("own", part), F.greatest("own", part)))
    others = stored(grouped.join(largest, "list").withColumn("own", own).select("set_id", blocks.alias("blocks")), "long-list-blocks")
    return groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_block_edges(with_hashes(others), linked))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in _in_parts(batches):
            sets = list(shingle_sets(batch["text"], words))
            sizes, ids = pa.array([len(x) for x in sets], pa.int64()), pa.array([_set_id(x) for x in sets], pa.int64())
            smallest = pa.array([x[:SKETCH_SIZE].view(np.int64).tolist() for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, ids, smallest], ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, sketch array<long>")


def _possible_edges(classes: DataFrame, similarity: float) -> DataFrame:
    """Edges between classes whose sketches allow for the similarity."""
    values = classes.select("set_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = values.join(shared, "value").groupBy("set_id").agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("held"))
    # Values that nobody shares are the rarest and fill the prefix first.
    spread = TOLERANCE * math.sqrt(similarity * (1 - similarity))
    least = F.greatest(F.floor(similarity * F.col("size") - spread * F.sqrt("size")), F.lit(1))
    prefix = F.greatest(F.size("held") - least + 1, F.lit(0)).cast("int")
    entries = stored(held.select("set_id", F.explode(F.slice("held", F.lit(1), prefix)).alias("entry")).select("set_id", F.col("entry.value").alias("list")), "sketch-lists")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([np.array(x, np.int64).tobytes() for x in batch["sketch"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["set_id"], hashes], ["set_id", "hashes"])

    packed = classes.select("set_id", "sketch").mapInArrow(pack, "set_id long, hashes binary")

    def may_be_similar(common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        # The union's sketch is as large as the larger one of the two. What both hold estimates from above.
        return common >= _least_overlap(np.maximum(sizes[:, None], sizes), similarity)

    def with_sketches(members: DataFrame) -> DataFrame:
        return members.join(packed, "set_id").select(F.explode("blocks").alias("block"), "set_id", "hashes")

    return _linked(entries, with_sketches, may_be_similar)


def _exact_edges(docs: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between classes of one cluster whose full sets are similar enough.

    All documents are gone through once, for the texts of the clusters.
    """
    holders = classes.select("set_id", F.col("lowest").alias("doc_id"))
    clustered = clusters.select(F.col("node").alias("set_id")).join(holders, "set_id")
    texts = stored(docs.join(clustered, "doc_id").select("set_id", "text"), "cluster-texts")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in _in_parts(batches):
            sets = list(shingle_sets(batch["text"], words))
            # A doc_id that repeats may bring another text along.
            own = pa.array([_set_id(x) == wanted for x, wanted in zip(sets, batch["set_id"].to_pylist(), strict=True)], pa.bool_())
            hashes = pa.array([x.tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["blocks"], batch["set_id"], hashes], ["blocks", "set_id", "hashes"]).filter(own)

    def with_full_sets(members: DataFrame) -> DataFrame:
        wanted = texts.join(members, "set_id").select("blocks", "set_id", "text")
        sets = wanted.mapInArrow(full_sets, "blocks array<long>, set_id long, hashes binary")
        return sets.select(F.explode("blocks").alias("block"), "set_id", "hashes")

    def similar(common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))

    return _linked(clusters.select(F.col("root").alias("list"), F.col("node").alias("set_id")), with_full_sets, similar)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over such links) and kept (doc_id = component_id). A null, empty or blank
    text has an empty set and is linked with nothing. A row without a doc_id
    is linked with nothing either; its component_id is null and it is kept.
    Rows that repeat a doc_id are compared by their own texts. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(_sketches(docs, words), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("set_id").agg(F.min("doc_id").alias("lowest"), F.first("sketch").alias("sketch")), "text-classes")
    clusters = stored(connected_components(_possible_edges(classes, percent / 100)), "clusters")
    groups = connected_components(_exact_edges(docs, classes, clusters, words, percent))
    # A component is named by its smallest doc_id.
    rooted = classes.select("set_id", "lowest").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(names, "root").select("set_id", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), linked)
    found = sketches.drop("sketch").join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, or any if none has one.

    Rows are told apart by themselves, so null and repeated doc_ids do no harm.
    """
    key = free_name(docs.columns, "row_key")
    keyed = with_row_keys(docs, key)
    rows = keyed.select(F.col(key).alias("row_key"), F.col("doc_id").alias("own_id"), "text")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.drop("text"), "row_key"), "row-groups")
    first = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "row_key"))
    keepers = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    copies = groups.select("row_key").join(keepers, "row_key", "left_anti")
    return keyed.join(copies.withColumnRenamed("row_key", key), key, "left_anti").select(docs.columns)
