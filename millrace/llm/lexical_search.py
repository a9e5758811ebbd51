"""Ranking all documents for many search texts at once.

The search texts share many terms, and whole sets of terms. Such sets are
mined first: with a text's terms in order of their frequency among the texts,
neighbours that stand together in several texts become one node, and so on
with the nodes, which gives a graph in which every node adds up two others. For
a block of documents each node's scores are computed once, and a text's scores
are the sum of the few nodes that it is left with.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.top_rows import SCHEMA, TopRows, ranked
from millrace.sources.staging import stored

# Bytes of UTF-8: digits, letters and all that isn't ASCII make up terms, with A-Z in lower case; the rest separates them.
TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))
BLOCK_BYTES = 1 << 18  # of search texts taken at once
SCORES = 1 << 22  # computed at once
COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class SharedSums:
    """Search texts as sums of nodes: terms with their repeats first, then pairs of earlier nodes."""

    terms: np.ndarray
    repeats: np.ndarray
    pairs: list[tuple[int, int]]
    items: list[list[int]]

    def scores(self, of_term: np.ndarray) -> np.ndarray:
        """A row of scores for each search text, given one for each term."""
        nodes = np.empty((len(self.terms) + len(self.pairs), of_term.shape[1]), np.int64)
        np.multiply(of_term[self.terms], self.repeats[:, None], out=nodes[: len(self.terms)])
        for node, (one, other) in enumerate(self.pairs, len(self.terms)):
            np.add(nodes[one], nodes[other], out=nodes[node])
        return np.stack([nodes[x].sum(axis=0) for x in self.items])


def share_sums(items: list[Counter[int]]) -> SharedSums:
    """Find the sets of terms that several search texts have in common."""
    held = Counter(leaf for item in items for leaf in item.items())
    leaves = {leaf: node for node, (leaf, _) in enumerate(sorted(held.items(), key=lambda x: (-x[1], x[0])))}
    left = [sorted(leaves[leaf] for leaf in item.items()) for item in items]
    pairs: dict[tuple[int, int], int] = {}
    while True:
        together = Counter(pair for item in left for pair in zip(item, item[1:]))
        if max(together.values(), default=0) < 2:
            break
        for number, item in enumerate(left):
            merged, at = [], 0
            while at < len(item):
                pair = tuple(item[at : at + 2])
                # Of two pairs with a node in common the more frequent one is worth more.
                if together[pair] > 1 and together[pair] >= together[tuple(item[at + 1 : at + 3])]:
                    merged.append(pairs.setdefault(pair, len(leaves) + len(pairs)))
                    at += 2
                else:
                    merged.append(item[at])
                    at += 1
            left[number] = merged
    terms, repeats = np.array(list(leaves), np.int64).reshape(-1, 2).T
    return SharedSums(terms, repeats, list(pairs), left)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """The ids and terms of the search texts, in blocks of about BLOCK_BYTES; those without a term find nothing."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if terms := terms_of(row["text"].encode()):
            ids.append(row["item_id"])
            texts.append(terms)
            size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document the number of all its terms, and how often it holds each of the numbered ones."""
    sent = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = sent.value
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"].cast(pa.large_binary()):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                known = Counter(map(numbers.get, terms))
                known.pop(None, None)
                found.append(known)
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = (
                np.fromiter((x for known in found for x in part(known)), np.int32, offsets[-1]) for part in (Counter.keys, Counter.values)
            )
            lists = [pa.ListArray.from_arrays(offsets, x) for x in values]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return stored(docs.mapInArrow(count, COUNTS_SCHEMA), "term-counts")


def _rank_block(docs: DataFrame, texts: list[list[bytes]], size: int) -> DataFrame:
    """The best documents that each task has for each of the search texts: number, id, score."""
    number = {term: i for i, term in enumerate(sorted({x for terms in texts for x in terms}))}
    counts = _count_terms(docs, number)
    n_docs, n_terms = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(number), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    sums = share_sums([Counter(number[x] for x in terms) for terms in texts])
    sent = docs.sparkSession.sparkContext.broadcast((weights, sums))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums = sent.value
        best = TopRows(len(sums.items), size, least=1)
        step = max(SCORES // (len(sums.terms) + len(sums.pairs)), 1)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                lengths = part["terms"].value_lengths().to_numpy()
                terms, found = (part[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
                measure = 100 - 25 + 25 * part["n_terms"].to_numpy() * n_docs // n_terms
                row = np.repeat(np.arange(part.num_rows), lengths)
                of_term = np.zeros((len(weights), part.num_rows), np.int64)
                of_term[terms, row] = weights[terms] * (1_000_000_000 * found // (1000 * found + 12 * measure[row]))
                scores = sums.scores(of_term)
                item, doc = np.nonzero(scores >= best.limits[:, None])
                best.add(item, part["doc_id"].to_numpy()[doc], scores[item, doc])
        yield best.batch()

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, SCHEMA)


def best_documents(docs: DataFrame, items: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` documents (doc_id, text) that match each search text (item_id, text) best: item_id, rank, doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, with only
    A-Z lower-cased. A term counts by its rarity, by how often the document
    holds it against the document's length, and as often as the search text
    repeats it; all in whole numbers, so that equal scores are equal, and rank
    by doc_id. Documents scoring 0 are left out.

    Null and empty texts match nothing. Documents without a doc_id add to the
    statistics but aren't ranked; rows that repeat a doc_id are ranked each.
    Items without an item_id are left out, and of rows that repeat one the
    smallest text is searched. Other columns are ignored.

    The items are taken in blocks of bounded size, and every block is held
    against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    found = None
    for ids, texts in _item_blocks(items.orderBy("item_id")):
        names = F.array(*map(F.lit, ids))
        block = _rank_block(docs, texts, size).withColumn("number", F.get(names, F.col("number").cast("int")))
        found = block if found is None else found.union(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], SCHEMA)
    return ranked(found, "number", size).select(F.col("number").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
