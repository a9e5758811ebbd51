"""Finding passages of a benchmark in documents, allowing for edits.

Pigeonhole: a copy of a test item with at most k edits still holds one of
k + 1 pieces of the item unchanged. An Aho-Corasick automaton finds the pieces
in one pass over a text, and Myers' bit-parallel algorithm computes the edit
distance around each hit. Short items are found as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.memory import remembered
from millrace.llm.words import free_name
from millrace.sources.staging import with_row_keys

# Letters and digits in lower case, with a single space for all between them.
BETWEEN = re.compile(r"[\W_]+")
# Letters of scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Items with fewer characters, such as "yes" or "in 1984", stand in texts that never saw the benchmark.
TELLING_CHARS = 10
BLOCK_CHARS = 1 << 20
MATCH_SCHEMA = "doc_id long, item_id long, edits long, item_chars long"


def plain(text: str | None) -> str:
    return BETWEEN.sub(" ", (text or "").lower()).strip()


class Pattern:
    """A text to look for with at most ``budget`` edits, as bit masks: where each character stands."""

    def __init__(self, text: str, start: int, budget: int):
        self.start, self.length, self.budget = start, len(text), budget
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def edits(self, text: str, item_start: int) -> int:
        """Fewest edits near the place where it stands if the item begins at ``item_start``."""
        start = item_start + self.start
        return fewest_edits(self, text[max(start - self.budget, 0) : max(start + self.length + self.budget, 0)])


class ItemMatcher:
    """Finds test items in texts with at most ``edit_share`` of their characters changed.

    Items of fewer than ``min_chars`` characters have to stand between word borders.

    The pigeonhole holds for pairs of pieces too: of the pairs in a copy within
    the budget, one has at most one edit. A hit is therefore checked on its
    pair first, and on the whole item only if that passes.
    """

    def __init__(self, items: tuple[tuple[int, str], ...], edit_share: float, min_chars: int):
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int, Pattern, Pattern]]] = {}
        for item_id, text in items:
            budget = int(len(text) * edit_share)
            if len(text) < min_chars:
                text = " " * (not UNSPACED.match(text[0])) + text + " " * (not UNSPACED.match(text[-1]))
            whole = Pattern(text, 0, budget)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for first in range(0, max(budget, 1), 2):
                # An odd piece at the end joins the last pair.
                last = first + 2 if first + 3 < len(cuts) - 1 or first + 2 == len(cuts) - 1 else len(cuts) - 1
                pair = Pattern(text[cuts[first] : cuts[last]], cuts[first], last - first - 1)
                for start, end in zip(cuts[first:last], cuts[first + 1 : last + 1], strict=True):
                    found.setdefault(text[start:end], []).append((item_id, end, pair, whole))
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Fewest edits by item_id, over the whole text."""
        best: dict[int, int] = {}
        text = f" {text} "
        for last, places in self.pieces.iter(text):
            for item_id, end, pair, whole in places:
                start = last + 1 - end
                if best.get(item_id) == 0 or pair.edits(text, start) > pair.budget:
                    continue
                edits = whole.edits(text, start)
                if edits <= min(whole.budget, best.get(item_id, edits)):
                    best[item_id] = edits
        return best


def fewest_edits(pattern: Pattern, text: str) -> int:
    """Edit distance of the pattern to the part of ``text`` closest to it."""
    ones, top = (1 << pattern.length) - 1, 1 << pattern.length - 1
    up, down, edits = ones, 0, pattern.length
    best = edits
    for char in text:
        equal = pattern.masks.get(char, 0)
        vertical = equal | down
        horizontal = ((equal & up) + up ^ up) | equal
        more = down | ~(horizontal | up) & ones
        less = up & horizontal
        if more & top:
            edits += 1
        elif less & top:
            edits -= 1
            best = min(best, edits)
        more, less = more << 1 & ones, less << 1 & ones
        up = less | ~(vertical | more) & ones
        down = more & vertical
    return best


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The test items in blocks of about BLOCK_CHARS characters."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        if text := plain(row.text):
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, min_chars: int = 30) -> DataFrame:
    """Pairs of a document and a test item found in it: doc_id, item_id, edits (the fewest), item_chars.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Texts are compared by their letters and digits in lower case.
    Items shorter than ``min_chars`` in that form are found as whole words.
    A short item, such as "in 1984", also stands in texts that never saw the
    benchmark; ``item_chars``, its length in that form, tells it from others.
    Items without a letter or digit and null item_ids match nothing. A null
    doc_id is reported as null. Rows that repeat a doc_id or an item_id give
    one row per pair. The benchmark is taken in blocks of a million characters,
    and every block takes a pass over all documents.
    """
    found = None
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    for items in _item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            matcher, lengths = remembered(ItemMatcher, sent.value, edit_share, min_chars), {item_id: len(text) for item_id, text in sent.value}
            for batch in batches:
                rows = [
                    (doc_id.as_py(), item_id, edits, lengths[item_id])
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for item_id, edits in matcher.matches(plain(text.as_py())).items()
                ]
                columns = list(zip(*rows, strict=True)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "edits", "item_chars"])

        block = docs.mapInArrow(search, MATCH_SCHEMA)
        found = block if found is None else found.union(block)
    if found is None:
        return docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("item_chars").alias("item_chars"))


def without_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose own text no test item of TELLING_CHARS or more was found, whatever their doc_ids."""
    key = free_name(docs.columns, "row_key")
    keyed = with_row_keys(docs, key)
    leaked = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark).where(F.col("item_chars") >= TELLING_CHARS)
    return keyed.join(leaked.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)
