"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced letter tells them
apart. Such an edit leaves one half of a word as it was, so every word looks
for its near words twice: once with its first half unchanged, once with its
last. An FM-index over the delimited words gives the words that start with the
half as an interval of suffix ranks, which is then extended letter by letter
across the other half with one edit allowed. For the last halves, words and
index are read backwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.staging import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DELIMITER = 0
TASK_WORDS = 60_000
INDEX_WORDS = 200_000
FOUND_SCHEMA = "word string, n long, n_near long, near_n long, near string"


class WordIndex:
    """An FM-index over words, read from their first letter on.

    The text holds every word backwards after a delimiter, so that putting a
    letter before a match appends it to the part of the word read so far. The
    ranks of all matches of a part form an interval [low, high).
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer(("\0" + "\0".join(x[::-1] for x in words)).encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(codes, return_inverse=True)
        self.size = size = len(text)
        self.text = text.astype(np.int64)
        self.starts = np.flatnonzero(text == DELIMITER)
        order = self._suffix_order()
        before = self.text[order - 1]
        self.before = before
        self.keys = np.sort(before * size + np.arange(size))
        # Ranks of suffixes that begin with a delimiter come first; the word behind each of them:
        self.word_at = np.searchsorted(self.starts, order[: len(words)])

    def _suffix_order(self) -> np.ndarray:
        """Starts of all suffixes of the text, taken as a ring, in order: ranks by ever longer beginnings."""
        bits = max(len(self.alphabet) - 1, 1).bit_length()
        known = 63 // bits
        key = np.zeros(self.size, np.int64)
        for i in range(known):
            key = key << bits | np.roll(self.text, -i)
        while True:
            order = np.argsort(key)
            steps = np.diff(key[order]) != 0
            if steps.all():
                return order
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(steps)))
            key = rank * self.size + np.roll(rank, -known)
            known *= 2

    def codes(self, words: list[str]) -> np.ndarray:
        """Words of one length as a matrix of letter numbers; -1 for letters that the index doesn't hold."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
        found = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == letters, found, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the parts with one more letter each; empty if no word goes on like that."""
        low, high = (np.searchsorted(self.keys, letter * self.size + x) for x in (low, high))
        return low, np.where(letter < 0, low, high)

    def _next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may follow there: read off short intervals, all for long ones."""
        width, letters = high - low, len(self.alphabet)
        short, long = np.flatnonzero(width <= letters), np.flatnonzero(width > letters)
        state = np.repeat(short, width[short])
        place = np.arange(len(state)) - np.repeat(np.cumsum(width[short]) - width[short], width[short])
        pairs = np.unique(state * letters + self.before[low[state] + place])
        pairs = np.concatenate((pairs, (long[:, None] * letters + np.arange(letters)).ravel()))
        return pairs // letters, pairs % letters

    def near(self, queries: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's row and a word one edit away whose first ``half`` letters are the query's; no pair twice."""
        count, length = queries.shape
        row, low, high = np.arange(count), np.zeros(count, np.int64), np.full(count, len(self.starts))
        for i in range(half):
            low, high = self.extend(low, high, queries[row, i])
            row, low, high = (x[low < high] for x in (row, low, high))
        edited: list[np.ndarray] = [np.empty((3, 0), np.int64)] * (length + 2)  # row, low, high by the letters of the query used
        for i in range(half, length + 1):
            if i > half:
                edited[i] = self._step(edited[i - 1], queries[:, i - 1], edited[i])
            state, letter = self._next_letters(low, high)
            own = queries[row[state], i] if i < length else np.full(len(state), DELIMITER)
            state, letter = (x[(letter != own) & (letter != DELIMITER)] for x in (state, letter))
            after = np.stack((row[state], *self.extend(low[state], high[state], letter)))
            after = after[:, after[1] < after[2]]
            edited[i] = np.concatenate((edited[i], after), axis=1)  # a letter inserted
            if i < length:
                edited[i + 1] = np.concatenate((after, np.stack((row, low, high))), axis=1)  # a letter replaced or deleted
                low, high = self.extend(low, high, queries[row, i])
                row, low, high = (x[low < high] for x in (row, low, high))
        row, low, high = edited[length]
        low, high = self.extend(low, high, np.full(len(low), DELIMITER))
        pairs = np.unique(row[low < high] * len(self.starts) + self.word_at[low[low < high]])
        return pairs // len(self.starts), pairs % len(self.starts)

    def _step(self, states: np.ndarray, letters: np.ndarray, more: np.ndarray) -> np.ndarray:
        """The edited states that go on with the query's own letter, and ``more``."""
        row, low, high = states
        low, high = self.extend(low, high, letters[row])
        return np.concatenate((np.stack((row, low, high))[:, low < high], more), axis=1)

    def share_end(self, queries: np.ndarray, rows: np.ndarray, words: np.ndarray, letters: int) -> np.ndarray:
        """Whether the last ``letters`` letters of the query and of the word are the same."""
        same = self.lengths[words] >= letters
        for i in range(1, letters + 1):
            same &= queries[rows, -i] == self.text[(self.starts[words] + i) % self.size]
        return same


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asking word of a partition, the number of near words found from its side and the most frequent one."""
    batches = [x for x in batches if x.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    for backwards in (False, True):
        side = table.filter(pc.equal(table["backwards"], backwards)).combine_chunks()
        asking = side.filter(side["asks"])
        if asking.num_rows:
            yield from _search_side(side, asking["word"].to_pylist(), asking["n"].to_numpy(), backwards)


def _search_side(side: pa.Table, asking: list[str], asking_n: np.ndarray, backwards: bool) -> Iterator[pa.RecordBatch]:
    turn = -1 if backwards else 1
    targets = dict(zip(side["word"].to_pylist(), side["n"].to_pylist(), strict=True))
    words = sorted(targets)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(asking):
        by_length.setdefault(len(word), []).append(i)
    n_near = np.zeros(len(asking), np.int64)
    best_n, best = np.zeros(len(asking), np.int64), np.zeros(len(asking), np.int64)
    for first in range(0, len(words), INDEX_WORDS):
        block = words[first : first + INDEX_WORDS]
        counts = np.array([targets[x] for x in block], np.int64)
        index = WordIndex([x[::turn] for x in block])
        for length, members in by_length.items():
            queries = index.codes([asking[i][::turn] for i in members])
            start = length // 2
            rows, found = index.near(queries, length - start if backwards else start)
            if backwards:  # pairs that share the first half as well were found from there
                new = ~index.share_end(queries, rows, found, start)
                rows, found = rows[new], found[new]
            asked = np.array(members)[rows]
            n_near += np.bincount(asked, minlength=len(asking))
            order = np.lexsort((found, -counts[found], asked))
            order = order[np.diff(asked[order], prepend=-1) != 0]
            order = order[counts[found[order]] > best_n[asked[order]]]
            best_n[asked[order]], best[asked[order]] = counts[found[order]], first + found[order]
    near = [words[i] if n else None for i, n in zip(best.tolist(), n_near.tolist(), strict=True)]
    columns = [pa.array(asking), pa.array(asking_n), pa.array(n_near), pa.array(best_n, mask=n_near == 0), pa.array(near, pa.string())]
    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "near_n", "near"])


def letter_runs(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """One row (doc_id, word) for each run of at least ``min_letters`` Latin letters in the texts, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))
    word = F.col("run")
    # Most words are in lower case already, which is quicker to see than to bring about.
    word = F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", word.alias("word"))


def spelling_variants(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``occurrences`` (a row with ``word`` for each time one occurs) by spelling.

    Words of at least ``min_letters`` letters that occur ``min_count`` times
    take part. Per word: n (occurrences), n_near (near words), form (the near
    word that occurs most often, the smallest of equals, if it does so at least
    ``ratio`` times as often as the word; else null), form_n, and root (where
    the forms lead to; the word itself without one). Nulls take no part, other
    columns are ignored, and an empty table gives no rows.

    A word is sent to the index of each half that it may share with another,
    so no index holds the whole vocabulary, and a task that many words fall to
    searches them in indexes of bounded size.
    """
    if min_letters < 3 or ratio < 2:
        raise ValueError("words need three letters to have two halves, and forms a ratio of two to lead anywhere")
    words = occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= min_count), "vocabulary")
    total, most = words.agg(F.count("*"), F.max("n")).first()

    # A word of another length by one may have a half of another length by one, hence the places in three indexes or fewer.
    length = F.char_length("word")
    half = {False: lambda x: F.floor(x / 2), True: lambda x: F.floor((x + 1) / 2)}
    places = F.array_distinct(
        F.concat(
            *(
                F.array(*(F.struct(F.lit(side).alias("backwards"), size(length + i).cast("int").alias("letters")) for i in (-1, 0, 1)))
                for side, size in half.items()
            )
        )
    )
    routed = words.select("word", "n", F.explode(places).alias("place")).select(
        "word",
        "n",
        "place.backwards",
        (F.col("place.letters") == F.when(F.col("place.backwards"), half[True](length)).otherwise(half[False](length))).alias("asks"),
        F.when(F.col("place.backwards"), F.expr("right(word, place.letters)")).otherwise(F.expr("left(word, place.letters)")).alias("part"),
    )
    tasks = max(math.ceil(4 * total / TASK_WORDS), 1)
    found = routed.repartition(tasks, "backwards", "part").drop("part").mapInArrow(_near_words, FOUND_SCHEMA)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    near = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    known = -F.col("best.less") >= ratio * F.col("n")
    forms = near.select("word", "n", "n_near", F.when(known, F.col("best.near")).alias("form"), F.when(known, -F.col("best.less")).alias("form_n"))
    forms = stored(forms, "spelling-forms")

    # Each form occurs ``ratio`` times as often as the last, which bounds the way to the root; every join doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log((most or 1) / min_count + 1, ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
