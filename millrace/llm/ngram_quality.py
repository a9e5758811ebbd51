"""Quality rules: fixed limits on repetition, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed words and hashed runs of
four characters. A text's score is the mean weight of its words plus that of its
runs, so scoring is a table lookup. Platt scaling on examples that the
regression has not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Words, flattened

HASH_BITS = 15
BUCKETS = 1 << HASH_BITS
SPREAD = np.uint64(0x9E3779B97F4A7C15)
CHARACTER_FACTOR = np.uint64(0xD6E8FEB86659FD93)
RUN = 4  # characters
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_PROBABILITY = 0.5
SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ROWS_AT_ONCE = 500


def _hashed(values: np.ndarray) -> np.ndarray:
    return (values * SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed limits use, for each text."""
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    return {
        "n_words": words.per_text(np.ones(len(words.ids))),
        "word_chars": words.per_text(lengths[words.ids] if len(words.ids) else words.ids),
        "n_symbols": pc.count_substring_regex(words.texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _repeated_lines(words.texts),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
    }


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines, rows = flattened(pc.split_pattern(texts, "\n"))
    worded = pc.not_equal(pc.ascii_trim(lines, characters=" \t\n\x0b\x0c\r"), "")
    rows = rows[worded.to_numpy(zero_copy_only=False)]
    lines = pc.filter(lines, worded).dictionary_encode()
    pairs = np.unique(rows * (len(lines.dictionary) + 1) + lines.indices.to_numpy(zero_copy_only=False))
    distinct = np.bincount(pairs // (len(lines.dictionary) + 1), minlength=len(texts))
    return np.bincount(rows, minlength=len(texts)) - distinct


def _in_repeated_window(words: Words) -> np.ndarray:
    """Which words lie in a window of WINDOW words that their text holds twice or more."""
    n = len(words.ids) - WINDOW + 1
    covered = np.zeros(len(words.ids) + 1, np.int64)
    if n > 0:
        # Random 64-bit numbers stand for the words and the texts; sums of their odd multiples stand for windows.
        random = np.random.default_rng(WINDOW)
        numbers = random.integers(0, 1 << 63, len(words.distinct), np.uint64)[words.ids]
        windows = random.integers(0, 1 << 63, len(words.texts), np.uint64)[words.rows[:n]]
        for place in range(WINDOW):
            windows = windows + numbers[place : place + n] * (random.integers(0, 1 << 62, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        starts = np.flatnonzero(words.rows[:n] == words.rows[WINDOW - 1 :])
        order = starts[np.argsort(windows[starts], kind="stable")]
        same = windows[order][1:] == windows[order][:-1]
        repeated = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))] if len(order) else order
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW, -1)
    return (np.cumsum(covered[:-1]) > 0).astype(np.int64)


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features in order of their text: text, bucket, and weight (one over the text's number of such features)."""
    texts = words.texts.to_pylist()
    lengths = np.array([len(x) for x in texts], np.int64)
    padding = "\0" * RUN  # a text's last runs end in it, and never in the next text
    codes = np.frombuffer(padding.join([*texts, ""]).encode("utf-32-le"), "<u4").astype(np.uint64)
    run_rows = np.repeat(np.arange(len(texts)), lengths + 1)
    starts = np.arange(len(run_rows)) + run_rows * (RUN - 1)
    runs = np.zeros(len(starts), np.uint64)
    for place in range(RUN):
        runs = runs * CHARACTER_FACTOR + codes[starts + place]
    runs = _hashed(runs + np.uint64(1))
    word_buckets = _hashed(words.hashes())[words.ids] + BUCKETS
    rows = np.concatenate((words.rows, run_rows))
    buckets = np.concatenate((word_buckets, runs))
    per_word = 1 / np.maximum(np.bincount(words.rows, minlength=len(words.texts)), 1)
    per_run = 1 / (lengths + 1)
    return rows, buckets, np.concatenate((per_word[words.rows], per_run[run_rows]))


@dataclass
class NgramModel:
    """Weights of the buckets, and the slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, words: Words) -> np.ndarray:
        rows, buckets, shares = text_features(words)
        margin = np.bincount(rows, self.weights[buckets] * shares, len(words.texts))
        return _logistic(self.slope * margin + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Minimise with Adam from 0."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return x


def fit_ngrams(docs: DataFrame, labels: DataFrame, max_examples: int = 6_000) -> NgramModel:
    """Learn quality from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    Of more labelled rows, about ``max_examples`` are used, chosen by the hash
    of their doc_id. Every fifth of them is kept for the calibration. Without
    examples of both kinds the model gives their smoothed share to every text.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = max_examples / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows, buckets, shares = text_features(Words(part["text"]))
                keys, where = np.unique(rows * 2 * BUCKETS + buckets, return_inverse=True)
                values = np.bincount(where, shares).astype(np.float32)
                cuts = np.searchsorted(keys // (2 * BUCKETS), np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in ((keys % (2 * BUCKETS)).astype(np.int32), values)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["quality"], *lists], ["doc_id", "quality", "buckets", "shares"])

    texts = docs.where("text is not null").select("doc_id", "text").join(marked, "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    found = texts.mapInArrow(features, "doc_id long, quality int, buckets array<int>, shares array<float>")
    rows = found.toArrow().combine_chunks().sort_by("doc_id")
    label = rows["quality"].to_numpy().astype(float)
    if len(set(label)) < 2:
        return NgramModel(np.zeros(2 * BUCKETS), 1.0, float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))))
    buckets, row_of = flattened(rows["buckets"].combine_chunks())
    buckets, shares = buckets.to_numpy(), pc.list_flatten(rows["shares"]).to_numpy()
    learns = np.arange(len(label)) % 5 != 4

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_of, weights[buckets] * shares, len(label))

    def gradient(x: np.ndarray) -> np.ndarray:
        error = (_logistic(margins(x[:-1]) + x[-1]) - label) * learns / learns.sum()
        return np.append(np.bincount(buckets, error[row_of] * shares, 2 * BUCKETS) + 1e-7 * x[:-1], error.sum())

    weights = _descend(gradient, 2 * BUCKETS + 1, steps=80, rate=0.5)
    margin, unseen = margins(weights[:-1]), ~learns
    center, scale = margin[learns].mean(), margin[learns].std() or 1.0

    def platt(x: np.ndarray) -> np.ndarray:
        z = (margin[unseen] - center) / scale
        error = _logistic(x[0] * z + x[1]) - label[unseen]
        return np.array([(error * z).mean() + 1e-3 * x[0], error.mean()])

    slope, offset = _descend(platt, 2, steps=600, rate=0.05)
    return NgramModel(weights[:-1].astype(np.float32), slope / scale, offset - slope * center / scale)


def apply_rules(docs: DataFrame, model: NgramModel) -> DataFrame:
    """The counts and the verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and probability. A null or empty text has
    no words and fails the fixed limits. Rows that repeat a doc_id are judged
    each by their own text, and no row's verdict depends on others. A text right
    at a limit passes it. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                words = Words(part["text"])
                counts = text_counts(words)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                probability = sent.value.probability(words)
                columns = {"doc_id": part["doc_id"]} | {x: pa.array(counts[x]) for x in COUNTS}
                columns |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (probability >= KEEP_PROBABILITY)), "probability": pa.array(probability)}
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, " + ", ".join(f"{x} long" for x in COUNTS) + ", base_failed boolean, kept boolean, probability double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(judge, schema)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document with a classifier learnt from its labelled rows."""
    return apply_rules(docs, fit_ngrams(docs, labels))
