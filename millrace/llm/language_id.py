"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter gram is bound
into one vector: the letters' vectors, rotated by their place, multiplied. A
text's vector bundles (adds) those of its grams, a language's profile bundles
its documents, and a text belongs to the profile with the highest cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.memory import remembered

DIMENSIONS = 1024
REMEMBERED_GRAMS = 40_000
GRAMS_AT_ONCE = 4096
UNDETERMINED = "und"
CODE_BITS = 21  # of a Unicode code point
# Cosine with the nearest profile from which a text counts as written in a known language. Letters at random stay
# below 0.2 and most texts in a language without a profile below 0.3; all of 987 held-out texts with enough letters lay above.
MIN_COSINE = 0.3
# The less a text says, the lower its cosine: one with this many letters has to reach half of it. Of held-out
# passages of 10 to 300 letters 2 % at most lay below, of random letters from 20 on nearly all.
HALF_LETTERS = 50


@dataclass
class Profiles:
    """Unit vectors of the languages: whole, and less what all languages share."""

    languages: list[str]
    vectors: np.ndarray
    shared: np.ndarray
    whole: np.ndarray


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=10_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


class GramVectors:
    """Vectors of grams, remembered up to a bound: when the rows are full, all are forgotten."""

    def __init__(self):
        self.row: dict[int, int] = {}
        self.rows = np.empty((REMEMBERED_GRAMS, DIMENSIONS), np.int8)

    def text_vector(self, text: str | None) -> np.ndarray | None:
        """The bundle of a whole text's grams, or None if it has no letter.

        A gram weighs the square root of its count, so that one phrase
        repeated all through a text does not drown the rest.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0]))
        grams = ((codes[:-2] << CODE_BITS | codes[1:-1]) << CODE_BITS | codes[2:])[codes[1:-1] > 0]
        if not len(grams):
            return None
        grams, counts = np.unique(grams, return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(grams), GRAMS_AT_ONCE):
            if len(self.row) + GRAMS_AT_ONCE > REMEMBERED_GRAMS:
                self.row.clear()
            rows = [self._row(x) for x in grams[at : at + GRAMS_AT_ONCE].tolist()]
            total += np.sqrt(counts[at : at + GRAMS_AT_ONCE]).astype(np.float32) @ self.rows[rows].astype(np.float32)
        return total / (np.linalg.norm(total) or 1)

    def _row(self, gram: int) -> int:
        row = self.row.get(gram)
        if row is None:
            row = self.row[gram] = len(self.row)
            mask = (1 << CODE_BITS) - 1
            first, second, third = gram >> 2 * CODE_BITS, gram >> CODE_BITS & mask, gram & mask
            self.rows[row] = np.roll(_letter_vector(first), 2) * np.roll(_letter_vector(second), 1) * _letter_vector(third)
        return row


def gram_vectors() -> GramVectors:
    """The vectors that the tasks of a Python process share."""
    return remembered(GramVectors)


def fit_profiles(docs: DataFrame, max_docs: int = 20_000) -> Profiles:
    """Learn a profile per value of ``lang`` from the texts of ``docs`` (doc_id, text, lang).

    Rows without a language or a letter teach nothing. Of a language with more
    rows about ``max_docs`` are used, chosen by the hash of their doc_id; rarer
    languages keep all of theirs.
    """
    docs = docs.where("lang is not null and text is not null")
    large = docs.groupBy("lang").count().where(F.col("count") > max_docs).collect()
    if large:
        bounds = F.create_map(*(F.lit(x) for row in large for x in (row["lang"], int(max_docs / row["count"] * (1 << 30)))))
        docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.coalesce(bounds[F.col("lang")], F.lit(1 << 30)))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = gram_vectors(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (vector := vectors.text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [x.tolist() for x in sums.values()]})

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [batch["lang"].iloc[0]], "vector": [np.sum(np.stack(batch["vector"]), axis=0).tolist()]})

    schema = "lang string, vector array<float>"
    rows = docs.select("lang", "text").mapInPandas(bundle, schema).groupBy("lang").applyInPandas(add, schema).collect()
    rows = sorted(rows, key=lambda x: x.lang)
    vectors = np.array([x.vector for x in rows], np.float32).reshape(-1, DIMENSIONS)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shared = vectors.mean(axis=0) if len(rows) > 1 else np.zeros(DIMENSIONS, np.float32)
    own = vectors - shared
    return Profiles([x.lang for x in rows], own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9), shared, vectors)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score (the cosine, 0 at least) to ``docs`` by their whole text.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when there is no profile; of equal cosines the first language in order
    counts. Rows that repeat are identified each. Columns of these two names
    are replaced.
    """

    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        vectors = gram_vectors()
        for text in texts:
            vector = vectors.text_vector(text.as_py()) if profiles.languages else None
            if vector is None:
                yield UNDETERMINED, 0.0
                continue
            vector = vector - profiles.shared
            cosines = profiles.vectors @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            yield profiles.languages[cosines.argmax()], min(max(float(cosines.max()), 0.0), 1.0)

    docs = docs.drop("lang_pred", "score")
    names = [*docs.columns, "lang_pred", "score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(predict(batch["text"]))
            new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return docs.mapInArrow(rows, f"{_kinds(docs)}, lang_pred string, score double")


def _kinds(docs: DataFrame) -> str:
    return ", ".join(f"`{x.name.replace('`', '``')}` {x.dataType.simpleString()}" for x in docs.schema)


def in_known_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs`` whose text reads like one of the profiles' languages.

    What counts is the cosine with the whole profile, which stays high where
    two profiles are of nearly the same language. Short texts need less of it.
    Without any profile all texts with a letter stay.
    """

    def known(text: str | None) -> bool:
        vector = gram_vectors().text_vector(text)
        if vector is None or not profiles.languages:
            return vector is not None
        letters = sum(map(str.isalpha, text))
        return float((profiles.whole @ vector).max()) >= MIN_COSINE * letters / (letters + HALF_LETTERS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(x.as_py()) for x in batch["text"]], pa.bool_()))

    return docs.mapInArrow(rows, _kinds(docs))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fold that no model learns from: a third of the documents, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Identify every document's language with profiles learnt from the other two folds."""
    docs = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = fit_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
