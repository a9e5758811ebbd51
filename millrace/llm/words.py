"""The words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def flattened(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of all lists, and the number of the list that each value is in."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pc.list_flatten(lists), np.repeat(np.arange(len(lists)), lengths)


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores behind it if ``columns`` has it already."""
    taken = {x.lower() for x in columns}
    while name.lower() in taken:
        name += "_"
    return name


class Words:
    """Runs of characters other than ASCII white space: a number for each, equal for equal words, and the text it is in.

    With ``lower``, A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        # A copy, since Arrow's string kernels misread arrays that are slices of others.
        texts = pc.take(texts.cast(pa.large_string()), np.arange(len(texts)))
        if lower:
            texts = pc.ascii_lower(texts)
        words, rows = flattened(pc.ascii_split_whitespace(texts))
        real = pc.not_equal(words, "")
        encoded = pc.filter(words, real).dictionary_encode()
        self.texts = texts
        self.rows = rows[real.to_numpy(zero_copy_only=False)]
        self.ids = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.distinct = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word."""
        return np.array([xxhash.xxh3_64_intdigest(x) for x in self.distinct.cast(pa.large_binary()).to_pylist()], np.uint64)

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, of_word, len(self.texts)).astype(np.int64)
