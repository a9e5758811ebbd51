"""Token ids of whole texts, with the ids of words seen before remembered."""

from __future__ import annotations

import codecs
import itertools
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from millrace.llm.memory import remembered

# Unicode white space, as a character class. Byte-level and word-level BPE
# vocabularies never join characters across the border from a word to the
# white space behind it, so a text's ids are those of its words in a row.
SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
WORD = f"[^{SPACE}]+"
SPACED_WORD = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
BORDER = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

# What can be encoded side by side: a word with a single space before it at most.
SIMPLE_WORD = re.compile(f" ?[^{SPACE}\x7f]+")

# Letters that words start with, and the ASCII characters that end a run of them.
LETTERS = "".join(map(chr, (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
OTHERS = "".join(map(chr, (*range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F))))

# The characters that byte-level vocabularies write for the bytes 0 to 255.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = "".join(chr(x if x in PRINTED else 0x100 + x - sum(y < x for y in PRINTED)) for x in range(256))
LINE_CHARS = BYTE_CHARS[:10] + "\n" + BYTE_CHARS[11:]
SPACE_CHAR = BYTE_CHARS[0x20]

SLICE_CHARS = 1 << 20
TOGETHER_CHARS = 1 << 20
REMEMBERED_WORDS = 600_000

# The ids of some pieces, and where those of each piece start and end.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


class Memory:
    """Numbers the pieces of texts as they come, and keeps the ids of each number in one long row."""

    def __init__(self):
        self.numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")

    def new(self) -> list[str]:
        """The pieces that have a number, but no ids yet."""
        return list(itertools.islice(reversed(self.numbers), len(self.numbers) - len(self.sizes)))[::-1]

    def add(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of the new pieces."""
        self.starts.frombytes((starts + len(self.ids)).astype(np.int64).tobytes())
        self.sizes.frombytes((ends - starts).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``numbers`` in a row, and where those of each number end."""
        sizes = np.asarray(self.sizes)[numbers]
        ends = sizes.cumsum()
        places = np.repeat(np.asarray(self.starts)[numbers] - ends + sizes, sizes)
        places += np.arange(len(places))
        return np.asarray(self.ids)[places].astype("<u4", copy=False), ends


class TokenIds:
    """Encodes texts with a BPE tokenizer file of the ``tokenizers`` library.

    ``encode`` gives the ids of one text as little-endian unsigned 32-bit
    integers, the same as the library gives for the whole text. Texts are cut
    into pieces: words, and the letters that a word starts with apart from
    what follows. Pieces seen before are remembered within bounds, and long
    texts are taken in slices that end at word borders, so memory stays bounded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.known = Memory()
        plain, spaced = (self._ids(x) for x in ("a", " a"))
        words, self.border, self.start = (WORD, " \x7f ", "") if len(plain) == len(spaced) and (plain == spaced).all() else (SPACED_WORD, "\n", " ")
        self.mark = self._ids(self.border)
        # Runs of letters go to the file's model at once, without the general rules that split a text.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.lower = self._normalized(LETTERS) != LETTERS
        # Ids that begin a word with a space before it, or end one without.
        self.bounds = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.bounds[[x for token, x in self.tokenizer.get_vocab().items() if (token.startswith(SPACE_CHAR) if self.start else suffix and token.endswith(suffix))]] = True
        self.stem = re.compile(f"{self.start}[{LETTERS}]++") if self.bounds.any() and self._splits_behind_letters() else None
        self.pieces = re.compile(f"{self.stem.pattern}(?=[{re.escape(OTHERS)}{SPACE}]|\\Z)|{words}" if self.stem else words)

    @property
    def bytes_per_id(self) -> int:
        return 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(self, text: str | None) -> bytes:
        return b"".join(ids for part in _slices(text or "") for ids in self._together([part]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. Short texts are taken together, as they share most of their words."""
        waiting, chars = [], 0
        for text in texts:
            if chars + len(text or "") > TOGETHER_CHARS:
                yield from self._together(waiting)
                waiting, chars = [], 0
            if len(text or "") > TOGETHER_CHARS:
                yield self.encode(text)
            else:
                waiting.append(text or "")
                chars += len(text or "")
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> list[bytes]:
        if len(self.known.numbers) > REMEMBERED_WORDS:
            self.known = Memory()
        number = self.known.numbers.__getitem__
        numbers = [np.array(list(map(number, self.pieces.findall(x))), np.int64) for x in texts]
        if new := self.known.new():
            self.known.add(*self._encoded(new))
        ids, ends = self.known.look_up(np.concatenate([*numbers, np.empty(0, np.int64)]))
        bounds = np.append(0, ends)[np.cumsum([0, *map(len, numbers)])] * ids.itemsize
        data = ids.tobytes()
        return [data[start:end] for start, end in itertools.pairwise(bounds.tolist())]

    def _normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _splits_behind_letters(self) -> bool:
        """Whether the file takes a run of letters as one piece of bytes, whatever ASCII character follows."""
        if not self.tokenizer.pre_tokenizer or self._normalized(LETTERS) not in (LETTERS, LETTERS.lower()):
            return False
        letters = self.start + self._normalized(LETTERS)
        pieces = [[x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letters + x)] for x in ("", *OTHERS)]
        return pieces == [[codecs.charmap_decode(x.encode(), "strict", BYTE_CHARS)[0] for x in (letters, *other)] for other in ("", *OTHERS)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encoded(self, pieces: list[str]) -> Encoded:
        """Runs of letters go to the model, all else through the file's general rules."""
        stems = [bool(self.stem and self.stem.fullmatch(x)) for x in pieces]
        return _in_two_ways(pieces, stems, self._encoded_stems, self._encoded_whole)

    def _encoded_stems(self, stems: list[str]) -> Encoded:
        text = "\n".join(stems)
        text = codecs.charmap_decode((text.lower() if self.lower else text).encode(), "strict", LINE_CHARS)[0]
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        bounds = np.flatnonzero(self.bounds[ids])
        if len(bounds) != len(stems):  # a vocabulary that lacks some bytes may leave words without a bound
            return self._encoded_whole(stems)
        ends = np.append(bounds[1:], len(ids)) if self.start else bounds + 1
        return ids, np.append(0, ends[:-1]), ends

    def _encoded_whole(self, words: list[str]) -> Encoded:
        simple = [len(self.mark) == 1 and bool(SIMPLE_WORD.fullmatch(x)) for x in words]
        return _in_two_ways(words, simple, self._encoded_together, self._encoded_apart)

    def _encoded_together(self, words: list[str]) -> Encoded:
        """Encode one text of all words, with a border between them that has an id of its own."""
        ids = self._ids(self.border.join(words))
        borders = np.flatnonzero(ids == self.mark[0])
        if len(borders) != len(words) - 1:
            return self._encoded_apart(words)
        return ids, np.append(0, borders + 1), np.append(borders, len(ids))

    def _encoded_apart(self, words: list[str]) -> Encoded:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in found])
        return np.array(list(itertools.chain(*found)), "<u4"), np.append(0, ends[:-1]), ends


def _in_two_ways(pieces: list[str], chosen: list[bool], encode: Callable, encode_others: Callable) -> Encoded:
    """Encode the ``chosen`` pieces one way and the others another way."""
    if all(chosen) or not any(chosen):
        return (encode if chosen[0] else encode_others)(pieces)
    first = np.array(chosen)
    ids, *bounds = encode(list(itertools.compress(pieces, first)))
    more, *more_bounds = encode_others(list(itertools.compress(pieces, ~first)))
    places = np.empty((2, len(pieces)), np.int64)
    places[:, first], places[:, ~first] = bounds, np.array(more_bounds) + len(ids)
    return np.append(ids, more), *places


def _slices(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SLICE_CHARS and (border := BORDER.search(text, start + SLICE_CHARS)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def token_ids(path: str) -> TokenIds:
    """The encoder of a file, which the tasks of a Python process share."""
    return remembered(TokenIds, path)
