"""Fast exact encoding with a tokenizer file, by encoding each distinct chunk of text once.

Byte-level and word-end BPE vocabularies never merge across the chunk borders used
here, so a text's ids are its chunks' ids in a row.  Chunks are found on the bytes of
many texts at once.  Around characters for which the finer borders aren't certain
(beyond Latin-1 letters, apostrophes, or strings of special tokens) a chunk reaches from
one space to the next.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from tablesync.llm.words import spread, text_buffer

#: Chunks remembered before the memory is emptied (about 350 bytes each).
REMEMBERED = 1_500_000
#: Longer chunks hardly come again and aren't remembered.
LONGEST_REMEMBERED = 64
#: Text bytes to encode at once; each distinct chunk among them is looked up once.
ENCODED_BYTES = 6_000_000

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[[9, 10, 13, 32]] = _SPACE
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_CLASS[48:58] = _DIGIT
#: Bytes of characters with uncertain borders; of the non-ASCII ones, only those led by C3 are certain.
_UNSURE = np.ones(256, dtype=bool)
_UNSURE[[9, 10, 13, *range(32, 39), *range(40, 127), *range(128, 192), 0xC3]] = False
#: Bytes that no white space begins with.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True

_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The first byte of every chunk of the texts that lie between ``bounds`` in ``data``."""
    kind = _CLASS[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds[:-1]] = True
    first = first[:-1]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or begins the word's chunk if it is a blank.
    after = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~first[1:]) + 1
    start[after - 1] = True
    start[after] = data[after - 1] != 32

    unsure = _UNSURE[data]
    unsure[:-1] |= (data[:-1] == 60) & (data[1:] == 124)  # <| may open a special token
    unsure[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs × and ÷
    if unsure.any():
        border = first.copy()
        border[:-1] |= (data[:-1] == 32) & _SOLID[data[1:]] & ~first[1:]
        stretch = np.cumsum(border)
        whole = np.zeros(int(stretch[-1]) + 1, dtype=bool)
        whole[stretch[unsure]] = True
        start = np.where(whole[stretch], border, start)
    return np.flatnonzero(start)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder(dict):
    """Token ids as little-endian unsigned 32-bit integers, from a tokenizer's JSON text.

    The dictionary part holds the ids of the chunks met so far.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.merge = self.tokenizer.model.tokenize
        self.drops_space = bool(json.loads(spec)["model"].get("end_of_word_suffix"))
        self.lowers = '"Lowercase"' in spec
        self.letters = byte_characters()
        self.limit = REMEMBERED

    def whole(self, text: str) -> bytes:
        """The ids of a text as the tokenizer alone gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if _PLAIN_WORD.fullmatch(chunk):  # one piece for the merges, without the tokenizer's other steps
            word = chunk.removeprefix(" ") if self.drops_space else chunk
            piece = (word.lower() if self.lowers else word).encode().decode("latin-1").translate(self.letters)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(piece)])
        else:
            ids = self.whole(chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each, and how many each has; null is read as empty."""
        if len(self) > self.limit:
            self.clear()
        data, bounds = text_buffer(texts)
        data = data[:-8]
        starts = chunk_starts(data, bounds) if len(data) else np.zeros(0, dtype=np.int64)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, pa.py_buffer(data)])
        coded = chunks.dictionary_encode()
        known = [*map(self.__getitem__, coded.dictionary.to_pylist()), end_id.to_bytes(4, "little")]
        size = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        ends = np.searchsorted(starts, bounds[1:])
        order = np.insert(np.asarray(coded.indices, dtype=np.int64), ends, len(known) - 1)
        count = size[order]
        upto = np.concatenate([[0], np.cumsum(count)])
        last = upto[ends + np.arange(1, len(ends) + 1)]
        chunk, place = spread(count)
        return ids[(np.cumsum(size) - size)[order][chunk] + place], np.diff(last, prepend=0)


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut ids in a row into binary values of ``counts`` little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts) * 4])
    data = pa.py_buffer(np.ascontiguousarray(ids, dtype="<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), data]).cast(pa.binary())


_OPEN: dict[str, Encoder] = {}


@contextmanager
def encoder(spec: str, limit: int = REMEMBERED, keep: bool = True) -> Iterator[Encoder]:
    """The worker's encoder for a tokenizer's JSON text, remembering up to ``limit`` chunks.

    The tokenizer is kept between tasks, and so are the chunks with ``keep``.  Without it their
    memory is free for others when the task ends, and the next task encodes them anew.
    """
    if spec not in _OPEN:
        _OPEN[spec] = Encoder(spec)
    _OPEN[spec].limit = limit
    try:
        yield _OPEN[spec]
    finally:
        if not keep:
            _OPEN[spec].clear()
