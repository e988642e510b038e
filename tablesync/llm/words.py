"""Vectorised word and shingle hashes of whole texts, read from Arrow buffers.

A word is a maximal run of ASCII letters and digits or of non-ASCII characters other
than punctuation and spaces, compared in lower case.  In scripts that put no spaces
between words, such as Chinese, Japanese and Thai, each character is a word.  The hashes
depend on the bytes alone, so every executor and every run gives a word the same value.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so memory stays bounded.
SLICE_BYTES = 2_000_000

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Ranges of the scripts without spaces: South-East Asian ones, kana, Bopomofo, Yi and Han.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
    (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9DF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
)
_PART, _WHOLE, _BETWEEN = range(3)
#: Whether a character is part of a word, a whole word or between words; only used from 128 up.
_ROLE = np.full(0x110000, _PART, dtype=np.uint8)
for _low, _high in _UNSPACED:
    _ROLE[_low : _high + 1] = _WHOLE
#: No punctuation or space has a higher code than this.
_ROLE[[c for c in range(128, 0x20000) if unicodedata.category(chr(c))[0] in "PZ"]] = _BETWEEN
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def unused(name: str, taken: list[str]) -> str:
    """``name``, led by as many underscores as it takes to differ from all ``taken`` names."""
    while name.lower() in map(str.lower, taken):
        name = f"_{name}"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, padded by 8 zeros, and where each text starts (n + 1)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(bounds[0]), int(bounds[-1])) if len(bounds) else (0, 0)
    body = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None else []
    return np.concatenate([body, np.zeros(8, dtype=np.uint8)]).astype(np.uint8, copy=False), bounds - first


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` text bytes; a longer text stands alone."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    group = np.cumsum(size) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of each non-ASCII character in UTF-8 bytes that end in padding."""
    start = np.flatnonzero(data >= 0xC0)
    lead = data[start].astype(np.int32)
    length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> length)
    for k in range(1, 4):
        code = np.where(k < length, code << 6 | data[start + k] & 0x3F, code)
    return start, start + length, code


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, the start and end of each word, and each text's first word (n + 1)."""
    data, bounds = text_buffer(texts)
    inside = _WORD_BYTE[data[:-8]]
    start, end, code = wide_characters(data)
    role = _ROLE[code]
    between, whole = role == _BETWEEN, role == _WHOLE
    for k in range(4):
        inside[np.minimum(start[between] + k, end[between] - 1)] = False
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.concatenate([bounds, start[whole], end[whole]])
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return data, starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``, which ends in 8 bytes of padding."""
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    length = ends - starts
    out = mix((eight[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64))
    left = np.flatnonzero(length > 8)
    at = 8
    while len(left):
        part = eight[starts[left] + at] & _KEEP[np.minimum(length[left] - at, 8)]
        out[left] = mix(out[left] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        left = left[length[left] > at]
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's first word (n + 1)."""
    data, starts, ends, first = word_spans(pc.utf8_lower(texts))
    return span_hashes(data, starts, ends), first


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and the text it belongs to.

    A text of fewer words has one shingle holding all of them; a text without words has none.
    """
    n = np.diff(first)
    doc, place = spread(np.where(n >= width, n - width + 1, np.minimum(n, 1)))
    at, end = first[doc] + place, first[doc + 1]
    out = np.zeros(len(at), dtype=np.uint64)
    for j in range(width):
        here = np.minimum(at + j, max(len(words) - 1, 0))
        out = mix(out) + np.where(at + j < end, words[here], np.uint64(0)) if len(at) else out
    return mix(out), doc


def occurrence_cells(shingles: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn each text's shingle counts into unit cells, so that sets of cells compare as multisets.

    The second occurrence of a shingle is another cell than the first, and so on.
    """
    order = np.lexsort((shingles, doc))
    s, d = shingles[order], doc[order]
    fresh = np.ones(len(s), dtype=bool)
    fresh[1:] = (s[1:] != s[:-1]) | (d[1:] != d[:-1])
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(s)), 0)) if len(s) else np.zeros(0, int)
    nth = (np.arange(len(s)) - start).astype(np.uint64)
    return mix(s + nth * np.uint64(0x9E3779B97F4A7C15)), d
