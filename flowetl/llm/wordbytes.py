"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Texts are taken in pieces of a few megabytes, always whole, so memory
follows the longest text rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_APART = np.ones(256, bool)  # all that is neither an ASCII letter nor a digit nor part of another character
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """The words of consecutive texts: ``data[start[i]:end[i]]`` is word i, of text ``text[i]``."""

    first: int  # row of the first text in its column
    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def bounds(self) -> np.ndarray:
        """``bounds[t]:bounds[t + 1]`` are the words of text t."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse), kept between calls."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        step = np.full(max(n, PIECE_BYTES + 1), _INVERSE if kind == "inverse" else _BASE)
        step[0] = 1
        have = _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return have[:n]


def gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices of runs that begin at ``start`` and have ``size`` items, one run after the other."""
    done = np.cumsum(size)
    return np.arange(done[-1] if len(done) else 0) + np.repeat(start - (done - size), size)


def text_pieces(column: pa.Array, lower: bool = False, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of each text) for runs of whole texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if lower:
        column = pc.utf8_lower(column)
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words_of(column: pa.Array, lower: bool = False, punctuation: bool = True) -> Iterator[Words]:
    """The words of a text column, piece by piece; ``punctuation``: ASCII signs are part of words."""
    apart = SPACE if punctuation else _APART
    for first, data, offsets in text_pieces(column, lower):
        inside = ~apart[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        begins[cuts] = inside[cuts]  # a word never runs on from one text into the next
        start = np.flatnonzero(begins)
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = cuts[cuts > 0] - 1
        ends[cuts] = inside[cuts]
        end = np.flatnonzero(ends) + 1
        text = np.searchsorted(offsets, start, "right") - 1
        yield Words(first, len(offsets) - 1, data, start, end, text)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; equal bytes give equal hashes anywhere."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers("base", len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers("inverse", len(data) + 1)[start])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``size`` words; a shorter text has one shingle of all its words."""
    n = len(words.start)
    h = word_hashes(words)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        if n > k:
            same = words.text[k:] == words.text[:n - k]
            rolled[:n - k] += np.where(same, h[k:] * powers("base", size + 2)[k + 1], np.uint64(0))
    bounds = words.bounds()
    length = np.diff(bounds)
    keep = np.ones(n, bool)
    if n:
        left = bounds[1:][words.text] - np.arange(n)  # words from here to the end of the text
        keep = (left >= size) | ((left == length[words.text]) & (length[words.text] < size))
    return mix(rolled[keep]), words.text[keep]
