"""The split of byte-level vocabularies, as numpy rules over whole text columns.

Texts are cut as this pattern does, leftmost alternative first:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from flowetl.llm.wordbytes import Words, text_pieces

OTHER, LETTER, NUMBER, SPACE = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    found = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, characters):
            found[np.frombuffer(run[0].encode("utf-32-le"), np.uint32)] = kind
    return found


def pretokens_of(column: pa.Array) -> Iterator[Words]:
    """The pre-tokens of a text column, piece by piece; together they are the whole text."""
    for first, data, offsets in text_pieces(column):
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        n = len(points)
        width = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        place = np.zeros(n + 1, np.int64)
        np.cumsum(width, out=place[1:])
        kind = _classes()[points]
        begins_text = np.zeros(n + 1, bool)
        begins_text[np.searchsorted(place, offsets)] = True  # n, the end, counts too
        run = begins_text.copy()
        run[1:n] |= kind[1:] != kind[:-1]
        run[n] = True
        starts = run.copy()
        # White space before other text leaves its last character, which a plain space hands to what follows.
        follows = np.flatnonzero(run[:n] & ~begins_text[:n] & (kind != SPACE))
        follows = follows[kind[follows - 1] == SPACE]
        starts[follows - 1] = True
        starts[follows[points[follows - 1] == 32]] = False
        _cut_endings(points, kind, run, begins_text, starts)
        at = np.flatnonzero(starts)
        start, end = place[at[:-1]], place[at[1:]]
        yield Words(first, len(offsets) - 1, data, start, end, np.searchsorted(offsets, start, "right") - 1)


def _cut_endings(points, kind, run, begins_text, starts) -> None:
    """Join a lone apostrophe with the ending after it, and cut behind that."""
    n = len(points)
    lone = np.flatnonzero(starts[:n] & run[:n] & run[1:] & (points == 39))
    lone = lone[lone + 1 < n]
    lone = lone[(kind[lone + 1] == LETTER) & ~begins_text[lone + 1]]
    for ending in ENDINGS:
        fits = lone[lone + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            fits = fits[(points[fits + k] == ord(letter)) & ((k == 1) | ~run[fits + k])]
        starts[fits + 1] = False
        behind = fits + 1 + len(ending)
        inside = behind[behind < n]
        starts[inside[~run[inside]]] = True
