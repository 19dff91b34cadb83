"""Token ids of whole text columns by a byte-level tokenizer, which encodes each distinct word once per task.

Such tokenizers never join bytes of two pre-tokens, so the ids of a text are
those of its pre-tokens in a row. Common words make up most of any text;
their ids are remembered and looked up for a whole column at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flowetl.llm.pretokens import pretokens_of
from flowetl.llm.wordbytes import gather, word_hashes

REMEMBERED = 1 << 20  # words; beyond that the memory starts afresh
SLOT_BITS = 21  # of a word's hash say where it is looked up; of two words with the same slot the later one is remembered


class TokenRun(NamedTuple):
    """Token ids of consecutive texts: ``ids[bounds[t]:bounds[t + 1]]`` are those of text t, in row ``first + t``."""

    first: int
    data: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class WordEncoder:
    """A tokenizer (its file's JSON text) with a memory of the words met so far; special tokens are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self.vocabulary()
        self._width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # of each token in bytes: its file writes one character for each
        self._width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def vocabulary(self) -> dict[str, int]:
        """Every token as its file writes it, with its id."""
        return self._tokenizer.get_vocab(with_added_tokens=True)

    def _forget(self) -> None:
        self._held, self._word = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self._held[0] = ~np.uint64(0)  # which belongs to the last slot, so no word is found in an empty memory
        self._start, self._size, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encoded(self, words: list[str], width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of so many bytes, one word after the other, and how many each has."""
        ids = np.array(self._tokenizer.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, np.int32)
        ends, word_ends = np.cumsum(self._width[ids]), np.cumsum(width)
        until = np.searchsorted(ends, word_ends, "right")
        if len(ids) and np.array_equal(ends[until - 1], word_ends):
            return ids, np.diff(until, prepend=0)
        # A vocabulary without some of the bytes leaves them out.
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def _learn(self, hashes: np.ndarray, words: list[str], width: np.ndarray) -> np.ndarray:
        """Encode words that are new, given with their hashes in rising order and their bytes; returns their numbers."""
        ids, size = self._encoded(words, width)
        number = len(self._size) + np.arange(len(words), dtype=np.int32)
        slot = _slots(hashes)
        last = np.append(slot[1:] != slot[:-1], True)
        self._held[slot[last]], self._word[slot[last]] = hashes[last], number[last]
        self._start = np.append(self._start, len(self._ids) + np.cumsum(size) - size)
        self._size = np.append(self._size, size)
        self._ids = np.append(self._ids, ids)
        return number

    def encode(self, column: pa.Array) -> Iterator[TokenRun]:
        """The ids of a text column, a few megabytes of whole texts at a time; null counts as empty."""
        for words in pretokens_of(column):
            hashes = word_hashes(words)
            if len(self._size) > REMEMBERED:
                self._forget()
            slot = _slots(hashes)
            word = self._word[slot]
            missing = np.flatnonzero(self._held[slot] != hashes)
            if len(missing):
                new, first, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
                body, start, end = words.data.tobytes(), words.start[missing[first]], words.end[missing[first]]
                learned = self._learn(new, [body[a:b].decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)], end - start)
                word[missing] = learned[place]
            size = self._size[word]
            ids = self._ids[gather(self._start[word], size)]
            yield TokenRun(words.first, words.data, ids, np.append(0, np.cumsum(size))[words.bounds()])
