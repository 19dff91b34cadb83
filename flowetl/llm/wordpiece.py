"""Token counts by greedy longest-match word pieces, in time linear in the text.

The vocabulary becomes a trie with failure links. Each node knows how many
pieces are complete when matching falls back from it, so a word's piece
count comes from one pass over its bytes, without building any piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.llm.wordbytes import Words, word_hashes, words_of

MEMO_WORDS = 300_000  # piece counts that a task remembers at most


class PieceCounter:
    """Counts the longest-match pieces of words over a fixed vocabulary.

    ``marker`` stands before every word, as vocabularies mark word starts.
    """

    def __init__(self, pieces: Iterable[bytes], marker: bytes = b" "):
        self.marker = marker
        self.next: dict[int, int] = {}  # node * 256 + byte: child
        children: list[list[tuple[int, int]]] = [[]]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self.next.get(node << 8 | byte)
                if child is None:
                    child = self.next[node << 8 | byte] = len(children)
                    children[node].append((byte, child))
                    children.append([])
                    whole.append(False)
                node = child
            whole[node] = node > 0
        # back: where matching goes on after a mismatch (-1: nowhere); done: pieces completed by going there.
        self.back, self.done = [-1] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in children[node]:
                queue.append(child)
                if whole[child]:
                    self.back[child], self.done[child] = 0, 1
                    continue
                at, done = self.back[node], self.done[node]
                while at >= 0 and (target := self.next.get(at << 8 | byte)) is None:
                    done += self.done[at]
                    at = self.back[at]
                if at >= 0:
                    self.back[child], self.done[child] = target, done

    def count(self, word: bytes) -> int:
        """Number of pieces, or 0 for a word that the vocabulary cannot spell."""
        follow, back, done = self.next, self.back, self.done
        node = pieces = 0
        for byte in self.marker + word:
            while (child := follow.get(node << 8 | byte)) is None:
                pieces += done[node]
                node = back[node]
                if node < 0:
                    return 0
            node = child
        while node:
            pieces += done[node]
            node = back[node]
            if node < 0:
                return 0
        return pieces


def _piece_counts(words: Words, counter: PieceCounter, memo: dict[int, int]) -> np.ndarray:
    """Pieces of every word; each distinct word is matched once while the memo lasts."""
    hashes, first, inverse = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    counts = list(map(memo.get, hashes.tolist()))
    body = words.data.tobytes()
    for i, known in enumerate(counts):
        if known is None:
            at = first[i]
            counts[i] = memo[int(hashes[i])] = counter.count(body[words.start[at]:words.end[at]])
    if len(memo) > MEMO_WORDS:
        memo.clear()
    return np.array(counts, np.int64)[inverse]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], key: str = "doc_id", text: str = "text",
                 marker: bytes = b" ") -> DataFrame:
    """One row per document: key, n_words, n_tokens, n_unknown_words.

    Words are runs without ASCII white space. ``n_tokens`` adds up the pieces
    that greedy longest-match splits each word into; a word that the
    vocabulary cannot spell counts as one token and as unknown. Null and
    empty texts have 0 of each. Repeated rows each get a row; other columns
    are not read. Nothing is shuffled.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces, marker))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[int, int] = {}
        for batch in batches:
            totals = np.zeros((3, batch.num_rows), np.int64)
            for words in words_of(batch.column(1)):
                found = _piece_counts(words, counter.value, memo)
                rows = slice(words.first, words.first + words.n_texts)
                for total, weight in zip(totals, (np.ones_like(found), np.maximum(found, 1), found == 0), strict=True):
                    total[rows] = np.bincount(words.text, weight, words.n_texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals)],
                                             [batch.schema.names[0], "n_words", "n_tokens", "n_unknown_words"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(
        count, f"`{key}` {kind}, n_words long, n_tokens long, n_unknown_words long")
