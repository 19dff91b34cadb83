"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

Texts are exploded into pre-tokens with their positions. Equal pre-tokens
meet in one task, which encodes them once; their ids go back to the
documents and are put together by position. The most frequent words, which
make up most of any text, are encoded before that and sent to every task as
a table of fixed size, so only rarer words are shuffled. Decoding joins the
ids with the table of token bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.llm.pretokens import pretokens_of
from flowetl.llm.wordbytes import Words, span_hashes, text_pieces, word_hashes

FREQUENT_WORDS = 1 << 19  # in the table that every task gets
SAMPLE_ROWS = 40_000  # documents that frequent words are looked for in, about; this affects speed alone
MEMO_WORDS = 300_000
BLOCK_WORDS = 1 << 14
_SLOTS = 22  # bits


class Slots(NamedTuple):
    """Where frequent words are looked up; those whose slot another word has are kept in order of their hashes."""

    table: np.ndarray
    others: np.ndarray
    numbers: np.ndarray


class TokenBytes(NamedTuple):
    """The bytes of every token, end to end; a length of -1 marks an unknown id, as the last one is."""

    length: np.ndarray
    start: np.ndarray
    body: np.ndarray


class Frequent(NamedTuple):
    """Hashes of frequent words, most frequent first, and the token ids of each."""

    hashes: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    def slots(self) -> Slots:
        """Word number by the upper bits of the hash; of words with equal bits the most frequent has the slot."""
        table = np.full(1 << _SLOTS, -1, np.int32)
        at = (self.hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)
        table[at[::-1]] = np.arange(len(self.hashes))[::-1]
        others = np.flatnonzero(table[at] != np.arange(len(at)))
        others = others[np.argsort(self.hashes[others])]
        return Slots(table, self.hashes[others], others)

    def find(self, slots: Slots, hashes: np.ndarray) -> np.ndarray:
        """Word numbers, -1 for words that are not in the table."""
        found = slots.table[(hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)]
        if not len(self.hashes):
            return found
        found = np.where(self.hashes[found] == hashes, found, -1)
        if len(slots.others):
            missing = np.flatnonzero(found < 0)
            at = np.minimum(np.searchsorted(slots.others, hashes[missing]), len(slots.others) - 1)
            same = slots.others[at] == hashes[missing]
            found[missing[same]] = slots.numbers[at[same]]
        return found


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoding that takes every text as one pre-token."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def _unit(ranks: dict[bytes, int]) -> str:
    """The shortest number type that holds every token id."""
    return "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    body = words.data.tobytes()
    return pa.array([body[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)], pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in pretokens_of(batch.column(0)):
            _, first, count = np.unique(word_hashes(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_spelled(words, first), pa.array(count)], ["word", "n"])


def frequent_words(texts: DataFrame, ranks: dict[bytes, int]) -> Frequent:
    """The most frequent pre-tokens of a sample of ``texts`` (one column), with their token ids."""
    share = min(1.0, SAMPLE_ROWS / max(1, texts.count()))
    found = (texts.sample(share, seed=1).mapInArrow(_count_words, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow())
    words = found["word"].combine_chunks()
    encode = _encoder(ranks).encode_ordinary
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(words), BLOCK_WORDS):  # a block at a time, as Python's lists take far more memory than the arrays
        found = [encode(w) for w in words.slice(at, BLOCK_WORDS).to_pylist()]
        sizes.append(np.array([len(i) for i in found], np.int64))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32, sizes[-1].sum()))
    hashes = [span_hashes(data, offsets[:-1], offsets[1:]) for _, data, offsets in text_pieces(words)]
    return Frequent(np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate(ids), np.cumsum(np.concatenate(sizes)))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """One row per document: (key, ids), the token ids of its whole text as array<int>.

    With ``decode``, a column ``decoded`` follows, as :func:`decode_ids` adds
    it, without a second Python process per task. Null and empty texts have
    no ids. Special tokens are ordinary text.
    Repeated rows each get a row; other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    frequent = context.broadcast(frequent_words(rows.select("text"), ranks))
    shared_ranks = context.broadcast(ranks)
    spelling = context.broadcast(token_bytes(ranks)) if decode else None
    rows = rows.select("id", F.xxhash64("id", "text").alias("row"), F.hash("id", "text").alias("row2"), "text")

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as numbers of frequent words, 0 for a rarer one."""
        slots, press = frequent.value.slots(), zstandard.ZstdCompressor(1)
        for batch in batches:
            for words in pretokens_of(batch.column(3)):
                found = (frequent.value.find(slots, word_hashes(words)) + 1).astype("<u4").view(np.uint8).reshape(-1, 4)
                bounds = words.bounds()
                # Byte by byte, as upper bytes repeat and so need little room.
                packed = [press.compress(found[a:b, :3].T.tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                own = batch.slice(words.first, words.n_texts)
                yield pa.RecordBatch.from_arrays([*own.columns[:3], pa.array(packed, pa.binary())], ["id", "row", "row2", "numbers"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other words, with their positions."""
        slots = frequent.value.slots()
        for batch in batches:
            for words in pretokens_of(batch.column(2)):
                at = np.flatnonzero(frequent.value.find(slots, word_hashes(words)) < 0)
                own = pa.array(words.text[at] + words.first)
                position = (at - words.bounds()[words.text[at]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(position),
                                                  _spelled(words, at)], ["row", "row2", "position", "word"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Position and token ids of each word; all places of a word are in one task, which encodes it once."""
        encoder, memo, unit = _encoder(shared_ranks.value), {}, _unit(shared_ranks.value)
        for batch in batches:
            out = []
            for position, word in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                ids = memo.get(word)
                if ids is None:
                    ids = memo[word] = np.array(encoder.encode_ordinary(word), unit).tobytes()
                out.append(position.to_bytes(4, "little") + ids)
            if len(memo) > MEMO_WORDS:
                memo.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.binary())], ["row", "row2", "placed"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = _unit(shared_ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = pa.ListArray.from_arrays(*_assembled(part.column(1), part.column(2), frequent.value, unit))
                decoded = {"decoded": _decoded(lists, spelling.value)} if decode else {}
                yield pa.RecordBatch.from_pydict({"id": part.column(0), "ids": lists, **decoded})

    kind = docs.schema[key].dataType.simpleString()
    words = rows.select("row", "row2", "text").mapInArrow(rare, "row long, row2 int, position int, word string")
    placed = words.repartition("word").mapInArrow(encode, "row long, row2 int, placed binary")
    lists = placed.groupBy("row", "row2").agg(F.collect_list("placed").alias("rare"))
    whole = rows.mapInArrow(numbers, f"id {kind}, row long, row2 int, numbers binary").join(lists, ["row", "row2"], "left")
    return whole.select("id", "numbers", "rare").mapInArrow(
        assemble, f"id {kind}, ids array<int>" + (", decoded binary" if decode else "")).withColumnRenamed("id", key)


def _assembled(numbers: pa.Array, rare: pa.Array, frequent: Frequent, unit: str) -> tuple[pa.Array, pa.Array]:
    """Offsets and ids of the token lists of some documents."""
    open_up = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(open_up(x), np.uint8).reshape(3, -1) for x in numbers.to_pylist()]
    size = np.array([p.shape[1] for p in planes])
    low, middle, high = np.concatenate(planes, 1).astype(np.int64)
    word = (low | middle << 8 | high << 16) - 1
    first = np.cumsum(size) - size
    # Ids of the rare words follow those of the frequent ones in one long table.
    placed = rare.flatten().to_pylist()
    owner = np.repeat(np.arange(len(rare)), np.asarray(rare.value_lengths().fill_null(0)))
    position = np.frombuffer(b"".join(x[:4] for x in placed), "<u4").astype(np.int64)
    ids = np.frombuffer(b"".join(x[4:] for x in placed), unit).astype(np.int32)
    lengths = (np.array([len(x) for x in placed], np.int64) - 4) // np.dtype(unit).itemsize
    word[first[owner] + position] = len(frequent.hashes) + np.arange(len(lengths))
    table = np.concatenate([frequent.ids, ids])
    starts = np.append(frequent.bounds[:-1], len(frequent.ids) + np.cumsum(lengths) - lengths)
    counts = np.append(np.diff(frequent.bounds), lengths)[word]
    done = np.cumsum(counts)
    picked = np.arange(done[-1] if len(done) else 0) + np.repeat(starts[word] - (done - counts), counts)
    offsets = np.append(0, np.append(0, done)[np.cumsum(size)])
    return pa.array(offsets, pa.int32()), pa.array(table[picked], pa.int32())


def token_bytes(ranks: dict[bytes, int]) -> TokenBytes:
    by_id = sorted((rank, token) for token, rank in ranks.items())
    length = np.full((by_id[-1][0] if by_id else -1) + 2, -1, np.int64)
    length[[r for r, _ in by_id]] = [len(t) for _, t in by_id]
    return TokenBytes(length, np.cumsum(np.maximum(length, 0)) - np.maximum(length, 0), np.frombuffer(b"".join(t for _, t in by_id), np.uint8))


def _decoded(lists: pa.Array, table: TokenBytes) -> pa.Array:
    """The bytes of each list of token ids."""
    unknown = len(table.length) - 1
    token = np.asarray(lists.flatten().fill_null(-1)).astype(np.int64)
    token[(token < 0) | (token > unknown)] = unknown
    bytes_of = np.maximum(table.length[token], 0)
    done = np.cumsum(bytes_of)
    picked = np.arange(done[-1] if len(done) else 0) + np.repeat(table.start[token] - (done - bytes_of), bytes_of)
    text, ends = table.body[picked].tobytes(), np.append(0, done)
    size = np.asarray(lists.value_lengths().fill_null(0))
    last = np.cumsum(size)
    wrong = np.append(0, np.cumsum(table.length[token] < 0))
    return pa.array([text[ends[b - n]:ends[b]] if known and wrong[b - n] == wrong[b] else None
                     for b, n, known in zip(last.tolist(), size.tolist(), lists.is_valid().to_pylist(), strict=True)], pa.binary())


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` plus ``decoded``: the bytes of its token ids, joined with the table of token bytes.

    An empty list gives no bytes; a null list, or one with a null or unknown
    id, gives null. An existing column ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))
    columns = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(part.column(columns.index(ids)), shared.value)], [*columns, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*columns).schema)
    return encoded.select(*columns).mapInArrow(decode, f"{schema}, decoded binary")
