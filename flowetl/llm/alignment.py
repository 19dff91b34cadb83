"""Links between the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens can be merged like two
sorted lists. One state vector holds a pointer into each list for every
document of a batch, and every step moves all of them at once: it links the
two tokens pointed at, notes a cut where both end, and passes the one that
ends first. Finished documents leave the vector. A long document has several
places in it, one for each stretch of bytes, so it doesn't hold up the rest.

How often two token ids are linked is counted over the whole corpus. The
most frequent pairs, a table of bounded size, are sent to every task; the
others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowetl.llm.staging import staged
from flowetl.llm.wordbytes import gather, text_pieces
from flowetl.llm.wordids import WordEncoder

STRETCH = 1 << 10  # bytes that one place in the state vector covers
FREQUENT_PAIRS = 1 << 20  # in the table that every task gets
_COUNTED = 1 << 21  # pairs whose counts a task sums up before it sends them on


class Vocabulary(NamedTuple):
    """The bytes of every token, end to end: token i is ``data[start[i]:start[i] + size[i]]``."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[gather(self.start[ids], self.size[ids])]


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    size = np.array([len(t) for t in tokens], np.int64)
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_vocabulary(encoder: WordEncoder) -> Vocabulary:
    """Token bytes of a byte-level tokenizer; an entry with other characters stands for its UTF-8 text."""
    known, characters = encoder.vocabulary(), byte_characters()
    tokens = [b""] * (max(known.values(), default=-1) + 1)
    for token, at in known.items():
        tokens[at] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
    return _vocabulary(tokens)


def piece_vocabulary(pieces: SentencePieceProcessor) -> Vocabulary:
    """Token bytes of a sentence-piece model: U+2581 is a space, and <0xHH> one byte."""
    return _vocabulary([bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())])


def merge_tokens(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a, b) of tokens that share bytes, in no order, given where the tokens of each side end.

    Both sides cover the same bytes. ``starts`` are the places, in rising
    order from 0, where the documents and their stretches begin.
    """
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    last_a, last_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    links_a, links_b = [a[:0]], [b[:0]]
    while True:
        going = (a != last_a) | (b != last_b)
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        if not len(a):
            return np.concatenate(links_a), np.concatenate(links_b)
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


def _same_text(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text spell it, byte by byte."""
    spelled = np.append(0, np.cumsum(vocabulary.size[ids]))[bounds]
    same = np.diff(spelled) == np.diff(offsets)
    length = np.diff(offsets)[same]
    found = vocabulary.spell(ids)[gather(spelled[:-1][same], length)] != data[gather(offsets[:-1][same], length)]
    wrong = np.append(0, np.cumsum(found))[np.append(0, np.cumsum(length))]
    same[same] = np.diff(wrong) == 0
    return same


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times).

    Side A are the tokens of a space and the text by a byte-level tokenizer
    (its JSON text), side B those of the text by a sentence-piece model, which
    adds the space. Offsets where tokens of both sides end cut them into
    groups, written ``a1,a2|b1;a3|b2,b3`` and hashed. ``pairs`` are the
    distinct pairs of linked ids, each as ``a * (size of vocabulary B) + b``,
    and ``times`` how many links each has in the document. Null and empty
    texts, and those that a side's tokens don't spell, have no tokens.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((byte_tokenizer, piece_model))
    size_b = SentencePieceProcessor(model_proto=piece_model).get_piece_size()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = WordEncoder(shared.value[0]), SentencePieceProcessor(model_proto=shared.value[1])
        side_a, side_b = byte_level_vocabulary(encoder), piece_vocabulary(pieces)
        marks = [f"{i}{sign}" for i in range(max(len(side_a.size), len(side_b.size))) for sign in ",|;"]
        for batch in batches:
            for first, data, offsets in text_pieces(batch.column(1)):
                texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.copy()), pa.py_buffer(data)])
                yield _aligned(batch.column(0).slice(first, len(texts)), texts, data, offsets, encoder, pieces, side_a, side_b, size_b, marks)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.concat(F.lit(" "), F.nullif(F.col(text).cast("string"), F.lit(""))).alias("text"))
    return rows.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                  "pairs array<long>, times array<int>").withColumnRenamed("id", key)


def _aligned(ids: pa.Array, texts: pa.Array, data: np.ndarray, offsets: np.ndarray, encoder: WordEncoder, pieces: SentencePieceProcessor,
             side_a: Vocabulary, side_b: Vocabulary, size_b: int, marks: list[str]) -> pa.RecordBatch:
    runs = list(encoder.encode(texts))
    a = np.concatenate([r.ids for r in runs])
    bounds_a = np.append(0, np.cumsum(np.concatenate([np.diff(r.bounds) for r in runs])))
    lists = pieces.encode([t[1:] for t in texts.to_pylist()], num_threads=1)
    bounds_b = np.append(0, np.cumsum([len(x) for x in lists]))
    b = np.fromiter((i for x in lists for i in x), np.int64, bounds_b[-1])
    good = (np.diff(offsets) > 0) & _same_text(side_a, a, bounds_a, data, offsets) & _same_text(side_b, b, bounds_b, data, offsets)
    # Of the texts that both sides spell, all tokens in a row.
    n_a, n_b = np.diff(bounds_a) * good, np.diff(bounds_b) * good
    a, b = a[gather(bounds_a[:-1], n_a)].astype(np.int64), b[gather(bounds_b[:-1], n_b)]
    ends_a, ends_b = np.cumsum(side_a.size[a]), np.cumsum(side_b.size[b])
    last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
    begins = np.append(0, np.cumsum(np.diff(offsets) * good))
    starts = np.unique(np.concatenate([begins[:-1], np.arange(0, begins[-1], STRETCH)]))
    linked_a, linked_b = merge_tokens(ends_a, ends_b, starts[starts < begins[-1]])
    # Groups end where tokens of both sides do.
    cut_a, cut_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    order = np.empty(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
    order[place_a], order[place_b] = 3 * a + cut_a, 3 * b + 2 * cut_b
    written = list(map(marks.__getitem__, order.tolist()))
    ends = (last_a + last_b).tolist()
    digests = [hashlib.sha256("".join(written[e - n:e])[:-1].encode()).hexdigest() if n else "" for e, n in zip(ends, (n_a + n_b).tolist(), strict=True)]
    groups = np.append(0, np.cumsum(cut_a))
    # Distinct pairs of each document, in its order.
    owner = np.searchsorted(last_a, linked_a, "right")
    pair = a[linked_a] * size_b + b[linked_b]
    by = np.lexsort((pair, owner))
    owner, pair = owner[by], pair[by]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(pair))).astype(np.int32)
    lists_at = pa.array(np.searchsorted(owner[at], np.arange(len(n_a) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_a), pa.array(n_b), pa.array(groups[last_a] - groups[last_a - n_a]), pa.array(np.bincount(owner, minlength=len(n_a))),
         pa.array(digests, pa.string()), pa.ListArray.from_arrays(lists_at, pa.array(pair[at])), pa.ListArray.from_arrays(lists_at, pa.array(times))],
        ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, documents) summed up over many documents at a time."""
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        pair, documents = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(documents)], ["pair", "documents"])

    for batch in batches:
        waiting.append(np.asarray(batch.column(0).flatten()))
        size += len(waiting[-1])
        if size > _COUNTED:
            yield counted()
            waiting, size = [], 0
    if size:
        yield counted()


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best): in how many documents each pair is linked, and whether no pair of its A id is in more."""
    counts = staged(aligned.select("pairs").mapInArrow(_count_pairs, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents")).withColumn("a", F.floor(F.col("pair") / size_b)), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of pairs and times.

    count_sum adds up, over a document's links, in how many documents their
    pair of ids is linked. n_best counts links whose pair is the most frequent
    of its A id, ties included.
    """
    spark = aligned.sparkSession
    counts = staged(link_counts(aligned, size_b), "link_counts")
    # Pairs by the power of two that their count reaches: the most frequent ones that fit the table.
    levels = {r.level: r["count"] for r in counts.groupBy(F.length(F.bin("documents")).alias("level")).count().collect()}
    lowest, room = 65, FREQUENT_PAIRS
    for level in sorted(levels, reverse=True):
        room -= levels[level]
        if room < 0:
            break
        lowest = level
    frequent = F.length(F.bin("documents")) >= lowest
    table = counts.where(frequent).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(np.asarray(table[c].combine_chunks().cast(pa.int64())) for c in ("pair", "documents", "best")))
    kept = ["_row", *[c for c in aligned.columns if c not in ("pairs", "times", "_row")]]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, documents, best = shared.value
        for batch in batches:
            lists, times = batch.column(len(kept)), np.asarray(batch.column(len(kept) + 1).flatten()).astype(np.int64)
            found = np.asarray(lists.flatten())
            at = np.minimum(np.searchsorted(pair, found), max(0, len(pair) - 1))
            known = pair[at] == found if len(pair) else np.zeros(len(found), bool)
            ends = np.cumsum(np.asarray(lists.value_lengths()))
            begins = np.append(0, ends[:-1])
            sums = []
            for value in (best, documents):
                done = np.append(0, np.cumsum(np.where(known, value[at] if len(pair) else 0, 0) * times))
                sums.append(pa.array(done[ends] - done[begins]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *sums], [*kept, "n_best", "count_sum"])

    scored = aligned.select(*kept, "pairs", "times").mapInArrow(add_up, f"{fields}, n_best long, count_sum long")
    if lowest > min(levels, default=65):
        links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), "link.times")
        rest = links.join(counts.where(~frequent), "pair").groupBy("_row").agg(
            F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_count"))
        scored = scored.join(rest, "_row", "left").select(
            *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"))
    return scored.drop("_row")


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, groups and links of two tokenizers, and how common its links are in all of ``docs``.

    See :func:`align_documents` and :func:`score_links`. Repeated rows each
    count as a document and get a row; other columns are not read.
    """
    size_b = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    aligned = align_documents(docs, byte_tokenizer, piece_model, key, text)
    return score_links(staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned"), size_b)
