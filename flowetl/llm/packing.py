"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has room for so many tokens, documents and units of attention
cost (the sum of squared lengths). Pieces are placed from the longest down,
each in the open sequence that it leaves with the least room in all three,
measured as a norm; a new one is opened only if none has enough of each.
Equal pieces are placed together, which changes nothing: a sequence that was
the tightest fit is an even tighter one after it took a piece.

Pieces are dealt to tasks at random, in shares of bounded size that each fill
thousands of sequences, so that only a share's last one stays partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.llm.staging import staged
from flowetl.llm.wordids import WordEncoder

SHARE_SEQUENCES = 4096  # that the tokens of one share fill
SHARE_PIECES = 1 << 18


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: (key, piece, start, length, ids_crc32).

    A document is its text's token ids (null: none) and ``end_id``. Only one
    longer than ``capacity`` is cut, into pieces of that length; what is left
    over comes first. ``tokenizer`` is the JSON text of a byte-level tokenizer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for run in encoder.encode(batch.column(1)):
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                ids, bounds = run.ids.astype("<u4"), run.bounds.tolist()
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), run.first):
                    own = np.concatenate([ids[a:b], end])
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)] if len(own) > capacity else [0, len(own)]
                    for piece, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(x)
                        lengths.append(y - x)
                        sums.append(zlib.crc32(own[x:y].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", key)


def best_fit(lengths: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, under a capacity in tokens, documents and attention cost."""
    order = np.argsort(-lengths, kind="stable")
    sizes, counts = np.unique(-lengths, return_counts=True)
    room = np.zeros((1024, 3))  # of every sequence; those with no room for anything more are closed
    opened, tried = 0, np.zeros(0, np.int64)
    target, repeat = [], []
    for size, count in zip((-sizes).tolist(), counts.tolist(), strict=True):
        need = np.array([size, 1, size * size], float)
        if (need > capacity).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacity of an empty sequence")
        fits = tried[(room[tried] >= need).all(axis=1)]
        # The rest of a sequence after it took the piece tells how tight the fit is.
        fits = fits[np.argsort((((room[fits] - need) / capacity) ** 2).sum(axis=1), kind="stable")]
        takes = (room[fits] // need).min(axis=1).astype(np.int64) if len(fits) else np.zeros(0, np.int64)
        used = int(np.searchsorted(np.cumsum(takes), count)) + 1
        fits, takes = fits[:used], takes[:used]
        left = count - int(takes.sum())
        if left < 0:
            takes[-1] += left
        elif left:
            each = int((capacity // need).min())
            new = -(-left // each)
            while opened + new > len(room):
                room = np.concatenate([room, np.zeros_like(room)])
            room[opened:opened + new] = capacity
            fits = np.append(fits, np.arange(opened, opened + new))
            takes = np.append(takes, np.full(new, each))
            takes[-1] -= new * each - left
            tried = np.append(tried, np.arange(opened, opened + new))
            opened += new
        room[fits] -= takes[:, None] * need
        tried = tried[(room[tried, 0] > 0) & (room[tried, 1] > 0) & (room[tried, 2] > 0)]
        target.append(fits)
        repeat.append(takes)
    placed = np.repeat(np.concatenate(target), np.concatenate(repeat))
    by_sequence = np.argsort(placed, kind="stable")
    ends = np.cumsum(lengths[order][by_sequence])
    begins = ends - lengths[order][by_sequence]
    first = np.searchsorted(placed[by_sequence], placed[by_sequence])
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[order] = placed
    offset[order[by_sequence]] = begins - begins[first]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = 2048, documents: int | None = None, attention: int | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces with their places: the columns of :func:`cut_documents`, sequence_id and offset.

    A sequence holds at most ``tokens`` tokens, ``documents`` pieces and an
    ``attention`` cost; by default only tokens bind. Null and empty texts are
    documents of one token, repeated rows are each packed, an empty table
    gives no rows, and other columns are not read.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], float)
    pieces = staged(cut_documents(docs, tokenizer, tokens, key=key, text=text).withColumn("_ticket", F.rand()), "pieces")
    whole = F.col("length") == tokens
    total = pieces.where(~whole).agg(F.count("*").alias("pieces"), F.sum("length").alias("tokens")).first()
    shares = max(1, -(-total.pieces // SHARE_PIECES), -(-(total.tokens or 0) // (tokens * SHARE_SEQUENCES)))
    columns = [c for c in pieces.columns if c != "_ticket"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)

    def pack(share: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=sequence + (share[0] << 32), offset=offset)

    dealt = pieces.where(~whole).withColumn("_share", F.floor(F.col("_ticket") * shares).cast("long"))
    packed = dealt.groupBy("_share").applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    full = pieces.where(whole).select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)
