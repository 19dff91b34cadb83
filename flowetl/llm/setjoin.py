"""Near-duplicate texts: a similarity join of word 5-gram sets by chosen paths.

Every set is sketched by min-wise tokens, which two sets share as often as
their Jaccard similarity says. A run splits the sets into buckets by tokens
that a shared random choice picks; buckets that are still large are split
again, small ones are compared by brute force. Runs repeat until a pair at
the threshold is found with the target recall. Candidates are then verified
on the exact sets.

Large groups of near copies are never expanded into pairs: a bucket links
its members to one of them, and exact comparisons send on counts and a
spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.llm.components import connected_components
from flowetl.llm.staging import staged
from flowetl.llm.wordbytes import Words, mix, powers, shingle_hashes, word_hashes, words_of
from flowetl.operators.joins import join_small

SHINGLE = 5  # words
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 64  # of a sketch
SLACK = 0.15  # sketches estimate similarity with a deviation of 0.05
COVERED = 0.9  # so close to a bucket's centre that the centre stands for it
BUCKET = 32  # sets that are compared by brute force
DEPTH = 6  # splits after which a bucket is one candidate group
TILE = 1024  # texts compared with as many others in one piece of work
COLUMNS = 2048  # shingles that are counted at a time
PACK_ROWS = 20_000  # small buckets that are compared together
_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for(recall: float, depth: int = 2) -> int:
    """Runs that find a pair at the threshold with probability ``recall``.

    A pair stays together for one split with probability 1 - 1/e, and for
    one more with 1 - exp(-p) if it did so with p before.
    """
    p = 1.0
    for _ in range(depth):
        p = 1 - exp(-p)
    return ceil(log(1 - recall) / log(1 - p))


def _text_ids(words: Words) -> np.ndarray:
    """A 63-bit id of each text's words in order; -1 without words."""
    ids = np.full(words.n_texts, -1, np.int64)
    bounds = words.bounds()
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        place = np.arange(len(words.text)) - bounds[words.text]
        h = word_hashes(words) * powers("base", int(place.max()) + 2)[place + 1]
        ids[some] = (mix(np.add.reduceat(h, bounds[some])) >> np.uint64(1)).astype(np.int64)
    return ids


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sketches = np.full(batch.num_rows, -1, np.int64), np.zeros((batch.num_rows, TOKENS), np.uint32)
        for words in words_of(batch.column(1), lower=True):
            rows = slice(words.first, words.first + words.n_texts)
            ids[rows] = _text_ids(words)
            shingles, text = shingle_hashes(words, SHINGLE)
            if len(text):
                begins = np.flatnonzero(np.diff(text, prepend=-1))
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, begins)
                    sketches[words.first + text[begins], k] = (least >> np.uint64(32)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids), pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * TOKENS), batch.num_rows, [None, pa.py_buffer(sketches.tobytes())]).cast(pa.binary())],
            ["id", "text_id", "sketch"])


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), TOKENS)


def _split(runs: int):
    """The function that moves each (path, text) to the longer paths that its tokens choose."""
    chance = np.uint64(int(2**64 / (SIMILARITY * TOKENS)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketch = batch.column("text_id").to_numpy(zero_copy_only=False), _tokens(batch.column("sketch"))
            tokens = mix(sketch.astype(np.uint64) * np.uint64(TOKENS) + np.arange(TOKENS, dtype=np.uint64))
            starts = ([np.full(len(ids), run, np.int64) for run in range(1, runs + 1)] if runs
                      else [batch.column("path").to_numpy(zero_copy_only=False)])
            for path in starts:
                drawn = mix(tokens ^ mix(path.astype(np.uint64))[:, None])
                row, token = np.nonzero(drawn < chance)
                longer = mix(drawn[row, token]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(longer), pa.array(ids[row])], ["path", "text_id"])

    return split


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that links a[i]-b[i] connect them to."""
    low = np.arange(n)
    while len(a):
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            break
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
    return low


def _brute_force(table: pa.Table) -> pa.Table:
    """Candidate links inside many small buckets, as a forest."""
    table = table.sort_by("path")
    path, ids = table["path"].to_numpy(), table["text_id"].to_numpy()
    sketch = _tokens(table["sketch"].combine_chunks())
    a, b = [], []
    for step in range(1, BUCKET):
        first = np.flatnonzero(path[step:] == path[:-step])
        if not len(first):
            break
        close = (sketch[first] == sketch[first + step]).mean(1) >= SIMILARITY - SLACK
        a.append(first[close])
        b.append(first[close] + step)
    low = _forest(len(ids), np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int))
    linked = low != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[low[linked]]})


def candidate_links(texts: DataFrame, recall: float = RECALL) -> DataFrame:
    """(a, b): links that connect every two similar rows of ``texts`` (text_id, sketch), and some others."""
    keys = staged(texts.mapInArrow(_split(runs_for(recall)), "path long, text_id long"), "paths")
    found = []
    for depth in range(1, DEPTH + 1):
        sizes = keys.groupBy("path").agg(F.count("*").alias("size"), F.min("text_id").alias("centre")).where("size > 1")
        members = keys.join(staged(sizes, "buckets"), "path")
        small = members.where(F.col("size") <= BUCKET).join(texts, "text_id")
        packs = F.pmod("path", F.lit(max(8, keys.count() // PACK_ROWS))).alias("pack")
        found.append(staged(small.select(packs, "path", "text_id", "sketch").groupBy("pack").applyInArrow(
            lambda table: _brute_force(table), "a long, b long").distinct(), "links"))
        large = members.where(F.col("size") > BUCKET)
        if large.isEmpty():
            break
        if depth == DEPTH:
            found.append(large.select(F.col("text_id").alias("a"), F.col("centre").alias("b")))
            break
        # Compare each member of a large bucket with its centre only, and split what the centre can't stand for.
        centres = large.select("centre").distinct().join(texts.withColumnRenamed("text_id", "centre"), "centre").select(
            "centre", F.col("sketch").alias("centre_sketch"))
        compared = staged(large.join(texts, "text_id").join(centres, "centre").mapInArrow(
            _with_similarity, "path long, text_id long, centre long, sketch binary, similarity double"), "centres")
        found.append(compared.where(F.col("similarity") >= SIMILARITY - SLACK).select("text_id", "centre").distinct())
        rest = compared.where((F.col("similarity") < COVERED) | (F.col("text_id") == F.col("centre")))
        keys = staged(rest.select("path", "text_id", "sketch").mapInArrow(_split(0), "path long, text_id long"), "paths")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _with_similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = (_tokens(batch.column("sketch")) == _tokens(batch.column("centre_sketch"))).mean(1)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("path", "text_id", "centre", "sketch")), pa.array(alike)],
            ["path", "text_id", "centre", "sketch", "similarity"])


def _exact_links(table: pa.Table) -> pa.Table:
    """Links between the texts of each group, by exact similarity: their number for each text, and a forest."""
    out = []
    table = table.sort_by("component")
    component = table["component"].to_numpy()
    for begin, end in zip(*_runs(component), strict=True):
        part = table.slice(begin, end - begin)
        across = part["left"][0].as_py() != part["right"][0].as_py()
        ids, a, b = _compare(part["text_id"].to_numpy(), part["text"].combine_chunks(),
                             part["side"].to_numpy() == part["left"][0].as_py(), across)
        low = _forest(len(ids), a, b)
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        some = links > 0
        out.append(pa.table({"text_id": ids[some], "low": ids[low[some]], "links": links[some]}))
    return pa.concat_tables(out)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return begins, np.append(begins[1:], len(sorted_values))


def _compare(expected: np.ndarray, column: pa.Array, on_left: np.ndarray, across: bool):
    """Ids of the texts, and pairs of them (as positions) at or over the threshold; ``across``: left with right only."""
    ids, hashes, owners = np.full(len(column), -1, np.int64), [], []
    for words in words_of(column, lower=True):
        ids[words.first:words.first + words.n_texts] = _text_ids(words)
        h, text = shingle_hashes(words, SHINGLE)
        hashes.append(h)
        owners.append(text + words.first)
    first = np.unique(np.where(ids == expected, ids, -1), return_index=True)[1]
    first = first[ids[first] == expected[first]]  # a repeated key may have brought another text along
    place = np.full(len(column), -1)
    place[first] = np.arange(len(first))
    value, owner = _distinct(np.unique(np.concatenate(hashes), return_inverse=True)[1], place[np.concatenate(owners)])
    size = np.bincount(owner, minlength=len(first)).astype(np.float32)
    shared = np.bincount(value)[value] > 1
    columns, members = np.unique(value[shared], return_inverse=True)[1], owner[shared]
    left = np.flatnonzero(on_left[first]) if across else np.arange(len(first))
    right = np.flatnonzero(~on_left[first]) if across else left
    both = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
        begin, end = np.searchsorted(columns, [at, at + COLUMNS])
        has = np.zeros((len(first), COLUMNS), np.float32)
        has[members[begin:end], columns[begin:end] - at] = 1
        both += has[left] @ has[right].T
    alike = both >= SIMILARITY * (size[left][:, None] + size[right] - both) - 1e-3
    a, b = np.nonzero(alike if across else np.triu(alike, 1))
    return ids[first], left[a], right[b]


def _distinct(value: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each (value, owner) once, owners of -1 left out, sorted by value."""
    span = int(owner.max(initial=0)) + 2
    pairs = np.unique(value[owner >= 0] * span + owner[owner >= 0])
    return np.stack([pairs // span, pairs % span])


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, class_id, n_copies, n_links).

    Two texts are linked when the Jaccard similarity of their sets of five
    consecutive words (case ignored) is 0.8 or more; a text of fewer
    words is one such run. Documents belong to one class when links or equal
    words connect them; ``class_id`` is the smallest key in it.
    ``n_copies`` counts the documents with the same words, ``n_links`` the
    different texts that this one is linked to.

    Null, empty and blank texts link to nothing. Repeated rows are copies of
    each other. Texts that only rows with a null key hold are compared for equality alone.
    Texts are told apart by 63-bit hashes; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    sketched = staged(rows.mapInArrow(_sketches, f"id {kind}, text_id long, sketch binary"), "sketches")
    worded = sketched.where("text_id >= 0")
    copies = staged(worded.groupBy("text_id").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_copies"), F.min("sketch").alias("sketch")), "texts")
    groups = staged(connected_components(candidate_links(copies.select("text_id", "sketch"))), "groups")

    counted = groups.groupBy("component").agg(F.count("*").alias("texts"))
    blocks = F.ceil(F.col("texts") / TILE).cast("int")
    members = (groups.withColumnRenamed("id", "text_id").join(counted, "component")
               .join(copies.select("text_id", "first_id"), "text_id")
               .withColumn("side", F.pmod(F.xxhash64("text_id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("first_id", "text_id", "component", "side", F.least("side", "other").alias("left"),
                       F.greatest("side", "other").alias("right"), (blocks == 1).alias("whole")))
    members = staged(members, "members")
    packs = F.lit(max(8, members.count() // TILE))
    spread = F.when(F.col("whole"), F.pmod("component", packs)).otherwise(F.col("component"))  # small groups share a task
    tiles = join_small(rows.withColumnRenamed("id", "first_id"), members, "first_id").select(
        spread.alias("pack"), "left", "right", "component", "text_id", "side", "text")
    linked = staged(tiles.groupBy("pack", "left", "right").applyInArrow(
        lambda table: _exact_links(table), "text_id long, low long, links long"), "exact_links")

    classes = connected_components(linked.select(F.col("text_id").alias("a"), F.col("low").alias("b")))
    links = linked.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    texts = (copies.select("text_id", "first_id", "n_copies")
             .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").join(links, "text_id", "left")
             .withColumn("component", F.coalesce("component", "text_id")))
    names = texts.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = texts.join(names, "component").select("text_id", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketched.select("id", "text_id").join(named, "text_id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))

