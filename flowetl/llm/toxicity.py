"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A passage is the bag of its character n-grams (of bytes, word ends
included). Their embeddings are averaged and classified; embeddings and
classifier are trained together. An unseen misspelling or inflection shares
most n-grams, and so most of its vector, with forms seen in training. A
document is as toxic as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowetl.llm.wordbytes import SPACE, text_pieces

GRAMS = (4, 5, 6)  # bytes
HASH_BITS = 18  # n-grams share 2**HASH_BITS embeddings
DIMENSIONS = 8
PASSAGE_BYTES = 128  # least length of a passage; it ends with a word
TRAIN_ROWS = 1_500  # labelled documents of each class that the model is fitted on, at most
CALIBRATED = 5  # one in so many of these documents sets the threshold instead
CLEAN_WEIGHT = 5  # a clean document called toxic counts as so many toxic ones missed
EPOCHS = 8
WARM_EPOCHS = 2  # in which every passage of a toxic document counts as toxic
BATCH_TEXTS = 64
RATE = 0.5


class Bags(NamedTuple):
    """N-grams of consecutive texts by position, cut into passages."""

    grams: list[tuple[np.ndarray, np.ndarray]]  # for each length: whether a gram starts here, and its bucket
    start: np.ndarray  # position where each passage starts
    text: np.ndarray  # row of each passage


def bags_of(column: pa.Array) -> Iterator[Bags]:
    """The passages of every text; a text without words has none."""
    text = pc.fill_null(column.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(text, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    for first, raw, offsets in text_pieces(ended, lower=True):
        n = len(raw)
        data = np.full(n + 1 + max(GRAMS), 32, np.uint32)
        data[1:n + 1] = np.where(SPACE[raw], 32, raw)
        spaces = np.cumsum(data == 32, dtype=np.int32)
        rolled, factor, grams = np.zeros(n, np.uint32), 1, []
        for k in range(max(GRAMS)):
            rolled += data[k:k + n] * np.uint32(factor)
            factor = factor * 0x01000193 % (1 << 32)
            if k + 1 in GRAMS:
                bucket = ((rolled ^ np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
                grams.append((spaces[k - 1:k - 1 + n] == spaces[:n], bucket.astype(np.int32)))
        begins = np.flatnonzero((data[:n] == 32) & (data[1:n + 1] != 32))  # the space before each word
        rows = np.searchsorted(offsets, begins, "right") - 1
        block = (begins - offsets[rows]) // PASSAGE_BYTES
        new = np.ones(len(begins), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (block[1:] != block[:-1])
        yield Bags(grams, begins[new], rows[new] + first)


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # of each n-gram bucket: its embedding times the classifier
    scale: float
    shift: float

    def passage_logits(self, bags: Bags) -> np.ndarray:
        if not len(bags.start):
            return np.zeros(0)
        total = np.zeros(len(bags.grams[0][0]), np.float32)
        count = np.zeros(len(total), np.int32)
        for here, bucket in bags.grams:
            total += np.where(here, self.weights[bucket], np.float32(0))
            count += here
        return np.add.reduceat(total, bags.start, dtype=np.float64) / np.maximum(np.add.reduceat(count, bags.start), 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """0 to 1 for every text: that of its most toxic passage. A text without words has the lowest score."""
        top = np.full(len(column), -np.inf)
        for bags in bags_of(column):
            np.maximum.at(top, bags.text, self.passage_logits(bags))
        return 1 / (1 + np.exp(-np.clip(self.scale * top + self.shift, -30, 30)))


def _batches(texts: pa.Array, toxic: np.ndarray, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bucket and passage of each n-gram, text and label of each passage) for a few texts at a time.

    N-grams take many times the memory of their texts, so every epoch cuts them afresh.
    """
    for at in range(0, len(order), BATCH_TEXTS):
        rows = order[at:at + BATCH_TEXTS]
        for bags in bags_of(texts.take(pa.array(rows))):
            if len(bags.start):
                passage = np.zeros(len(bags.grams[0][0]), np.int32)
                passage[bags.start[1:]] = 1
                passage = np.cumsum(passage, dtype=np.int32)
                ids = np.concatenate([bucket[here] for here, bucket in bags.grams])
                owner = np.concatenate([passage[here] for here, _ in bags.grams])
                yield ids, owner, bags.text, toxic[rows][bags.text]


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together, by mini-batches of whole documents.

    Only documents are labelled, not passages. After the first epochs, a
    toxic document teaches by its most toxic passage alone, while every
    passage of a clean document is clean. The threshold comes from documents
    that the weights were not fitted on.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (DIMENSIONS, 1 << HASH_BITS)).astype(np.float32) * 0.01
    softmax = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_vectors, seen_softmax = np.full_like(vectors, 1e-6), np.full_like(softmax, 1e-2)
    order, aside = np.split(random.permutation(len(texts)), [len(texts) - len(texts) // CALIBRATED])
    for epoch in range(epochs):
        for ids, owner, text, label in _batches(texts, toxic, order):
            n = len(text)
            share = (1 / np.maximum(np.bincount(owner, minlength=n), 1)).astype(np.float32)
            mean = np.stack([np.bincount(owner, v[ids], n) for v in vectors], 1).astype(np.float32) * share[:, None]
            logits = mean @ softmax + bias
            p = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
            weight = np.ones(n, np.float32)
            if epoch >= WARM_EPOCHS:
                best = np.full(int(text.max()) + 1, -np.inf)
                np.maximum.at(best, text, p)
                weight[(label == 1) & (p < best[text])] = 0
            positive, negative = weight[label == 1].sum(), weight[label == 0].sum()
            weight[label == 1] *= 0.5 / max(positive, 1)
            weight[label == 0] *= 0.5 / max(negative, 1)
            error = ((p - label) * weight).astype(np.float32)
            slope = np.stack([-error, error], 1)
            back = (slope @ softmax.T) * share[:, None]
            step = mean.T @ slope
            seen_softmax += step**2
            softmax -= RATE * 0.1 * step / np.sqrt(seen_softmax)
            bias -= RATE * slope.sum(0)
            for v, seen, b in zip(vectors, seen_vectors, back.T, strict=True):
                step = np.bincount(ids, b[owner], len(v)).astype(np.float32)
                seen += step**2
                v -= RATE * step / np.sqrt(seen)
    model = ToxicityModel((softmax[:, 1] - softmax[:, 0]) @ vectors, 1.0, float(bias[1] - bias[0]))
    if len(set(toxic[aside].tolist())) < 2:
        aside = order
    return model._replace(**_calibrated(model, texts.take(pa.array(aside)), toxic[aside]))


def _calibrated(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray) -> dict[str, float]:
    """Scale and shift that put documents, not passages, on the 0-to-1 scale: half-way between the classes."""
    top = np.full(len(texts), -np.inf)
    for bags in bags_of(texts):
        np.maximum.at(top, bags.text, model.passage_logits(bags))
    clean, bad = top[(toxic == 0) & np.isfinite(top)], top[(toxic == 1) & np.isfinite(top)]
    if not len(clean) or not len(bad):
        return {"scale": 1.0, "shift": model.shift}
    cuts = np.unique(np.concatenate([clean, bad]))
    cuts = (np.append(cuts[0] - 1, cuts) + np.append(cuts, cuts[-1] + 1)) / 2
    errors = CLEAN_WEIGHT * (1 - np.searchsorted(np.sort(clean), cuts) / len(clean)) + np.searchsorted(np.sort(bad), cuts) / len(bad)
    least = cuts[errors <= errors.min() + 1e-12]
    spread = max(float(np.median(bad) - np.median(clean)), 1e-6)
    return {"scale": 6 / spread, "shift": -6 / spread * float((least[0] + least[-1]) / 2)}


def held_out(key: str) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents of each class, held-out ones left aside.

    The sample is taken in the order of a hash of the key. Null keys, texts
    and labels are not learned from.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").where(~held_out("id")).distinct()
    known = known.join(docs.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(rows) for c in (0, 1)]
    sample = chosen[0].union(chosen[1])
    table = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
             .join(F.broadcast(sample), "id").orderBy(F.xxhash64("id"), "id").select("text", "toxic").toArrow())
    return train(table.column("text").combine_chunks(), table.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, held_out, score (0 to 1), predicted (1 from a score of 0.5).

    Null and empty texts get the lowest score. Repeated rows each get a row;
    other columns are not read. Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(batch.column(1)))], [batch.schema.names[0], "score"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(score, f"`{key}` {kind}, score double")
    return scored.select(key, F.coalesce(held_out(key), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clean_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with all their columns. Nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
