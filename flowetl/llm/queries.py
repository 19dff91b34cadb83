"""The corpus operators applied to whole tables in a folder of Parquet tables.

Each function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.llm import alignment, bytebpe, packing, quality, setjoin, sharding, toxicity, urlfilter, whitening, wordpiece
from flowetl.llm.vocabulary import token_ranks

RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer's JSON file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str) -> bytes:
    """A sentence-piece model in the same folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return wordpiece.count_tokens(table(spark, folder, "documents"), token_ranks(ranks_path()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document, with its number of copies and links."""
    return setjoin.similar_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge_urls(table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe the text of every document, and whether quality rules keep it."""
    return quality.judge_quality(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and SHA-256 digests."""
    return token_digests(bytebpe.encode_texts(table(spark, folder, "documents"), token_ranks(ranks_path()), decode=True))


def token_digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Counts and digests of the columns ids and decoded, then the columns named in ``more``."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every usable vector along the eight main components of all, each with unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    found = alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
