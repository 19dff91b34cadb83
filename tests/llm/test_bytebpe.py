"""Tokens against the tokenizer library, text by text."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowetl.llm import bytebpe
from flowetl.llm.pretokens import pretokens_of
from flowetl.llm.queries import ranks_path
from flowetl.llm.vocabulary import token_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = st.lists(st.one_of(st.text(max_size=12), st.text("'srtvemlldaé1 \n\t.🙂 ", max_size=14)), max_size=8)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_split_equals_the_pattern(texts):
    found = [[] for _ in texts]
    for words in pretokens_of(pa.array(texts, pa.string())):
        for text, a, b in zip(words.text, words.start, words.end, strict=True):
            found[words.first + text].append(words.data[a:b].tobytes().decode())
    assert found == [regex.findall(PATTERN, t) for t in texts]


def check(docs, ranks):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for row in docs.select("doc_id", "text").collect():
        expected[row.doc_id, tuple(encoding.encode_ordinary(row.text or "")), (row.text or "").encode()] += 1
    apart = bytebpe.decode_ids(bytebpe.encode_texts(docs, ranks), ranks)
    for decoded in (apart, bytebpe.encode_texts(docs, ranks, decode=True)):
        assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in decoded.collect()) == expected


def test_frequent_words_that_share_a_slot_are_found():
    hashes = np.array([5 << 42, (5 << 42) + 1, 7, (5 << 42) + 9], np.uint64)
    frequent = bytebpe.Frequent(hashes, np.zeros(0, np.int32), np.zeros(5, np.int64))
    asked = np.append(hashes, np.array([(5 << 42) + 2, 8, 1 << 63], np.uint64))
    assert frequent.find(frequent.slots(), asked).tolist() == [0, 1, 2, 3, -1, -1, -1]


def test_round_trip(spark, small, odd, odd_documents, no_documents, monkeypatch):
    assert os.environ["TOKENIZER_DIR"]
    ranks = token_ranks(ranks_path())
    check(spark.read.parquet(f"{odd}/documents.parquet"), ranks)
    monkeypatch.setattr(bytebpe, "FREQUENT_WORDS", 50)  # most words go the way of rare ones
    check(spark.read.parquet(f"{small}/documents.parquet"), ranks)
    check(odd_documents, ranks)
    check(no_documents, ranks)


def test_unknown_ids(spark):
    rows = [([0, 1, 0],), ([],), (None,), ([0, None],), ([7],), ([-1],)]
    decoded = bytebpe.decode_ids(spark.createDataFrame(rows, "ids array<int>"), {b"a": 0, b"bc": 1, b"d": 3}).collect()
    assert [r.decoded and bytes(r.decoded) for r in decoded] == [b"abca", b"", None, None, None, None]
