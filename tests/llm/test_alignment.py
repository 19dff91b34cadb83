"""Aligned tokens against a plain merge of both tokenizers' tokens, document by document."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowetl.llm import alignment
from flowetl.llm.queries import piece_model, tokenizer_file


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")


def aligned(text, tokenizer, pieces):
    """(ids of A, ids of B, groups, links) of one text."""
    characters = alignment.byte_characters()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    bytes_a = [bytes(characters[c] for c in t) for t in a.tokens]
    bytes_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
    links = [(a.ids[i], b[j]) for i in range(len(ends_a)) for j in range(len(ends_b))
             if max(ends_a[i] - len(bytes_a[i]), ends_b[j] - len(bytes_b[j])) < min(ends_a[i], ends_b[j])]
    cuts = sorted({*ends_a} & {*ends_b})
    groups = [([x for x, e in zip(a.ids, ends_a) if low < e <= high], [x for x, e in zip(b, ends_b) if low < e <= high])
              for low, high in zip([0, *cuts], cuts)]
    return a.ids, b, groups, links


def check(docs, files):
    tokenizer, pieces = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    rows = [(r.doc_id, *aligned(r.text or "", tokenizer, pieces)) for r in docs.select("doc_id", "text").collect()]
    count = Counter(pair for *_, links in rows for pair in set(links))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = Counter()
    for doc_id, a, b, groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[doc_id, len(a), len(b), len(groups), len(links), sum(count[p] == highest[p[0]] for p in links),
                 sum(count[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if a else ""] += 1
    found = alignment.align_tokenizers(docs, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert Counter(map(tuple, found.collect())) == expected


def test_documents(spark, small, odd_documents, no_documents, files, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("length(text) < 800")
    check(docs, files)
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 50)  # most pairs are joined
    monkeypatch.setattr(alignment, "STRETCH", 16)
    check(odd_documents.where("text is null or length(text) < 5000"), files)
    check(spark.createDataFrame([(1, "a<|endoftext|><s> ▁b", 0), (2, "ﬁne\r\n   x", 0), (2, "é🙂" * 40, 0)], "doc_id long, text string, n_a int"), files)
    assert alignment.align_tokenizers(no_documents, *files).count() == 0


def test_long_texts_have_the_same_tokens(spark, odd_documents, files):
    tokenizer = Tokenizer.from_str(files[0])
    long = odd_documents.where("length(text) > 5000")
    found = {r.doc_id: r.n_a for r in alignment.align_tokenizers(long, *files).collect()}
    assert found == {r.doc_id: len(tokenizer.encode(" " + r.text).ids) for r in long.collect()}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.sets(st.integers(0, 60)))
def test_merge(a, b, starts):
    a, b = sorted(a | {61}), sorted(b | {61})
    found = alignment.merge_tokens(np.array(a), np.array(b), np.array(sorted(starts | {0})))
    expected = {(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])}
    assert len(found[0]) == len(expected) and set(zip(found[0].tolist(), found[1].tolist())) == expected
