"""Packed sequences against token ids from the tokenizer library, and best fit against its rule placed one by one."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowetl.llm import packing
from flowetl.llm.queries import tokenizer_file


def one_by_one(lengths, capacity):
    room = []
    for size in sorted(lengths, reverse=True):
        need = np.array([size, 1, size * size], float)
        fits = [i for i, r in enumerate(room) if (r >= need).all()]
        if fits:
            chosen = min(fits, key=lambda i: ((((room[i] - need) / capacity) ** 2).sum(), i))
            room[chosen] = room[chosen] - need
        else:
            room.append(capacity - need)
    return len(room)


@pytest.mark.parametrize("capacity", [(100, 100, 10_000), (100, 4, 10_000), (100, 7, 4_100)])
def test_best_fit(capacity):
    draw = np.random.default_rng(3)
    for n in (1, 7, 400):
        lengths = draw.integers(1, 64, n)
        sequence, offset = packing.best_fit(lengths, np.array(capacity, float))
        assert len(set(sequence.tolist())) == one_by_one(lengths.tolist(), np.array(capacity, float))
        for s in set(sequence.tolist()):
            own = sorted(zip(offset[sequence == s].tolist(), lengths[sequence == s].tolist()))
            assert [o for o, _ in own] == [0, *np.cumsum([x for _, x in own])[:-1].tolist()]
            sizes = np.array([x for _, x in own])
            assert sizes.sum() <= capacity[0] and len(sizes) <= capacity[1] and (sizes**2).sum() <= capacity[2]


def check(docs, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity).collect()
    expected, found = defaultdict(int), defaultdict(int)
    for doc in docs.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc.doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    places = defaultdict(list)
    for r in rows:
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        places[r.sequence_id].append((r.offset, r.length))
    assert found == expected
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))] and sum(n for _, n in place) <= capacity
    return len(places), sum(r.length for r in rows)


def test_documents_are_packed_tightly(spark, small, odd_documents, no_documents, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    sequences, tokens = check(docs, 2048)
    assert sequences <= -(-tokens // 2048) + 1
    monkeypatch.setattr(packing, "SHARE_SEQUENCES", 4)  # many shares
    check(docs, 512)
    check(odd_documents, 2048)
    assert packing.pack_documents(no_documents, tokenizer_file("byte_bpe_50k.json")).count() == 0
