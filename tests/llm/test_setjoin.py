"""Near duplicates against all pairs in plain Python."""

import random
import re

from flowetl.llm import setjoin
from flowetl.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_brute_force(rows):
    """{id: (class, links to different texts)}"""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = {}
    for i, a in sets.items():
        similar = {b for b in set(sets.values()) if a and b and b != a and len(a & b) >= 0.8 * len(a | b)}
        links[i] = len(similar)
        for j, b in sets.items():
            if a and (a == b or b in similar):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (root(i), links[i]) for i in sets}


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").distinct().collect() if r.doc_id is not None]
    found = {r.doc_id: (r.class_id, r.n_links) for r in setjoin.similar_groups(docs).collect() if r.doc_id is not None}
    expected = by_brute_force(rows)
    assert {k: v for k, v in expected.items() if found[k] != v} == {}


def test_equals_all_pairs(spark, small):
    check(spark.read.parquet(f"{small}/documents.parquet"))


def test_odd_rows(spark, odd, odd_documents, no_documents):
    check(odd_documents)
    assert setjoin.similar_groups(no_documents).count() == 0
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert setjoin.similar_groups(docs).count() == docs.count()


def test_large_group_of_near_copies(spark, monkeypatch):
    """Small limits, so that one group of made-up near copies passes through every step for large ones."""
    random.seed(3)
    base = [f"a{random.random()}" for _ in range(200)]
    rows = []
    for i in range(260):
        words = list(base)
        for _ in range(i % 5):
            words[random.randrange(200)] = f"b{random.random()}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(base[:20] + [f"c{random.random()}" for _ in range(200)])) for i in range(60)]
    monkeypatch.setattr(setjoin, "TILE", 64)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs)


def test_components(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000), (None, 3), (7, 9)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}


def test_runs_reach_the_recall():
    assert setjoin.runs_for(0.99) > setjoin.runs_for(0.9) > 1
