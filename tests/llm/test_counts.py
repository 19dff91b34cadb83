"""Word pieces and quality counts against plain Python."""

import re
from collections import Counter

from flowetl.llm.quality import judge_quality
from flowetl.llm.wordpiece import PieceCounter, count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def greedy(word: bytes, pieces: set[bytes]) -> int:
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 0
        count, word = count + 1, word[size:]
    return count


def test_counter_equals_greedy_longest_match():
    pieces = {b" a", b" ab", b"abc", b"abcd", b"bcd", b"b", b"c", b" ", b"cdab", b"da", b"d"}
    counter = PieceCounter(pieces)
    words = [b""]
    for _ in range(6):
        words += [w + bytes([c]) for w in words for c in b"abcd" if len(w) < 6]
        words = list(dict.fromkeys(words))[:4000]
    for word in [*words, b"abx", b"x", b"aa"]:
        assert counter.count(word) == greedy(b" " + word, pieces), word


def test_token_counts(spark, odd_documents, no_documents):
    pieces = {b" " + w for w in (b"one", b"word", b"w1")} | {bytes([c]) for c in range(32, 123)} | {b"word", b"two"}
    result = count_tokens(odd_documents, pieces)
    expected = Counter()
    for row in odd_documents.collect():
        counts = [greedy(b" " + w.encode(), pieces) for w in WORD.findall(row.text or "")]
        expected[row.doc_id, len(counts), sum(max(c, 1) for c in counts), counts.count(0)] += 1
    assert Counter(map(tuple, result.collect())) == expected
    assert count_tokens(no_documents, pieces).count() == 0


def quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark, small, odd, odd_documents, no_documents):
    for docs in (odd_documents, spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{small}/documents.parquet")):
        expected = Counter((row.doc_id, *quality_counts(row.text)) for row in docs.select("doc_id", "text").collect())
        rows = judge_quality(docs).collect()
        assert Counter(tuple(r)[:6] for r in rows) == expected
        for r in rows:
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.kept and r.base_failed)
    assert judge_quality(no_documents).count() == 0


def test_rules_keep_prose_and_reject_junk(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count()
    found = {(r.quality, r.kept): r["count"] for r in judged.collect()}
    assert found[1, True] > 0 and not found.get((1, False))
    assert not found.get((0, True), 0) > found.get((0, False), 0)
