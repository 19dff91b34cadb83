"""Shards, toxicity, quotation threads and the pipeline on small tables."""

import pytest
from pyspark.sql import functions as F
from flowetl.llm.queries import toxicity_scores
from flowetl.llm.quotes import link_quotes
from flowetl.llm.sharding import shard_documents


def test_shards_are_even_and_gapless(spark, small, odd_documents, no_documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(5):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert shard_documents(odd_documents, 7).count() == odd_documents.count()
    assert shard_documents(no_documents, 7).count() == 0


def test_toxicity_of_held_out_documents(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.9 and right[1] > 0.6


def test_threads(spark):
    """Mail made up for the test."""
    mail = [
        (1, 0, "a", "First question\nover two lines"), (1, 1, "b", "> first   question\n> over two lines\nAn answer"),
        (1, 2, "c", "Ann wrote:\n>> First question\n>> over two lines\n> An answer\nThanks"), (1, 3, "a", "> unknown words\nNew topic"),
        (1, 4, "d", "> New topic\nYes\n> Thanks\nToo"), (2, 0, "a", None), (2, 1, "b", "> First question\n> over two lines\nother thread"),
        (None, 1, "x", "> An answer\nlost"), (1, None, "x", "> An answer\nlost"), (1, 2, "c", ""), (2, 0, "a", None),
    ]
    found = link_quotes(spark.createDataFrame(mail, "conv_id long, turn long, role string, text string")).collect()
    threads = {(r.conv_id, r.turn, r.text): (r.answers, r.root, r.depth) for r in found}
    assert threads == {
        (1, 0, "First question\nover two lines"): (None, 0, 0), (1, 1, "An answer"): (0, 0, 1), (1, 2, "Thanks"): (1, 0, 2),
        (1, 3, "New topic"): (None, 3, 0), (1, 4, "Yes\nToo"): (3, 3, 1), (2, 0, ""): (None, 0, 0), (2, 1, "other thread"): (None, 1, 0),
        (None, 1, "lost"): (None, 1, 0), (1, None, "lost"): (None, None, 0), (1, 2, ""): (None, 2, 0)}


def test_threads_with_branches_and_shared_turns(spark):
    """Mail made up for the test: two messages at turn 1, a branch below each, and one whose direct parent is missing."""
    long = "word " * 30_000
    mail = [
        (1, 0, "Where do we meet?"), (1, 1, "> Where do we meet?\nAt the station"), (1, 1, "I quote nobody"),
        (1, 2, "> I quote nobody\nSo it seems"), (1, 3, "> At the station\n>> Where do we meet?\nWhich one?"),
        (1, 4, "> never seen\n>> Which one?\nThe old one"), (1, 5, "> Where do we meet?\n" + long), (1, 6, f"> {long}\nToo long"),
    ]
    rows = spark.createDataFrame([(c, t, "a", x, 1, None) for c, t, x in mail], "conv_id long, turn long, role string, text string, id int, root string")
    found = {r.text[:14]: (r.answers, r.root, r.depth) for r in link_quotes(rows).collect()}
    assert found == {"Where do we me": (None, 0, 0), "At the station": (0, 0, 1), "I quote nobody": (None, 1, 0), "So it seems": (1, 1, 1),
                     "Which one?": (1, 0, 2), "The old one": (3, 0, 3), long[:14]: (0, 0, 1), "Too long": (5, 0, 2)}
    assert link_quotes(rows.where("false")).count() == 0
