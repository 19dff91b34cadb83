"""Clean texts pass the quality rules whatever their length or script."""

import random

from pyspark.sql import functions as F

from flowetl.llm.quality import good_documents, judge_quality, order_rules, passes


def kept(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.kept for r in judge_quality(table).orderBy("doc_id").collect()]


def test_long_texts(spark):
    """Words made up for the test, as frequent as in prose: few are new late in a long text."""
    random.seed(3)
    words = [f"w{'abcdefghij'[i % 10]}{i}" for i in range(20_000)]
    prose = random.choices(words, [1 / (i + 3) for i in range(20_000)], k=200_000)
    dull = random.choices(words[:100], k=50_000)
    assert len(set(prose)) * 5 < len(prose)
    assert kept(spark, [" ".join(prose), " ".join(prose[:500]), " ".join(dull), " ".join(dull[:900])]) == [True, True, False, False]


def test_long_words(spark):
    """Lines made up for the test, in scripts without word spaces and with deep indentation."""
    random.seed(5)
    chinese = "\n".join("".join(chr(random.randrange(0x4E00, 0x9000)) for _ in range(40)) + "。" for _ in range(30))
    thai = "\n".join("".join(chr(random.randrange(0x0E01, 0x0E2F)) for _ in range(40)) for _ in range(30))
    indented = "\n".join(" " * 40 + f"word{i}" for i in range(30))
    codes = " ".join("".join(random.choices("abcdefghij", k=40)) for _ in range(30))
    assert kept(spark, [chinese, thai, indented, codes]) == [True, True, True, False]


def test_rules_run_by_rejections_for_their_cost(spark):
    """Rules made up for the test: a dear and a cheap one that reject the same rows, and a cheap one that rejects few."""
    rows = spark.range(5_000).select("id", F.repeat(F.format_string("word%d ", "id"), 200).alias("text"))
    half = F.length("text") % 2 == 0
    dear = F.regexp_count("text", F.lit("(w|o|r)+[a-z]*[0-9]*")) + F.regexp_count("text", F.lit("[a-z]+[0-9]+ ")) > 0
    rules = {"dear": dear & (F.length("text") > 0), "cheap": F.length("text") > 0, "idle": F.length("text") < 0}
    order = order_rules(rows, rules)
    assert order[0] == "cheap"
    for some in (order, order[::-1]):
        assert rows.where(passes({**rules, "cheap": half, "dear": dear & half}, some)).count() == rows.where(~half).count()


def test_good_documents_are_those_judged_so(spark, small, odd_documents, no_documents):
    for docs in (odd_documents, spark.read.parquet(f"{small}/documents.parquet")):
        good = good_documents(docs)
        assert good.columns == docs.columns
        assert sorted(good.select(F.hash("doc_id", "text")).collect()) == sorted(
            docs.join(judge_quality(docs).where("kept").select("doc_id").distinct(), "doc_id").select(F.hash("doc_id", "text")).collect())
    assert good_documents(no_documents).count() == 0
