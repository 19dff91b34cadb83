"""Quality rules for documents, as a short-circuit cascade of SQL conditions.

A bounded sample tells how long each rule takes and how many documents it
rejects. Rules then run in order of rejections per second, and a document
that one rule rejects is not shown to the next. The order changes only the
cost: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowetl.llm.staging import staged

SPACE = r"\x20\x09-\x0D"
# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
WINDOW = 8  # words
STRETCH = 1_000  # words among which repeated ones are counted
SAMPLE_ROWS = 400  # documents that rule costs are measured on
SAMPLE_CHARS = 10_000  # of each of them
SAMPLE_REPEATS = 5  # times that each of them is judged


def document_rules(text: Column) -> dict[str, Column]:
    """Conditions that reject a document; each reads the text alone."""
    words = F.regexp_count(text, F.lit(f"[^{SPACE}]+"))
    word_chars = F.length(F.regexp_replace(text, f"[{SPACE}]+", ""))
    return {
        # Symbols of markup, tables and keyboard noise: more than one for each ten words.
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")) * 10 > words,
        # Fewer than seven in ten words hold a letter.
        "few_letters": F.regexp_count(text, F.lit(rf"[^{SPACE}\p{{L}}]*\p{{L}}[^{SPACE}]*")) * 10 < words * 7,
        # Fewer than one word in five is new to its stretch of the text. In a whole text, that share falls with length.
        "monotonous": _distinct_words(text) * 5 < words,
        # Words are longer on average than any prose has them, in a text that is not mostly in a script without word
        # spaces. The first condition is cheap and holds wherever the second does.
        "long_words": (F.length(text) > words * 25) & (word_chars > words * 25)
        & (F.regexp_count(text, F.lit(UNSPACED)) * 2 <= word_chars),
    }


def _distinct_words(text: Column) -> Column:
    """Distinct words of each stretch of ``STRETCH`` words, added up over the text."""
    # The outer transform holds the words, so that they are split once rather than for each stretch.
    return F.transform(F.array(F.split(text, f"[{SPACE}]+")), lambda words: F.aggregate(
        F.sequence(F.lit(1), F.size(words), F.lit(STRETCH)), F.lit(0),
        lambda n, at: n + F.size(F.array_distinct(F.slice(words, at, F.lit(STRETCH))))))[0]


def order_rules(docs: DataFrame, rules: dict[str, Column], text: str = "text") -> list[str]:
    """Rule names, most rejections per second of work first.

    Measured on ``SAMPLE_ROWS`` rows, of whose texts the first ``SAMPLE_CHARS`` characters count, so the sample
    is small whatever the table holds. Spark takes the rows from as few partitions as hold enough.
    """
    rows = docs.select(F.substring(text, 1, SAMPLE_CHARS).alias(text)).limit(SAMPLE_ROWS).collect()
    sample = docs.sparkSession.createDataFrame(rows, f"`{text}` string")

    def seconds_and_rejected(rejects: Column) -> tuple[float, int]:
        # The second run finds its code compiled. Each row is judged several times, to outweigh the cost of a job.
        job = sample.select(text, F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS)))).agg(F.count_if(rejects))
        job.first()
        began = time.perf_counter()
        rejected = job.first()[0]
        return time.perf_counter() - began, rejected

    idle, _ = seconds_and_rejected(F.col(text).isNull())
    worth = {}
    for name, rejects in rules.items():
        seconds, rejected = seconds_and_rejected(rejects)
        worth[name] = (rejected + 0.5) / max(seconds - idle, 0.001)
    return sorted(rules, key=worth.get, reverse=True)


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True when no rule rejects the document; rules after the first rejection are not evaluated."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return verdict


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` reduced to its other columns plus counts over the whole text.

    n_words; word_chars (characters in words); n_symbols (``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words inside runs of eight words that the text holds
    more than once). A null text counts as empty, with all counts 0.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    has_word = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    kept = [c for c in docs.columns if c != text]
    first = docs.select(
        *kept, F.regexp_extract_all(t, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("_words"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), has_word.alias("_lines"))
    second = first.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    # Hashes of 2, then 4, then 8 words in a row; nulls mark runs that pass the end.
    for step in (1, 2, 4):
        pairs = F.zip_with("_h", F.slice("_h", step + 1, F.greatest(F.size("_h") - step, F.lit(0))),
                           lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        second = second.withColumn("_h", pairs)
    runs = F.slice("_h", 1, F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0)))
    third = second.withColumn("_h", runs).withColumn(
        "_repeats", F.size("_h") > F.size(F.array_distinct("_h")))
    covered = F.when(F.col("_repeats"), _covered_words(F.col("_h"))).otherwise(F.lit(0))
    return third.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        covered.cast("long").alias("n_repeat_words"))


def _covered_words(runs: Column) -> Column:
    """Words inside runs that occur twice or more, each word once."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours with equal hashes, in both directions, are the repeated runs.
    following = F.concat(F.slice(placed, 2, F.size(placed)), F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
    preceding = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(placed, 1, F.size(placed) - 1))
    twins = F.zip_with(
        F.zip_with(placed, following, lambda a, b: F.struct(a.h.alias("h"), a.i.alias("i"), (a.h == b.h).alias("next"))),
        preceding, lambda a, b: F.when(F.coalesce(a.next, F.lit(False)) | F.coalesce(a.h == b.h, F.lit(False)), a.i))
    starts = F.array_sort(F.filter(twins, lambda i: i.isNotNull()))
    # A run adds the words that the run before it did not reach.
    reach = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s.n + F.least(i - s.last, F.lit(WINDOW))).alias("n"), i.alias("last")))
    return reach.n


def _verdicts(measured: DataFrame) -> DataFrame:
    """Adds base_failed and kept to the counts of ``text_measures`` and the rules' verdict, ``_passes``."""
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("_passes")).drop("_passes")


def _with_rules(rows: DataFrame) -> DataFrame:
    """``rows`` with the verdict of the rules on their ``text``, as ``_passes``."""
    rules = document_rules(F.col("text"))
    return rows.withColumn("_passes", passes(rules, order_rules(rows, rules)))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, the counts of ``text_measures``, base_failed, kept.

    ``base_failed``: under 20 words, or over 30 % of them in repeated runs.
    ``kept``: not failed so, and no rule of ``document_rules`` rejects it.
    Null and empty texts fail. Repeated rows each get a row; other columns
    are not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return _verdicts(text_measures(_with_rules(rows))).withColumnRenamed("_key", key)


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Repeated words cost more than all rules together, so they are looked for last, in texts that no rule rejects.
    Rows are written with their verdict first: a filter on the verdict itself
    would be pushed below it and evaluate every rule again.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    passed = _with_rules(rows).withColumn("text", F.when(F.col("_passes"), F.col("text")))
    return staged(_verdicts(text_measures(passed)).select("_row", "kept"), "quality").where("kept").select("_row.*")
