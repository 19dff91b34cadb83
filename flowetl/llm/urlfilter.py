"""URL allow and block rules by hash-prefix look-up.

Each URL is expanded into expressions, one per host suffix and rule-length
path prefix. They are equi-joined with the rules on a short prefix of their
SHA-256 digests; the full digest then confirms each match, and the longest
rule that fits gives the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8  # hex digits of the digest that are joined on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: (key, host, path, rule, verdict).

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). A
    rule fits its host and every subdomain when the URL's path starts with
    the rule's path. The longest fitting rule (host plus path) wins; between
    rules of equal length the longer host wins, then ``block``. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and fits
    no rule. Repeated rows each keep their verdict. Rules with a null column
    or an empty host are ignored, repeated rules count once. Other columns
    of either table are not read.
    """
    rules = (
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .where("rule_host != '' and rule_path is not null and verdict is not null")
        .withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
        .distinct()
    )
    # One number per distinct rule length, whatever the number of rules.
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    seen = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not lengths:
        return seen.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    expressions = (
        seen.select("host", "path").where("host != ''").distinct()
        .withColumn("labels", labels)
        .withColumn("from_label", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .withColumn("suffix", F.array_join(F.slice("labels", F.col("from_label"), F.size("labels")), "."))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .where(F.col("length") <= F.length("path"))
        .select("host", "path", F.sha2(F.concat("suffix", F.expr("left(path, length)")), 256).alias("own_digest"))
        .withColumn("prefix", F.substring("own_digest", 1, PREFIX_HEX))
    )
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict"), rule.alias("rule"))
    best = (
        expressions.join(rules, "prefix")
        .where("own_digest = digest")
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
    )
    return seen.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
