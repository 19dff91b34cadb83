"""Conversations from messages that quote each other, mail style.

A line's quote level is the number of ``>`` before its text. Runs of lines
of one level are passages. Quoted passages, their paragraphs and their lines
are normalised, hashed and joined to the messages that first said them; the
outermost quote that is known names the message that is being answered. The
result links each message, without its quotes, to its thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowetl.llm.staging import staged

QUOTE = r"^(\s*>)+ ?"
ATTRIBUTION = r"(?m)^[^>\n]*(wrote|writes|schrieb|écrit|escribió)[^\S\n]*:[^\S\n]*\n(?=\s*>)"


def passages(text: Column) -> Column:
    """array<struct<level, text>>: runs of lines with one quote level, in order.

    Blank lines belong to the run around them; lines that only announce a
    quote ("... wrote:") are left out if one follows.
    """
    lines = F.transform(F.split(F.regexp_replace(text, ATTRIBUTION, ""), r"\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE, "").alias("text")))
    # Each line becomes one string, marked where the level changes; splitting at the marks gives the runs.
    levels = F.transform(lines, lambda x: x.level)
    before = F.concat(F.array(F.lit(-1)), levels)
    marked = F.zip_with(lines, F.slice(before, 1, F.size(lines)), lambda x, last: F.concat(
        F.when(x.level != last, F.concat(F.lit("\x01"), x.level.cast("string"), F.lit("\x02"))).otherwise(F.lit("\n")), x.text))
    runs = F.filter(F.split(F.array_join(marked, ""), "\x01"), lambda r: r.contains("\x02"))
    return F.filter(F.transform(runs, lambda r: F.struct(
        F.substring_index(r, "\x02", 1).cast("int").alias("level"),
        F.trim(F.substring_index(r, "\x02", -1)).alias("text"))), lambda p: p.text.rlike(r"\S"))


def passage_hash(text: Column) -> Column:
    """Equal for passages that differ only in case, line breaks or spacing."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def pieces(text: Column) -> Column:
    """array<struct<size, hash, chars>>: a passage whole (size 0), by paragraph (1) and by line (2).

    What equals the next larger piece is not repeated.
    """
    def cut(size: int, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part.rlike(r"\S")), lambda part: F.struct(
            F.lit(size).alias("size"), passage_hash(part).alias("hash"), _chars(part).alias("chars")))

    whole = F.array(F.struct(F.lit(0).alias("size"), passage_hash(text).alias("hash"), _chars(text).alias("chars")))
    none = F.slice(whole, 1, 0)
    paragraphs = F.when(text.rlike(r"\n\s*\n"), cut(1, F.split(text, r"\n\s*\n"))).otherwise(none)
    lines = F.when(text.contains("\n"), cut(2, F.split(text, "\n"))).otherwise(none)
    return F.concat(whole, paragraphs, lines)


def _chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"\s+", ""))


def link_quotes(messages: DataFrame, scope: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per message: (scope, turn, role, text, answers, root, depth).

    ``text`` is what the message itself says, without quotes. ``answers`` is
    the turn of the message that it quotes, null for a message that quotes
    nothing known: the one at level 1, or, where that is missing, at the next
    level that is known. ``root`` is the turn that its chain of answers leads
    back to and ``depth`` the number of steps there. Sorted by scope, root,
    depth and turn, the rows read as conversations in which every message
    comes after the one it answers.

    A quote may leave out paragraphs or lines of what it quotes, or be broken up
    by answers; a passage counts when at least half of it is found. Lines
    that were both cut and wrapped anew are not recognised.

    Quotes count within one ``scope`` and only from earlier turns. A passage
    said more than once belongs to the first message that said it; of several
    quoted messages the latest is the one answered. Null texts count as
    empty, a null turn or scope never links. Rows repeated as a whole count once;
    different messages at the same turn each stay. Other columns are not
    read.
    """
    rows = messages.select(F.col(scope).alias("scope"), F.col(turn).cast("long").alias("turn"),
                           F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("said")).distinct()
    parsed = staged(rows.withColumn("id", F.xxhash64("scope", "turn", "role", "said"))
                    .withColumn("passages", passages(F.col("said"))).drop("said"), "quotes")
    near = parsed.where("scope is not null and turn is not null").select("scope", "turn", "id", F.posexplode("passages").alias("passage", "p"))
    single = staged(near.select("scope", "turn", "id", "passage", F.col("p.level").alias("level"), _chars(F.col("p.text")).alias("all"),
                                F.explode(pieces(F.col("p.text"))).alias("piece")).select("*", "piece.*").drop("piece"), "quote_pieces")
    first = single.where("level = 0").groupBy("scope", "hash").agg(F.min(F.struct("turn", "id")).alias("said"))
    found = single.where("level > 0").join(first, ["scope", "hash"]).where("said.turn < turn")
    # Larger pieces were never said before their lines were, so the latest speaker is that of the largest piece found.
    share = F.greatest(*[F.sum(F.when(F.col("size") == size, F.col("chars")).otherwise(0)) for size in range(3)])
    links = (found.groupBy("id", "passage", "level", "all").agg(share.alias("found"), F.max("said").alias("said"))
             .where(F.col("found") * 2 >= F.col("all")).groupBy("id").agg(F.max(F.struct(-F.col("level"), F.col("said"))).alias("best")))
    tree = _roots(links.select("id", F.col("best.said.turn").alias("answers"), F.col("best.said.id").alias("root_id")))
    own = F.array_join(F.transform(F.filter("passages", lambda p: p.level == 0), lambda p: p.text), "\n")
    return parsed.select("scope", "turn", "role", "id", own.alias("text")).join(tree, "id", "left").select(
        F.col("scope").alias(scope), F.col("turn").alias(turn), F.col("role").alias(role), "text", "answers",
        F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0).cast("long")).alias("depth"))


def _roots(links: DataFrame) -> DataFrame:
    """(id, answers, root, depth) by pointer doubling: each pass doubles the steps looked back.

    Messages that have reached their root are set aside; later passes look
    them up but don't work on them again.
    """
    moving = staged(links.withColumn("root", F.col("answers")).withColumn("depth", F.lit(1).cast("long")), "quote_chain")
    settled = moving.limit(0)
    while not moving.isEmpty():
        above = settled.union(moving).select(
            F.col("id").alias("root_id"), F.col("root_id").alias("higher_id"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        longer = staged(moving.join(above, "root_id", "left").select(
            "id", "answers", F.coalesce("higher_id", "root_id").alias("root_id"), F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher_id").isNotNull().alias("moved")), "quote_chain")
        settled = settled.union(longer.where("not moved").drop("moved"))
        moving = longer.where("moved").drop("moved")
    return settled.drop("root_id")
