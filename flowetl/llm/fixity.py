"""Fixity audit of WARC replicas with Merkle trees.

Records of a volume are hashed, and the hashes of records in one range of
offsets are hashed again, range by range, up to one root per volume. Two
replicas are compared at their roots; only below roots that differ are the
next ranges compared, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowetl.llm.staging import staged

RANGE_BITS = 16  # of offsets under one lowest node: 64 KiB
FAN_BITS = 4  # nodes under one node: 16


def warc_record(record_id: Column, uri: Column, payload: Column) -> Column:
    """The bytes of a WARC 1.1 ``resource`` record; null fields count as empty."""
    body = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:id:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def warc_volumes(records: DataFrame, order: str, record: str = "record", volume_records: int = 10_000) -> DataFrame:
    """(volume, offset, record): ``records`` laid out one after another in volumes.

    A volume takes the records whose ``order`` (an integer) falls into one
    span of ``volume_records``, so no task lays out more than one volume.
    Null orders go to volume -1, ties are laid out by content.
    """
    placed = records.select(F.coalesce(F.floor(F.col(order) / volume_records), F.lit(-1)).alias("volume"),
                            F.col(order).alias("_order"), F.col(record).alias("record"))
    before = Window.partitionBy("volume").orderBy("_order", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("volume", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)).alias("offset"), "record")


def record_hashes(replica: DataFrame) -> DataFrame:
    """(volume, offset, hash) of every record; records at one offset are hashed together."""
    single = replica.where("volume is not null and offset is not null").select(
        "volume", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    counted = single.groupBy("volume", "offset", "hash").count()
    return counted.groupBy("volume", "offset").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("hash", "count")))), 256).alias("hash"))


def parents(nodes: DataFrame, bits: int) -> DataFrame:
    """The level above: nodes of one range, in order, hashed together."""
    return nodes.groupBy("volume", F.shiftright("offset", bits).alias("offset")).agg(F.sha2(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "hash"))),
                                 lambda n: F.concat_ws(":", n.offset, n.hash)), ","), 256).alias("hash"))


def hash_tree(replica: DataFrame) -> list[DataFrame]:
    """Levels of the tree, records first, one root per volume last."""
    levels = [staged(record_hashes(replica), "fixity")]
    last = levels[0].agg(F.max("offset")).first()[0] or 0
    bits = RANGE_BITS
    while True:
        levels.append(staged(parents(levels[-1], bits), "fixity"))
        last >>= bits
        bits = FAN_BITS
        if last == 0:
            return levels


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """(volume, offset, damage): records on which two replicas (volume, offset, record) disagree.

    ``damage`` is ``changed``, or ``missing_left`` or ``missing_right`` when
    one replica has no record at that offset. Equal replicas give no rows.
    Rows without volume or offset are ignored, null records count as empty,
    and records repeated at one offset count as often as they occur. Other
    columns are not read.
    """
    trees = [hash_tree(left), hash_tree(right)]
    height = max(map(len, trees))
    for tree in trees:  # a shorter replica has fewer levels
        while len(tree) < height:
            tree.append(staged(parents(tree[-1], FAN_BITS), "fixity"))
    suspects = None
    for level in range(height - 1, -1, -1):
        a, b = (tree[level].withColumnRenamed("hash", name) for tree, name in zip(trees, ("a", "b"), strict=True))
        if suspects is not None:
            bits = RANGE_BITS if level == 0 else FAN_BITS
            branch = F.shiftright("offset", bits).alias("parent")
            above = suspects.select("volume", F.col("offset").alias("parent"))
            a, b = (t.select("*", branch).join(above, ["volume", "parent"], "left_semi").drop("parent") for t in (a, b))
        found = a.join(b, ["volume", "offset"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        suspects = staged(found, "fixity_suspects")
    return suspects.select("volume", "offset", F.when(F.col("a").isNull(), "missing_left").when(
        F.col("b").isNull(), "missing_right").otherwise("changed").alias("damage"))
