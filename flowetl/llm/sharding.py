"""Balanced shards by a k-d tree over document metadata.

Starting from one cell with all rows, each cell is cut at the weighted
median (weights are bytes) of its widest dimension, until cells reach the
target size. Documents of one shard are therefore alike in length, language
and source, and shards are nearly equal in bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowetl.llm.staging import staged

ROW_OVERHEAD = 16  # bytes counted for a row besides its text
SCALE_BITS = 21  # of a dimension's value; as many bits again tell ties apart
STEP_BITS = 14  # a cut is found so many bits at a time
SLOT_ROWS = 100_000  # rows that one task numbers, on average


@dataclass
class Cell:
    """A cell that is to be cut: its first shard, how many shards it becomes, and the cut found so far."""

    shard: int
    shards: int
    dimension: int
    target: float  # bytes that belong below the cut
    below: float = 0.0
    prefix: int = 0


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus ``ROW_OVERHEAD``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def kd_shards(rows: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """``rows`` plus ``shard`` (int, from 0), nearly equal in the sum of the column ``size``.

    Give the number of ``shards``, or ``target_bytes`` to derive it.
    ``dimensions`` are numbers; null counts as the lowest value. Rows that
    agree in a dimension are told apart by a hash of the whole row, so ties
    and large groups are cut too; only rows equal in every column stay
    together. Columns named ``shard`` or starting with ``_kd`` are reserved.

    Each level of the tree reads narrow rows and sends a row per cell to the
    driver.
    """
    spark = rows.sparkSession
    values = [c.cast("double") for c in dimensions.values()]
    ends = rows.agg(F.sum("size"), *[f(v) for v in values for f in (F.min, F.max)]).first()
    total = ends[0] or 0
    shards = shards or max(1, ceil(total / target_bytes))
    tie = F.shiftrightunsigned(F.xxhash64(*[F.col(c) for c in rows.columns]), 64 - SCALE_BITS)
    columns = []
    for i, value in enumerate(values):
        low, high = ends[1 + 2 * i], ends[2 + 2 * i]
        scaled = F.lit(0) if low is None or high <= low else F.coalesce((value - low) / (high - low), F.lit(0.0))
        columns.append((F.shiftleft((scaled * ((1 << SCALE_BITS) - 1)).cast("long"), SCALE_BITS) + tie).alias(f"_kd{i}"))
    placed = staged(rows.select("*", *columns), "kd_shards").withColumn("shard", F.lit(0))
    if not total:
        return placed.drop(*[f"_kd{i}" for i in range(len(values))])

    open_cells = {0: shards}
    while any(n > 1 for n in open_cells.values()):
        cells = _choose_dimensions(placed, {c: n for c, n in open_cells.items() if n > 1}, len(values))
        for shift in range(2 * SCALE_BITS - STEP_BITS, -1, -STEP_BITS):
            _refine(placed, cells, shift)
        cuts = spark.createDataFrame(
            [(c.shard, c.dimension, c.prefix, c.shard + c.shards // 2) for c in cells],
            "shard int, _kd_dimension int, _kd_cut long, _kd_upper int")
        placed = placed.join(F.broadcast(cuts), "shard", "left").withColumn(
            "shard", F.when(_coordinate(len(values)) >= F.col("_kd_cut"), F.col("_kd_upper")).otherwise(F.col("shard"))
        ).drop("_kd_dimension", "_kd_cut", "_kd_upper")
        halves = {}
        for cell, n in open_cells.items():
            halves |= {cell: n} if n == 1 else {cell: n // 2, cell + n // 2: n - n // 2}
        open_cells = halves
    return placed.select(*rows.columns, "shard")


def _coordinate(dimensions: int) -> Column:
    """The row's value in the dimension that its cell is cut along."""
    return F.element_at(F.array(*[F.col(f"_kd{i}") for i in range(dimensions)]), F.col("_kd_dimension") + 1)


def _choose_dimensions(placed: DataFrame, open_cells: dict[int, int], dimensions: int) -> list[Cell]:
    found = placed.groupBy("shard").agg(
        F.sum("size"), *[F.shiftright(F.max(f"_kd{i}"), SCALE_BITS) - F.shiftright(F.min(f"_kd{i}"), SCALE_BITS)
                         for i in range(dimensions)]).collect()
    return [Cell(shard, open_cells[shard], max(range(dimensions), key=lambda i: spread[i]),
                 size * (open_cells[shard] // 2) / open_cells[shard])
            for shard, size, *spread in found if shard in open_cells]


def _refine(placed: DataFrame, cells: list[Cell], shift: int) -> None:
    """Find the next ``STEP_BITS`` bits of every cell's cut from a histogram of bytes."""
    state = placed.sparkSession.createDataFrame(
        [(c.shard, c.dimension, c.prefix, c.below, c.target) for c in cells],
        "shard int, _kd_dimension int, _kd_prefix long, _kd_below double, _kd_target double")
    dimensions = sum(c.startswith("_kd") for c in placed.columns)
    bins = (
        placed.join(F.broadcast(state), "shard")
        .withColumn("_kd_bin", F.shiftright(_coordinate(dimensions), shift))
        .where(F.shiftright("_kd_bin", STEP_BITS) == F.col("_kd_prefix"))
        .groupBy("shard", "_kd_bin").agg(F.sum("size").alias("bytes"), F.first("_kd_below").alias("below"),
                                         F.first("_kd_target").alias("target"))
    )
    by_bin = Window.partitionBy("shard").orderBy("_kd_bin")  # at most 2**STEP_BITS rows for each cell
    crossing = (
        bins.withColumn("upto", F.col("below") + F.sum("bytes").over(by_bin))
        .where((F.col("upto") >= F.col("target")))
        .groupBy("shard").agg(F.min(F.struct("_kd_bin", "upto", "bytes")).alias("at"))
    )
    found = {r.shard: r["at"] for r in crossing.collect()}
    for c in cells:
        if at := found.get(c.shard):
            c.prefix, c.below = at["_kd_bin"], at["upto"] - at["bytes"]
            if shift == 0 and at["upto"] - c.target < c.target - c.below:
                c.prefix += 1  # the row at the cut belongs below it


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: a gapless number from 0 within each ``group``.

    A group is numbered in buckets of about ``SLOT_ROWS`` rows, each shifted
    by the rows of the buckets before it, so no task takes a whole group.
    """
    buckets = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("_order", F.xxhash64(*[F.col(c) for c in rows.columns]))
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(group, "_bucket").count().select(
        group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_order")) - 1
    return (rows.withColumn("_inside", inside).join(shifts, [group, "_bucket"])
            .withColumn(name, (F.col("_shift") + F.col("_inside")).cast("long"))
            .drop("_order", "_bucket", "_inside", "_shift"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: key, size, text_crc32, shard, slot.

    Dimensions are the logarithm of the size, the language and the source.
    A null text has only the row overhead; null languages and sources count
    as values. Repeated rows keep their own slots. Other columns are not
    read. With fewer documents than shards, some shards stay empty.
    """
    rows = docs.select(
        F.col(key), text_size(F.col(text)).alias("size"),
        F.crc32(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(lang)), F.lit(997)).alias("_lang"),
        F.pmod(F.xxhash64(F.col(source)), F.lit(997)).alias("_source"))
    dimensions = {"size": F.log2("size"), "lang": F.col("_lang"), "source": F.col("_source")}
    return numbered(kd_shards(rows, dimensions, shards).drop("_lang", "_source"), "shard", "slot")
