"""Connected components of a link table, with a bounded number of rows per link and no hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is its smallest id.

    Stars are rebuilt in alternating directions until nothing changes: every
    id links its larger neighbours, then its smaller ones, to the smallest
    neighbour. Links never grow in number, and groups are only reduced to
    their minimum, so a component with a third of all ids is no hot spot.
    Null ids are ignored; repeated and self links do no harm.
    """
    edges = staged(links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        around = _to_smallest(edges.union(edges.select("b", "a")))
        large = around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        edges = staged(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", "low")).where("a != b").distinct(), "components")
    return edges.toDF("id", "component").union(edges.select("b", "b").distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(a, b, low): each link with the smallest of a and its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")
