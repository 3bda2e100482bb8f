"""Connected components of a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.corpus import saved


def _hang_on_least(edges: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them.

    ``both``: look at all neighbours and move the greater ones; else look at the
    lesser ones and move those and the node itself.
    """
    seen = edges.select("u", "v")
    if both:
        seen = seen.union(edges.select("v", "u"))
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = seen.join(least, "u")
    if both:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return moved.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (least node reachable) for every node of ``edges(u, v)``
    that is not the least of its own component.

    Alternates two star operations (Kiveris et al., "Connected Components in
    MapReduce and Beyond") until every component is a star. Each step is a grouped
    minimum and a join, so a hub with many links is combined before the shuffle.
    """
    edges = saved(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = saved(_hang_on_least(_hang_on_least(edges, both=True), both=False), "edges")
