"""Connected components of a graph given as links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every id in ``links`` (``a``, ``b``, long).

    Each round moves every link's larger end to the smallest neighbour of the
    other end, first for larger and then for smaller neighbours, until all
    links are stars around their smallest id. The smallest neighbour is a
    partially aggregated minimum and comes back by a join, so an id with very
    many links is never gathered in one place. Links with a null end or
    between an id and itself are left out. Returns ``id`` and ``component``.
    """
    stars = keep(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("s"),
        ).select("s.*").where("u != v").distinct()
        moved = keep(small, "links")
        ends = moved.select("v").distinct().join(moved.select(F.col("u").alias("v")), "v", "left_semi")
        many = moved.groupBy("u").count().where("count > 1")
        done = ends.limit(1).count() == 0 and many.limit(1).count() == 0
        stars = moved
        if done:
            break
    roots = stars.select(F.col("v").alias("id")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
