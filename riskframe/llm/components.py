"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("bigint"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round hooks the larger neighbours of every node, then the smaller
    ones, to its smallest neighbour. Chains halve, so rounds grow with the
    logarithm of the longest one. Stored rows are links only; no component is
    ever gathered in one place.
    """
    links = cut_lineage(links.select("a", "b").where("a != b").distinct())
    state = _state(links)
    while True:
        smallest = _both_ways(links).groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = (_both_ways(links).where("b > a").join(smallest, "a")
                 .select(F.col("least").alias("a"), "b").distinct())
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("least"))
        hooked = down.join(smallest, "a")
        links = cut_lineage(
            hooked.select(F.col("least").alias("a"), "b").union(hooked.select(F.col("least").alias("a"), F.col("a").alias("b")))
            .where("a != b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component")).union(
        links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
