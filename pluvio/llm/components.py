"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.sinks import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them.

    The minimum is combined before the shuffle and joined back, so a node with very
    many neighbours is never gathered in one place.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    joined = links.join(least.withColumn("least", F.least("node", "least")), links.high == F.col("node"))
    if both_ways:
        moved = joined.filter("low > node").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            joined.select("high", F.col("least").alias("low")))
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has integer columns `low` and `high` with low < high. Returns `node` and
    `component` for every node that is not the smallest of its own component. Nodes
    are moved towards smaller neighbours in alternating steps until nothing changes,
    which takes a number of steps that grows with the logarithm of the longest chain.
    """
    links = stored(links.select("low", "high").filter("high > low").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
