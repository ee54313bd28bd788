"""Connected components of a graph whose links don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """node and low: the smallest of its neighbours, or itself if smaller."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return lows.select("node", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links``.

    ``links`` has two columns of longs that aren't null, one row per link in either
    direction; links of a node with itself only name it. In each round, every
    node first ties its larger neighbours to its smallest one, then itself and its
    smaller neighbours. The links thus shrink to one star per component in
    about logarithmically many rounds. All steps are sums and joins; a node
    with very many links is split by adaptive execution."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("other", "node"))
        large = both.join(_lowest_neighbour(both), "node").where("other > node")
        large = large.select(F.col("other").alias("node"), F.col("low").alias("other"))
        # A node below all its neighbours is tied to none of them above: keep it by its own link.
        kept = links.where("node = other")
        down = stored(large.union(kept).distinct(), "links")
        small = down.join(_lowest_neighbour(down), "node")
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other")).distinct()
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy("node").agg(F.min("other").alias("component"))
        before = state
