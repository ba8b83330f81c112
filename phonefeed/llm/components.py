"""Connected components of a graph given as a table of links, with joins only.

Two steps alternate until the links stop changing. The large-star step hangs every
greater neighbour of a node on the node's smallest neighbour; the small-star step does so
with the smaller neighbours. Both keep the components and shrink their diameter, so the
number of passes grows with the logarithm of the longest chain. In the end every node is
linked to the smallest node of its component.

The smallest neighbours are stored before they are joined: both sides of the join are then
plain shuffles, which adaptive execution splits when one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.storage import Workspace


def _content(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of a link; component is its smallest reachable node.

    Links may repeat, point either way or to the node itself; those with a NULL end are
    ignored. A node whose only link is to itself is left out. No links give no rows.
    """
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    edges = work.store(edges.distinct(), "links")
    before = _content(edges)
    while before[0]:
        smallest = work.store(
            edges.select(F.col("low").alias("node"), F.col("low").alias("root"))
            .union(edges.select(F.col("high"), F.col("low")))
            .groupBy("node")
            .agg(F.min("root").alias("root")),
            "large-star",
        )
        edges = work.store(
            edges.join(smallest, edges["low"] == smallest["node"])
            .select("high", F.col("root").alias("low"))
            .distinct(),
            "links",
        )
        smallest = work.store(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "small-star")
        rest = edges.join(smallest, edges["high"] == smallest["node"]).where(F.col("low") != F.col("root"))
        edges = work.store(
            rest.select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(smallest.select("node", "root"))
            .distinct(),
            "links",
        )
        after = _content(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
