"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsentiment.llm.storage import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the least of them. `edges` (node, other)."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return edges.join(least, "node").select("node", "other", "least")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document in `links` (a, b) with a < b.

    component_id is the least doc_id that the links reach. Neighbourhoods are joined to their
    least member, first upwards and then downwards, until nothing changes; that takes few
    passes, as the distance to the least member shrinks by half or more in each.
    """
    edges, before = links.select("a", "b").distinct(), None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        up = _towards_least(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        down = _towards_least(up)
        pairs = down.select(F.col("least").alias("a"), F.col("other").alias("b")).unionByName(
            down.select(F.col("least").alias("a"), F.col("node").alias("b")))
        edges = stored(pairs.where("a < b").distinct(), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    linked = edges.select(F.col("b").alias("doc_id"), F.col("a").alias("component_id"))
    roots = edges.select(F.col("a").alias("doc_id"), F.col("a").alias("component_id")).distinct()
    return linked.unionByName(roots)
