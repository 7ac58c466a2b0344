"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def _linked_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to its least neighbour (or itself) instead.

    ``links`` has ``a > b``.  Either all larger neighbours move (``both_ways``) or the
    node and its smaller ones.  Least neighbours are combined on each task first.
    """
    pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = pairs.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its least node.

    The two moves above alternate until every node hangs on the least one of its component.  A chain
    of n nodes takes about log n rounds, and the number of links never grows.  Null ends and links of a
    node with itself are left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = materialize(links)
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = materialize(_linked_to_least(materialize(_linked_to_least(links, True)), False))
        before, now = now, links.agg(state).first()[0]
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
