"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.texts import stored


def _hooked(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    With `smaller_only` a node passes on itself and its smaller neighbours,
    otherwise only its larger ones; both keep the components as they are.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if not smaller_only:
        pairs = pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = pairs.groupBy("node").agg(F.min("near").alias("root"))
    least = least.withColumn("root", F.least("node", "root"))
    # Rebalanced, the join shuffles both sides anew, and Spark may split a node with many links.
    hung = pairs.join(least.hint("rebalance"), "node")
    if smaller_only:
        moved = hung.select(F.col("near").alias("a"), F.col("root").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    else:
        moved = hung.where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: `node`, `component`.

    `links` has long columns `a` and `b`; links with a null, repeated links and
    links of a node to itself change nothing.  Every round writes its links to the run
    folder, and the rounds end when the links have become stars around the
    smallest nodes, after a number of rounds that grows with the logarithm of
    the longest chain.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = stored(_hooked(_hooked(edges, smaller_only=False), smaller_only=True), "links")
