"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import stored
from wattline.operators.joins import fits_broadcast


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs ``a`` and ``b``) with one node of its component, the same for all.

    In each round a node moves to the neighbour that comes first by hash, unless it
    comes first itself, and then on to where that neighbour moved. Nodes that meet go on as
    one, and only edges between different ones are kept. So every round has far fewer edges
    than the last, also in long chains. Every round is written to the shared folder. Nodes are never
    collected; a node with very many edges is pre-aggregated before its shuffle.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    moves = []
    while True:
        edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
        if moves and edges.isEmpty():
            break
        # Different longs have different hashes, so one end of every edge moves.
        first = edges.select(ways.alias("edge")).select("edge.*").groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        near = F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a"))
        near = stored(first.select(F.col("a").alias("node"), near.alias("near")), "labels")
        small = fits_broadcast(near)
        further = near.select(F.col("node").alias("near"), F.col("near").alias("label"))
        moved = stored(near.join(F.broadcast(further) if small else further, "near").select("node", "label"), "labels")
        moves.append(moved)
        for end in "ab":
            to = moved.select(F.col("node").alias(end), F.col("label").alias(f"to_{end}"))
            edges = edges.join(F.broadcast(to) if small else to, end)
        edges = edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
    labels = moves.pop()
    while moves:
        last = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = moves.pop().join(last, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return stored(labels, "labels")
