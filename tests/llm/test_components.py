"""Connected components, and the edges that are looked at to find them."""

import random

from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.storage import recorded_tables


def _groups(labels):
    groups = {}
    for r in labels.collect():
        groups.setdefault(r.label, set()).add(r.node)
    assert all(label in nodes for label, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


def test_components_of_random_edges(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    group = {n: {n} for e in edges if e[0] != e[1] for n in e}
    for a, b in edges:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    want = sorted(map(sorted, {id(g): g for g in group.values()}.values()))
    assert len(want) > 20
    assert _groups(connected_components(spark.createDataFrame(edges, "a long, b long"))) == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def _edges_of_all_rounds(spark, edges):
    with recorded_tables() as folders:
        assert connected_components(edges).select("label").distinct().count() == 1
    return sum(spark.read.parquet(f).count() for f in folders if "/edges-" in f), len(folders)


def test_later_rounds_look_at_few_edges(spark):
    # A large group in which every node has edges to several hubs.
    nodes = spark.range(4000).select(F.xxhash64("id").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("k"), "id")
    edges = nodes.select("a", F.xxhash64(F.xxhash64("id", "k") % (20 * (F.col("k") + 1))).alias("b")).distinct()
    looked_at, _ = _edges_of_all_rounds(spark, edges)
    assert looked_at < 1.3 * edges.filter("a != b").count()


def test_a_chain_in_order_takes_few_rounds(spark):
    looked_at, tables = _edges_of_all_rounds(spark, spark.range(1, 3000).selectExpr("id a", "id - 1 b"))
    assert looked_at < 2 * 3000
    assert tables < 40
