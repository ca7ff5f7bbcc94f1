"""Bucketed ordered scans equal plain windows over each key's whole history."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattline.operators.scans import with_next, with_previous, with_running_max_before


def _data(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), t, rng.randint(-5, 5)) for t in rng.sample(range(10_000), 600)]
    return spark.createDataFrame(rows, "k string, t long, v long").withColumn("b", F.floor(F.col("t") / 700))


def test_previous_and_next(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): (r.p, r.n) for r in df.select("k", "t", F.lag("v").over(w).alias("p"),
                                                       F.lead("v").over(w).alias("n")).collect()}
    got = with_next(with_previous(df, ["k"], "b", ["t"], ["v"], "p_"), ["k"], "b", ["t"], ["v"], "n_")
    assert {(r.k, r.t): (r.p_v, r.n_v) for r in got.collect()} == want


def test_running_max(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): r.m for r in df.select(
        "k", "t", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    got = with_running_max_before(df, ["k"], "b", ["t"], "v", "m")
    assert {(r.k, r.t): r.m for r in got.collect()} == want


def test_keyless_scan(spark):
    df = _data(spark).dropDuplicates(["t"])
    want = {r.t: r.n for r in df.select("t", F.lead("t").over(Window.orderBy("t")).alias("n")).collect()}
    got = with_next(df, [], "b", ["t"], ["t"], "n_")
    assert {r.t: r.n_t for r in got.collect()} == want
