"""Ordered scans (previous row, next row, running maximum) without one task per key.

A window partitioned only by sensor would put a hot sensor's whole history on
one task, and an unpartitioned window puts everything there. These helpers cut
each key's order into time buckets: the window runs per (key, bucket), and a
small per-bucket summary, one row per key and bucket, carries values across
bucket edges. The result equals the plain window over the whole key.

The summaries are joined back without a hint: adaptive execution measures them
at run time and broadcasts them when they are small, else shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe



def _summary_window(keys: Sequence[str], bucket: str):
    w = Window.orderBy(bucket)
    return w.partitionBy(*keys) if keys else w


def with_previous(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row in ``order`` per key.

    ``order`` must be a total order within a key. The first row of a key gets nulls.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    df = df.withColumn("_prev", F.lag(row).over(inner))
    last = (
        df.groupBy(*keys, bucket)
        .agg(F.max_by(row, F.struct(*order)).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(_summary_window(keys, bucket)))
        .select(*keys, bucket, "_carry")
    )
    out = join_null_safe(df, last, [*keys, bucket])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return out.select(*df.columns, *[prev.getField(c).alias(prefix + c) for c in cols]).drop("_prev")


def with_next(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
              cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the next row in ``order`` per key."""
    keys, order, cols = list(keys), list(order), list(cols)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    df = df.withColumn("_next", F.lead(row).over(inner))
    first = (
        df.groupBy(*keys, bucket)
        .agg(F.min_by(row, F.struct(*order)).alias("_first"))
        .withColumn("_carry", F.lead("_first").over(_summary_window(keys, bucket)))
        .select(*keys, bucket, "_carry")
    )
    out = join_null_safe(df, first, [*keys, bucket])
    nxt = F.coalesce(F.col("_next"), F.col("_carry"))
    return out.select(*df.columns, *[nxt.getField(c).alias(prefix + c) for c in cols]).drop("_next")


def with_running_max_before(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                            value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows of the key strictly before this one."""
    keys, order = list(keys), list(order)
    inner = (Window.partitionBy(*keys, bucket).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_run", F.max(value).over(inner))
    before = (
        Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        if not keys else
        Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    )
    tops = (
        df.groupBy(*keys, bucket).agg(F.max(value).alias("_top"))
        .withColumn("_carry", F.max("_top").over(before))
        .select(*keys, bucket, "_carry")
    )
    joined = join_null_safe(df, tops, [*keys, bucket])
    return joined.select(*df.columns, F.greatest("_carry", "_run").alias(out)).drop("_run")
