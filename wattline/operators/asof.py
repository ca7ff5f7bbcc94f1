"""Keyless backward as-of join: the latest point at or before each row's time.

Spark has no as-of join, a global ``last()`` window would run on one task, and a
bare range join is a nested loop. Instead the right side becomes validity
intervals ``[lo, hi)``, each interval is copied into the fixed-width time
buckets it overlaps, and every left row is joined on its own bucket with a range
condition. Rows after the last point are clamped into the last point's bucket,
where the open-ended last interval covers them. Left rows are never shuffled
when the interval side is broadcast.

Buckets are as wide as a typical interval is long, so a row meets only a few
candidates. One stray time far from the rest would then cross very many buckets;
the width grows until copies are bounded. The intervals are materialized once;
the number of their copies decides the broadcast, and beyond the bound the join is
a shuffle on the bucket, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .caching import cached

# Intervals, not ticks, bound the broadcast: at most one per distinct second.
MAX_BROADCAST_INTERVALS = 5_000_000
# Copies that long intervals may add where there are fewer intervals than this.
SPARE_COPIES = 500_000


@dataclass
class Buckets:
    """How intervals are cut: bucket width, last bucket in use and the most copies there can be."""

    width: int
    last: int | None
    copies: int


def fit_buckets(intervals: DataFrame, width: int | None = None) -> Buckets:
    """Buckets of ``width``, by default the median length of ``intervals``; one small job."""
    length = F.greatest(F.coalesce(F.col("hi"), F.col("lo") + 1) - F.col("lo"), F.lit(1))
    n, last, total, median = intervals.agg(
        F.count("*"), F.max(F.greatest("lo", F.col("hi") - 1)), F.sum(length.cast("decimal(38,0)")),
        F.percentile_approx(length, 0.5),
    ).first()
    if not n:
        return Buckets(width or 1, None, 0)
    total = int(total)
    width = width or max(median, total // max(n, SPARE_COPIES) + 1)
    return Buckets(width, last // width, 2 * n + total // width)


def bucketed_intervals(intervals: DataFrame, width: int) -> DataFrame:
    """Copy each ``[lo, hi)`` into every bucket ``floor(t / width)`` it overlaps."""
    first = F.floor(F.col("lo") / width)
    last = F.floor((F.coalesce(F.col("hi") - 1, F.col("lo"))) / width)
    return intervals.withColumn("_bucket", F.explode(F.sequence(first, last)))


def asof_join(left: DataFrame, time: Column, intervals: DataFrame, payload: Sequence[str],
              width: int | None = None, prefix: str = "") -> DataFrame:
    """Left join of every ``left`` row to the interval holding ``time``.

    ``intervals`` has ``lo``, ``hi`` (null for the open last one) and the
    ``payload`` columns, which are added to ``left`` as ``prefix + name`` and
    are null when no interval holds the row. The row count of ``left`` is kept.
    ``width`` overrides the bucket width that the intervals suggest.
    """
    intervals = cached(intervals.select("lo", "hi", *payload))
    buckets = fit_buckets(intervals, width)
    iv = bucketed_intervals(intervals, buckets.width).select(
        F.col("_bucket").alias("_iv_bucket"),
        F.col("lo").alias("_iv_lo"),
        F.col("hi").alias("_iv_hi"),
        *[F.col(c).alias(f"_iv_{c}") for c in payload],
    )
    side = F.broadcast(iv) if buckets.copies <= MAX_BROADCAST_INTERVALS else iv
    bucket = F.floor(F.col("_t") / buckets.width)
    if buckets.last is not None:
        bucket = F.least(bucket, F.lit(buckets.last))
    keyed = left.withColumn("_t", time).withColumn("_bucket", bucket)
    cond = ((keyed["_bucket"] == side["_iv_bucket"]) & (keyed["_t"] >= side["_iv_lo"])
            & (side["_iv_hi"].isNull() | (keyed["_t"] < side["_iv_hi"])))
    joined = keyed.join(side, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_iv_{c}").alias(prefix + c) for c in payload])
