"""Power, cost and the record shapes that carry them.

``Pkw = (V * I) / 1000`` is apparent power. ``power_cons`` is the money one
sample costs, ``Pkw * price * sample_seconds / 3600``, evaluated left to right
in double so results match the record format bit for bit; it is money, not
energy. A reading before the first price tick costs nothing (price 0.0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import POINT_FIELDS, POINT_TAGS, POWER_FIELDS
from .asof import asof_join
from .prices import price_intervals_s

MEASUREMENT = "power"
DEFAULT_PRICE = 0.0


def power_kw(v: Column, i: Column) -> Column:
    return (v * i) / F.lit(1000.0)


def sample_cost(pkw: Column, price: Column, sample_seconds: int = 1) -> Column:
    if sample_seconds == 1:
        return (pkw * price) / F.lit(3600.0)
    return ((pkw * price) * F.lit(float(sample_seconds))) / F.lit(3600.0)


def with_price(readings: DataFrame, ticks: DataFrame, time_col: str = "timestamp",
               default_price: float = DEFAULT_PRICE, bucket_s: int | None = None) -> DataFrame:
    """Add ``price`` (in force at the reading's own epoch second) and ``tick_seq``.

    The latest counting tick at or before the reading's time applies; a tick in
    the same second applies; without one the price is ``default_price`` and
    ``tick_seq`` null. Arrival order plays no part.
    """
    priced = asof_join(readings, F.col(time_col), price_intervals_s(ticks), ["price", "seq"],
                       bucket_s, prefix="_tick_")
    return (
        priced.withColumn("price", F.coalesce(F.col("_tick_price"), F.lit(default_price)))
        .withColumnRenamed("_tick_seq", "tick_seq")
        .drop("_tick_price")
    )


def with_power(df: DataFrame, sample_seconds: int = 1) -> DataFrame:
    """Add ``Pkw`` and ``power_cons`` from ``V``, ``I`` and ``price``."""
    df = df.withColumn("Pkw", power_kw(F.col("V"), F.col("I")))
    return df.withColumn("power_cons", sample_cost(F.col("Pkw"), F.col("price"), sample_seconds))


def power_records(priced: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 11-field power record plus ``seq`` and ``keep``; ``sensor_id`` becomes its decimal text."""
    return with_power(priced).select(
        "seq",
        *[F.col(c).cast("string").alias(c) if c == "sensor_id" else F.col(c) for c in POWER_FIELDS],
        *keep,
    )


def to_points(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat time-series points: measurement, time in ms, three tags, four fields, ``seq`` and ``keep``.

    Position and price are dropped, as the point store keeps only these.
    """
    return records.select(
        F.lit(MEASUREMENT).alias("measurement"),
        F.try_multiply("timestamp", F.lit(1000)).alias("time_ms"),
        *[F.col(c).cast("string").alias(c) for c in POINT_TAGS],
        *[F.col(c).cast("double").alias(c) for c in POINT_FIELDS],
        "seq",
        *keep,
    )


def point_maps(points: DataFrame) -> DataFrame:
    """Map view of points: ``tags`` and ``fields`` maps that omit null values."""
    tags = F.create_map(*[x for c in POINT_TAGS for x in (F.lit(c), F.col(c))])
    fields = F.create_map(*[x for c in POINT_FIELDS for x in (F.lit(c), F.col(c))])
    return points.select(
        "seq", "measurement", "time_ms",
        F.map_filter(tags, lambda k, v: v.isNotNull()).alias("tags"),
        F.map_filter(fields, lambda k, v: v.isNotNull()).alias("fields"),
    )
