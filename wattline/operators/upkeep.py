"""Upkeep of stored points: one spelling of their tags, and fewer points for old days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import SECONDS_PER_DAY
from ..schemas import SERIES_KEY
from .joins import lookup_side
from .points import KEPT_COLUMNS, upsert_points

MS_PER_DAY = SECONDS_PER_DAY * 1000
# White space of any script: tabs, line ends and no-break spaces included.
_SPACE = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def clean_room(room: Column) -> Column:
    """One spelling of a hand-typed room: trimmed, lower case, ``_`` for inner spaces; null if empty."""
    trimmed = F.regexp_replace(room, rf"^{_SPACE}|{_SPACE}\z", "")
    text = F.regexp_replace(F.lower(trimmed), _SPACE, "_")
    return F.when(text != "", text)


def retag_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Points under the catalog's current name and room of their sensor, the room in one spelling.

    Where the catalog has no value, the stored tag stays. Points that now share a
    series and time collapse to the last write. Idempotent.
    """
    side = lookup_side(catalog.select(
        F.col("sensor_id").cast("string").alias("_id"), F.col("sensor_name").alias("_name"), F.col("room").alias("_room")))
    tagged = (
        points.join(side, points["sensor_id"] == side["_id"], "left")
        .withColumn("sensor_name", F.coalesce("_name", "sensor_name"))
        .withColumn("room", clean_room(F.coalesce("_room", "room")))
    )
    return upsert_points(tagged.select(*KEPT_COLUMNS))


def first_recent_ms(points: DataFrame, keep_days: int) -> int | None:
    """Start of the last ``keep_days`` UTC dates, up to that of the latest point; null without points."""
    latest = points.agg(F.max("time_ms")).first()[0]
    return None if latest is None else (latest // MS_PER_DAY - keep_days + 1) * MS_PER_DAY


def downsample_points(kept: DataFrame, recent_ms: int | None, width_s: int = 60) -> DataFrame:
    """Points before ``recent_ms`` as one row per series and window of ``width_s`` seconds.

    ``V``, ``I`` and ``Pkw`` are means; ``samples``, ``energy_kwh`` and
    ``power_cons`` are totals, so daily sums stay the same. Later points, and
    points without a time, stay single rows of width 1. ``kept`` holds one row per
    series and time.
    """
    width_ms = width_s * 1000
    old = F.coalesce(F.col("time_ms") < F.lit(recent_ms).cast("bigint"), F.lit(False))
    start = F.when(old, F.floor(F.col("time_ms") / width_ms).cast("bigint") * width_ms).otherwise(F.col("time_ms"))
    return (
        kept.withColumn("width_s", F.when(old, width_s).otherwise(1)).withColumn("time_ms", start)
        .groupBy(*SERIES_KEY, "time_ms", "width_s")
        .agg(F.count("*").alias("samples"), *[F.avg(c).alias(c) for c in ("V", "I", "Pkw")],
             (F.sum("Pkw") / 3600.0).alias("energy_kwh"), F.sum("power_cons").alias("power_cons"))
    )
