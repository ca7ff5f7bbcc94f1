"""Data-quality reports over meter lines, readings, the catalog and JSON topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import SECONDS_PER_DAY, utc_day, utc_day_of_timestamp
from .scans import with_previous

LOWER_SNAKE = r"^[a-z_]+\z"


def reject_summary(outcomes: DataFrame) -> DataFrame:
    """Per UTC publish day and reason: rejects and their share of that day's messages.

    ``outcomes`` is one row per message with ``status``, ``reason`` and
    ``publish_time``. One aggregation counts every outcome; a window over the
    handful of rows per day gives the day's total.
    """
    counts = (
        outcomes.groupBy(utc_day_of_timestamp(F.col("publish_time")).alias("day"), "reason")
        .agg(F.count("*").alias("rejects"))
    )
    total = F.sum("rejects").over(Window.partitionBy("day"))
    return (
        counts.withColumn("_total", total)
        .where(F.col("reason").isNotNull())
        .select("day", "reason", "rejects", (F.col("rejects") / F.col("_total")).alias("share"))
    )


def unknown_sensor_report(unknown: DataFrame) -> DataFrame:
    """Per unknown ``sensor_id``: message count and first/last reading time."""
    return unknown.groupBy("sensor_id").agg(
        F.count("*").alias("messages"),
        F.timestamp_seconds(F.min("timestamp")).alias("first_seen"),
        F.timestamp_seconds(F.max("timestamp")).alias("last_seen"),
    )


def sensor_gaps(readings: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive distinct reading seconds of a sensor."""
    secs = readings.select("sensor_id", "timestamp").distinct().withColumn(
        "_d", F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    )
    prev = with_previous(secs, ["sensor_id"], "_d", ["timestamp"], ["timestamp"], prefix="_prev_")
    gap = F.col("timestamp") - F.col("_prev_timestamp")
    return prev.where(gap > min_gap_s).select(
        "sensor_id",
        F.timestamp_seconds("_prev_timestamp").alias("gap_start"),
        F.timestamp_seconds("timestamp").alias("gap_end"),
        gap.alias("gap_s"),
    )


def sensor_completeness(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("sensor_id", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("readings"), F.count_distinct("timestamp").alias("seconds"))
        .select(
            "sensor_id", "day", "readings", "seconds",
            (F.col("seconds") / F.lit(float(SECONDS_PER_DAY))).alias("coverage"),
            (F.col("readings") - F.col("seconds")).alias("repeated"),
        )
    )


def late_readings(readings: DataFrame, max_lag_ms: int = 300_000) -> DataFrame:
    lag = F.unix_millis("publish_time") - F.try_multiply("timestamp", F.lit(1000))
    return readings.select("seq", "sensor_id", "timestamp", "publish_time", lag.alias("lag_ms")).where(
        F.col("lag_ms") > max_lag_ms
    )


def reading_quality_profile(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.col("I") == 0, 1)).alias("zero_current"),
        F.count(F.when(F.col("I") < 0, 1)).alias("negative_current"),
        F.min("V").alias("min_v"), F.max("V").alias("max_v"),
        F.min("I").alias("min_i"), F.max("I").alias("max_i"),
        F.timestamp_seconds(F.min("timestamp")).alias("first_ts"),
        F.timestamp_seconds(F.max("timestamp")).alias("last_ts"),
    )


def silent_sensors(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalog sensors with no accepted reading."""
    heard = readings.select("sensor_id").distinct()
    return catalog.join(heard, "sensor_id", "left_anti").select("sensor_id", "sensor_name", "room", "home_id")


def catalog_issues(catalog: DataFrame) -> DataFrame:
    """One row per catalog sensor and descriptive-field problem."""
    room = F.col("room")
    bad_pos = (F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180) | (F.col("lon") > 180)
    issues = F.array(
        F.when(F.col("sensor_name").isNull(), F.lit("null_name")),
        F.when(room.isNull(), F.lit("null_room")),
        F.when(room.isNotNull() & ~room.rlike(LOWER_SNAKE), F.lit("room_spelling")),
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_position")),
        F.when(F.coalesce(bad_pos, F.lit(False)), F.lit("bad_position")),
    )
    return (
        catalog.select("sensor_id", F.explode(F.array_compact(issues)).alias("issue"))
    )


def json_reject_summary(norm_decoded: DataFrame, power_decoded: DataFrame) -> DataFrame:
    """Rejected JSON messages per topic and reason."""
    both = (
        norm_decoded.select(F.lit("norm").alias("topic"), "reason")
        .unionByName(power_decoded.select(F.lit("power").alias("topic"), "reason"))
    )
    return both.where(F.col("reason").isNotNull()).groupBy("topic", "reason").agg(
        F.count("*").alias("rejects")
    )


def approx_active_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per UTC day."""
    return readings.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("active_sensors_est")
    )
