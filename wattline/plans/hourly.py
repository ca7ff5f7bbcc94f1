"""Hourly energy and cost per sensor, kept as a table by UTC date and refreshed by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rollups import energy_kwh
from ..schemas import columns
from ..session import ensure_checkpoint_dir
from .store import DATE, days_test, folder_exists, on_days, overwrite_partitions, with_date

VALUES = ["samples", "energy_kwh", "cost"]
HOUR = columns("sensor_id string, hour_start timestamp, samples long, energy_kwh double, cost double")
REPORT_COLUMNS = [*HOUR.names, *[f"old_{c}" for c in VALUES], "touched"]
MS_PER_HOUR = 3_600_000


def hourly_consumption(points: DataFrame, *extra: Column) -> DataFrame:
    """Samples, energy and cost per ``sensor_id`` tag and UTC hour, with the hour's date.

    Points whose time lies beyond the calendar belong to no hour.
    """
    hour = F.timestamp_millis(F.col("time_ms") - F.pmod("time_ms", F.lit(MS_PER_HOUR)))
    return with_date(points).where(f"{DATE} is not null").groupBy("sensor_id", hour.alias("hour_start"), DATE).agg(
        F.count("*").alias("samples"), energy_kwh(F.col("Pkw")).alias("energy_kwh"), F.sum("power_cons").alias("cost"), *extra)


def write_hours(points: DataFrame, path: str) -> None:
    """Compute the table afresh from all kept points."""
    hourly_consumption(points).write.mode("overwrite").partitionBy(DATE).parquet(path)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*HOUR.fields, T.StructField(DATE, T.DateType())])
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def refresh_hours(spark: SparkSession, path: str, merged: DataFrame) -> DataFrame:
    """Rewrite the dates of ``merged``, all points of the dates that a load touched, and report the change.

    ``origin`` of ``merged`` tells incoming points from stored ones. The report holds every
    hour of the table with its values before the load (null if it had no points) and whether
    it got any; hours of other dates are read from the table, not computed.
    """
    ensure_checkpoint_dir(spark)
    stored = read_hours(spark, path)
    touched = F.max(F.col("origin") == "incoming").alias("touched")
    new = hourly_consumption(merged, touched)
    days = [r[0] for r in merged.select(F.unix_date(DATE)).distinct().collect()]
    old = on_days(stored, days).select(
        F.col("sensor_id").alias("_id"), F.col("hour_start").alias("_hour"), *[F.col(c).alias(f"old_{c}") for c in VALUES])
    same_hour = (F.col("hour_start") == F.col("_hour")) & F.col("sensor_id").eqNullSafe(F.col("_id"))
    # The report must hold the old values before the table loses them.
    report = new.join(old, same_hour, "left").select(*REPORT_COLUMNS, DATE).checkpoint()
    overwrite_partitions(report.select(*HOUR.names, DATE), path)
    untouched = read_hours(spark, path).where(f"not ({days_test(days)})").select(
        *HOUR.names, *[F.col(c).alias(f"old_{c}") for c in VALUES], F.lit(False).alias("touched"))
    return report.select(*REPORT_COLUMNS).unionByName(untouched)
