"""Readers for the stored tables and message logs.

Every reader passes an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored table, ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_readings")


def price_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_ticks")


def norm_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "norm_messages")


def power_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "power_messages")


def power_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "power_points")


def sensor_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_catalog")


def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_lines")
