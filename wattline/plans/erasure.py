"""Erase what is stored about chosen homes from every table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_long, strip_spaces
from ..operators.archive import sensor_of_file
from ..operators.joins import lookup_side

# The number after the first "sensor_id" key, also in messages that were cut off.
_JSON_SENSOR = r'(?s)^.*?"sensor_id" *: *(?:"? *([0-9]+))?'


def _id(text: Column) -> Column:
    return parse_long(strip_spaces(text.cast("string")))


def _json_id(value: Column) -> Column:
    return _id(F.regexp_extract(value, _JSON_SENSOR, 1))


# Where each table names the sensor that a row is about.
SENSORS = {
    "sensor_catalog": lambda: [_id(F.col("sensor_id"))],
    "raw_readings": lambda: [_id(F.col("key")), _id(F.get(F.split("value", ",", -1), F.lit(1)))],
    "norm_messages": lambda: [_id(F.col("key")), _json_id(F.col("value"))],
    "power_messages": lambda: [_id(F.col("key")), _json_id(F.col("value"))],
    "power_points": lambda: [_id(F.col("sensor_id"))],
    "archive_lines": lambda: [sensor_of_file(F.col("file_name"))],
}


def run_erase_homes(spark: SparkSession, tables: dict[str, DataFrame], home_ids: Iterable[int], out_dir: str) -> DataFrame:
    """Write each of ``tables`` to ``out_dir/<name>`` without the rows of these homes' sensors.

    ``tables`` holds ``sensor_catalog``, which says which sensors a home has, and any others of
    ``SENSORS``. All other rows are written as they are, copies and rows that name no sensor
    included. The tables themselves stay: the caller replaces them once all are written.
    Returns ``table_name, rows_before, rows_deleted, rows_left``, one row per table.
    """
    homes = F.col("home_id").isin(list(home_ids))
    gone = lookup_side(tables["sensor_catalog"].where(homes).select(_id(F.col("sensor_id")).alias("_gone")).distinct())
    reports = []
    for name, table in tables.items():
        marked = table
        flags = []
        for k, sensor in enumerate(SENSORS[name]()):
            found = gone.select(F.col("_gone").alias(f"_gone_{k}"))
            marked = marked.join(found, sensor == F.col(f"_gone_{k}"), "left")
            flags.append(F.col(f"_gone_{k}").isNotNull())
        erased = reduce(Column.__or__, flags)
        marked.where(~erased).select(*table.columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        deleted = F.count(F.when(erased, True))
        reports.append(marked.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"), deleted.alias("rows_deleted"),
            (F.count(F.lit(1)) - deleted).alias("rows_left")))
    return reduce(DataFrame.unionByName, reports)
