"""Spreading records over the partitions of a keyed sink."""

from collections import Counter

from pyspark.sql import functions as F

from wattline.operators.layout import by_sensor


def test_a_sensor_with_very_many_rows_is_split_in_order(spark):
    n = 40_000
    # Sensor 0 has every second row, the others a thousandth each.
    sensor = F.when(F.col("id") % 2 == 0, 0).otherwise(1 + F.col("id") % 501)
    rows = spark.range(n).select(sensor.alias("sensor_id"), F.xxhash64("id").alias("timestamp"))
    spread = by_sensor(rows, ["sensor_id", "timestamp"], 16, split_sensors=True)
    found = [(r.part, r.sensor_id, r.timestamp)
             for r in spread.select(F.spark_partition_id().alias("part"), "*").collect()]
    assert len(found) == n
    assert max(Counter(part for part, _, _ in found).values()) <= 2 * n / 16
    assert [r[1:] for r in found] == sorted(r[1:] for r in found)
