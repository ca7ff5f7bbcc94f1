"""How records are spread over partitions before a keyed sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def by_sensor(records: DataFrame, order: Sequence[str], partitions: int | None = None,
              split_sensors: bool = False) -> DataFrame:
    """``records`` partitioned by ``order[0]``, the sensor, and sorted by all of ``order`` within partitions.

    ``partitions`` defaults to the session's shuffle partitions. A sensor has all
    its rows in one partition. With ``split_sensors`` partitions are ranges
    over the whole ``order`` instead: about equally full, however many rows one
    sensor has, and read in turn they still give each sensor's rows in order.
    Finding the ranges samples ``records``, so they should be cheap to read.
    """
    count = [partitions] if partitions else []
    if split_sensors:
        spread = records.repartitionByRange(*count, *order)
    else:
        spread = records.repartition(*count, order[0])
    return spread.sortWithinPartitions(*order)
