"""What a household's own sensors say about it: unmetered load, and load curves without holes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import strip_whitespace
from ..functions.timeparts import SECONDS_PER_DAY, utc_day_of_ms
from .joins import lookup_side
from .scans import with_next

MAINS = "mains"
# Steps that are searched for the next one together; longer histories take several such spans.
STEPS_PER_SPAN = 1 << 14


def unmetered_load(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per home and UTC day, the mean mains power beside that of the appliances metered behind it.

    A sensor's load is the mean ``Pkw`` of its points that day. Days that lack points
    of a mains meter or of every appliance are left out. The remainder can be negative
    where appliances reported at busier times than the mains meter.
    """
    loads = (
        points.where(F.col("Pkw").isNotNull())
        .groupBy("sensor_id", utc_day_of_ms(F.col("time_ms")).alias("day")).agg(F.avg("Pkw").alias("_kw"))
    )
    is_mains = F.coalesce(F.lower(strip_whitespace(F.col("sensor_name"))) == MAINS, F.lit(False))
    sensors = catalog.select(F.col("sensor_id").cast("string").alias("sensor_id"), "home_id", is_mains.alias("_mains"))
    mains, appliance = F.when(F.col("_mains"), F.col("_kw")), F.when(~F.col("_mains"), F.col("_kw"))
    return (
        loads.join(lookup_side(sensors), "sensor_id").groupBy("home_id", "day")
        .agg(F.sum(mains).alias("mains_kw"), F.sum(appliance).alias("appliances_kw"), F.count(appliance).alias("appliances"))
        .where(F.col("mains_kw").isNotNull() & (F.col("appliances") > 0))
        .withColumn("unmetered_kw", F.col("mains_kw") - F.col("appliances_kw"))
        .withColumn("unmetered_share", F.when(F.col("mains_kw") != 0, F.col("unmetered_kw") / F.col("mains_kw")))
    )


def filled_load_curve(points: DataFrame, step_s: int = 3600) -> DataFrame:
    """Mean ``Pkw`` of each sensor for every epoch-aligned step from its first point to its last.

    A step without points has ``samples`` 0 and lies on the straight line between its
    neighbours with points. Points are reduced to steps first, so only steps are sorted.
    """
    steps = (
        points.where(F.col("Pkw").isNotNull())
        .groupBy("sensor_id", F.floor(F.col("time_ms") / (step_s * 1000)).alias("_step"))
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("Pkw").alias("_kw"))
        .withColumn("_span", F.floor(F.col("_step") / STEPS_PER_SPAN))
    )
    known = with_next(steps, ["sensor_id"], "_span", ["_step"], ["_step", "_kw"], prefix="_next")
    until = F.coalesce(F.col("_next_step") - 1, F.col("_step"))
    filled = known.withColumn("_at", F.explode(F.sequence("_step", until)))
    own = F.col("_at") == F.col("_step")
    slope = (F.col("_next_kw") - F.col("_kw")) / (F.col("_next_step") - F.col("_step"))
    return filled.select(
        "sensor_id", F.timestamp_seconds(F.col("_at") * step_s).alias("step_start"),
        F.when(own, F.col("_n")).otherwise(0).cast("long").alias("samples"),
        F.when(own, F.col("_kw")).otherwise(F.col("_kw") + slope * (F.col("_at") - F.col("_step"))).alias("pkw"),
    )


def load_forecast(points: DataFrame, day: int) -> DataFrame:
    """Each sensor's mean power in every hour of ``day`` (days since 1970), forecast from the days before.

    The forecast is the mean of the sensor's hour of day over its past, drawn towards the sensor's
    overall mean: an hour seen on ``n`` days has the weight ``n / (n + 7)``, so a week of
    evidence counts as much as the overall mean. Sensors without earlier points are left out.
    """
    hour = F.floor(F.col("time_ms") / 3_600_000)
    hours = (
        points.where(F.col("Pkw").isNotNull() & F.col("sensor_id").isNotNull() & (hour < (day + 1) * 24))
        .groupBy("sensor_id", hour.alias("_hour")).agg(F.sum("Pkw").alias("_sum"), F.count("Pkw").alias("_n"))
        .withColumn("_past", F.col("_hour") < day * 24).withColumn("_of_day", F.pmod("_hour", F.lit(24)).cast("int"))
    )
    past = F.col("_past")
    by_hour = hours.groupBy("sensor_id", "_of_day").agg(
        F.sum(F.when(past, F.col("_sum"))).alias("_sum"), F.sum(F.when(past, F.col("_n"))).alias("_n"),
        F.count(F.when(past, True)).alias("_days"), F.max(F.when(~past, F.col("_sum") / F.col("_n"))).alias("actual_kw"))
    sensors = by_hour.groupBy("sensor_id").agg(
        (F.sum("_sum") / F.sum("_n")).alias("_mean"),
        F.map_from_entries(F.collect_list(F.struct("_of_day", F.struct("_sum", "_n", "_days", "actual_kw")))).alias("_hours"))
    each = sensors.where("_mean is not null").withColumn("_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    seen = F.try_element_at("_hours", F.col("_of_day"))
    weight = F.coalesce(seen["_days"], F.lit(0)) / (F.coalesce(seen["_days"], F.lit(0)) + 7)
    usual = F.coalesce(seen["_sum"] / seen["_n"], F.col("_mean"))
    return each.select(
        "sensor_id", F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY) + F.col("_of_day") * 3600).alias("hour_start"),
        (F.col("_mean") + weight * (usual - F.col("_mean"))).alias("forecast_kw"), seen["actual_kw"].alias("actual_kw"))
