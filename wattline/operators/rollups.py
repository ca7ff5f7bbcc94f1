"""Energy and cost rollups over stored time-series points.

Inputs are points as kept by ``upsert_points``. Each point is one sample of
``sample_seconds`` (default 1), so ``energy_kwh = sum(Pkw) * sample_seconds /
3600`` and ``cost = sum(power_cons)``. Days, hours and windows are epoch
aligned in UTC. Every rollup is a hash aggregate on keys that include time, so
partial aggregation absorbs a hot sensor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import SECONDS_PER_DAY, utc_day_of_ms
from .joins import lookup_side


def _seconds(time_ms: str = "time_ms") -> Column:
    return F.floor(F.col(time_ms) / 1000)


def energy_kwh(pkw: Column, sample_seconds: int = 1) -> Column:
    total = F.sum(pkw)
    if sample_seconds != 1:
        total = total * F.lit(float(sample_seconds))
    return total / F.lit(3600.0)


def with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("day", utc_day_of_ms(F.col("time_ms")))


def with_home(points: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``home_id`` from the catalog row whose id, as decimal text, equals the ``sensor_id`` tag."""
    homes = catalog.select(F.col("sensor_id").cast("string").alias("_cat_id"), "home_id")
    side = lookup_side(homes)
    return points.join(side, points["sensor_id"] == side["_cat_id"], how).drop("_cat_id")


def consumption_by_window(points: DataFrame, width_s: int = 3600, sample_seconds: int = 1) -> DataFrame:
    start = F.floor(_seconds() / width_s).cast("bigint") * width_s
    return (
        points.groupBy("sensor_id", start.alias("_ws"))
        .agg(
            F.count("*").alias("samples"),
            energy_kwh(F.col("Pkw"), sample_seconds).alias("energy_kwh"),
            F.sum("power_cons").alias("cost"),
            F.min("Pkw").alias("min_pkw"), F.avg("Pkw").alias("avg_pkw"), F.max("Pkw").alias("max_pkw"),
            F.min("V").alias("min_v"), F.avg("V").alias("avg_v"), F.max("V").alias("max_v"),
            F.min("I").alias("min_i"), F.avg("I").alias("avg_i"), F.max("I").alias("max_i"),
        )
        .select(
            "sensor_id",
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + width_s).alias("window_end"),
            "samples", "energy_kwh", "cost",
            "min_pkw", "avg_pkw", "max_pkw", "min_v", "avg_v", "max_v", "min_i", "avg_i", "max_i",
        )
    )


_LEVELS = {0: "sensor", 1: "room", 3: "home", 7: "all"}


def consumption_totals(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Totals per sensor, room, home and overall, with the grouping level.

    Points are added up per sensor first, so the rollup copies sums, not points.
    """
    level = F.lit(None).cast("string")
    gid = F.col("_gid")
    for g, name in _LEVELS.items():
        level = F.when(gid == g, F.lit(name)).otherwise(level)
    keys = ["home_id", "room", "sensor_id"]
    sums = with_home(points, catalog, "left").groupBy(*keys).agg(
        F.count("*").alias("samples"), F.sum("Pkw").alias("Pkw"), F.sum("power_cons").alias("power_cons"))
    return (
        sums.rollup(*keys)
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("samples").alias("samples"),
            energy_kwh(F.col("Pkw")).alias("energy_kwh"),
            F.sum("power_cons").alias("cost"),
        )
        .select(level.alias("level"), "home_id", "room", "sensor_id", "samples", "energy_kwh", "cost")
    )


def latest_by_sensor(points: DataFrame) -> DataFrame:
    """Per ``sensor_id`` tag: the point with the greatest time, then the highest ``seq``."""
    cols = ["time_ms", "sensor_name", "room", "V", "I", "Pkw", "power_cons", "seq"]
    best = F.max_by(F.struct(*cols), F.struct("time_ms", "seq"))
    return points.groupBy("sensor_id").agg(best.alias("_p")).select(
        "sensor_id", *[F.col(f"_p.{c}").alias(c) for c in cols]
    )


def sensor_daily_energy(points: DataFrame) -> DataFrame:
    return (
        with_day(points).groupBy("sensor_id", "day")
        .agg(F.count("*").alias("samples"), energy_kwh(F.col("Pkw")).alias("energy_kwh"),
             F.sum("power_cons").alias("cost"))
    )


def hourly_load_profile(points: DataFrame) -> DataFrame:
    hour = F.floor(F.pmod(_seconds(), SECONDS_PER_DAY) / 3600).cast("int")
    return points.groupBy("sensor_name", hour.alias("hour_of_day")).agg(
        F.count("*").alias("samples"), F.avg("Pkw").alias("avg_pkw"), F.max("Pkw").alias("max_pkw")
    )


def home_daily_bill(points: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        with_day(with_home(points, catalog)).groupBy("home_id", "day")
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("sensor_id").alias("sensors"),
            energy_kwh(F.col("Pkw")).alias("energy_kwh"),
            F.sum("power_cons").alias("cost"),
        )
    )


def home_monthly_bill(points: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        with_day(with_home(points, catalog))
        .groupBy("home_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.count_distinct("day").alias("days"),
            energy_kwh(F.col("Pkw")).alias("energy_kwh"),
            F.sum("power_cons").alias("cost"),
        )
    )


def top_sensors_by_cost(points: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most expensive sensors per UTC day (cost desc, ``sensor_id`` asc).

    Two-stage top-k: the day's sensors are split by a hash of the id into
    ``salt_buckets`` groups, each keeps its own top ``k``, and the final rank
    runs over at most ``k * salt_buckets`` candidates per day. The global top
    ``k`` always survives the first stage, so the result is exact.
    """
    daily = (
        with_day(points).where(F.col("sensor_id").isNotNull())
        .groupBy("day", "sensor_id").agg(F.sum("power_cons").alias("cost"))
        .where(F.col("cost").isNotNull())
    )
    order = [F.col("cost").desc(), F.col("sensor_id").asc()]
    salt = F.pmod(F.xxhash64("sensor_id"), F.lit(salt_buckets))
    first = (
        daily.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "sensor_id", "cost")


def peak_demand_by_home(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each home's highest one-second combined draw per UTC day, and when it first happened."""
    per_second = (
        with_home(points, catalog)
        .groupBy("home_id", "time_ms")
        .agg(F.sum("Pkw").alias("demand"), F.count("Pkw").alias("n"))
        .where(F.col("demand").isNotNull())
    )
    best = F.max_by(F.struct("demand", "time_ms", "n"), F.struct(F.col("demand"), -F.col("time_ms")))
    return (
        with_day(per_second).groupBy("home_id", "day").agg(best.alias("_p"))
        .select(
            "home_id", "day",
            F.col("_p.demand").alias("peak_kw"),
            F.timestamp_millis(F.col("_p.time_ms")).alias("peak_time"),
            F.col("_p.n").alias("sensors_at_peak"),
        )
    )


def cost_share_by_room(points: DataFrame, catalog: DataFrame) -> DataFrame:
    rooms = (
        with_day(with_home(points, catalog))
        .groupBy("home_id", "room", "day").agg(F.sum("power_cons").alias("cost"))
    )
    home_cost = F.sum("cost").over(Window.partitionBy("home_id", "day"))
    return rooms.withColumn("home_cost", home_cost).withColumn(
        "share", F.when(F.col("home_cost") != 0, F.col("cost") / F.col("home_cost"))
    )


def rolling_cost_24h(points: DataFrame) -> DataFrame:
    """Per sensor, 24-hour windows sliding by one hour; each point lies in 24 windows.

    Points are first summed per sensor and hour, so only the hourly partials are
    fanned out to the 24 windows that contain them.
    """
    hourly = points.groupBy("sensor_id", (F.floor(_seconds() / 3600)).alias("_h")).agg(
        F.count("*").alias("_n"), F.sum("Pkw").alias("_pkw"), F.sum("power_cons").alias("_cost")
    )
    fanned = hourly.withColumn("_ws", F.explode(F.sequence(F.col("_h") - 23, F.col("_h"))))
    return (
        fanned.groupBy("sensor_id", "_ws")
        .agg(F.sum("_n").alias("samples"), (F.sum("_pkw") / F.lit(3600.0)).alias("energy_kwh"),
             F.sum("_cost").alias("cost"))
        .select(
            "sensor_id",
            F.timestamp_seconds(F.col("_ws") * 3600).alias("window_start"),
            F.timestamp_seconds((F.col("_ws") + 24) * 3600).alias("window_end"),
            "samples", "energy_kwh", "cost",
        )
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each sensor-day's energy beside the same sensor's previous calendar day.

    The lag runs per sensor over days, whose count is bounded by the time span.
    """
    w = Window.partitionBy("sensor_id").orderBy("day")
    prev_day, prev_e = F.lag("day").over(w), F.lag("energy_kwh").over(w)
    prev = F.when(prev_day == F.date_sub(F.col("day"), 1), prev_e)
    return (
        daily.select("sensor_id", "day", "energy_kwh")
        .withColumn("prev_energy_kwh", prev)
        .withColumn("change_kwh", F.col("energy_kwh") - F.col("prev_energy_kwh"))
    )


def standby_power(points: DataFrame) -> DataFrame:
    hourly = (
        points.where(F.col("Pkw").isNotNull())
        .groupBy("sensor_id", (F.floor(_seconds() / 3600)).alias("_h"))
        .agg(F.avg("Pkw").alias("hourly_kw"))
    )
    lowest = F.min_by(F.col("_h"), F.struct("hourly_kw", "_h"))
    return (
        hourly.groupBy("sensor_id", F.date_from_unix_date(F.floor(F.col("_h") / 24).cast("int")).alias("day"))
        .agg(F.min("hourly_kw").alias("standby_kw"), F.count("*").alias("hours"), lowest.alias("_sh"))
        .select("sensor_id", "day", "standby_kw", "hours",
                F.timestamp_seconds(F.col("_sh") * 3600).alias("standby_hour"))
    )


def appliance_on_sessions(points: DataFrame, on_kw: float = 0.05, max_gap_s: int = 300) -> DataFrame:
    """Runs of consecutive 'on' points per sensor (``Pkw > on_kw``), split by gaps over ``max_gap_s``.

    A point starts a session when it is on and the previous point is off, missing or
    too far back. Sessions are built per sensor and day, so a hot sensor spreads over
    many tasks; then those that hold the first or last point of a day, two a day at
    most, are joined across midnight.
    """
    # At least as long as a gap may be, so that no session can skip a whole span.
    span_ms = max(SECONDS_PER_DAY, max_gap_s) * 1000
    gap_ms = max_gap_s * 1000
    day = Window.partitionBy("sensor_id", "_d").orderBy("time_ms", "seq")
    before = F.lag(F.struct("time_ms", "_on")).over(day)
    p = points.select(
        "sensor_id", "time_ms", "seq", "Pkw", "power_cons",
        F.coalesce(F.col("Pkw") > on_kw, F.lit(False)).alias("_on"),
        F.floor(F.col("time_ms") / span_ms).alias("_d"),
    ).withColumn("_before", before).withColumn("_last", F.lead(F.lit(True)).over(day).isNull())
    first = F.col("_before").isNull()
    starts = F.col("_on") & (first | ~F.col("_before._on") | (F.col("time_ms") - F.col("_before.time_ms") > gap_ms))
    parts = (
        p.withColumn("_first", first).withColumn("_n", F.sum(starts.cast("int")).over(day)).where("_on")
        .groupBy("sensor_id", "_d", "_n").agg(
            F.min("time_ms").alias("start_ms"), F.max("time_ms").alias("end_ms"), F.count("*").alias("points"),
            F.sum("Pkw").alias("Pkw"), F.sum("power_cons").alias("cost"),
            F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    )
    # Parts inside a day are whole sessions: each is a group of its own.
    parts = parts.withColumn("_alone", F.when(~(F.col("_first") | F.col("_last")), F.struct("_d", "_n")))
    line = Window.partitionBy("sensor_id", "_alone").orderBy("_d", "_n")
    prior = F.lag(F.struct("end_ms", "_last")).over(line)
    goes_on = F.coalesce(F.col("_first") & prior["_last"] & (F.col("start_ms") - prior["end_ms"] <= gap_ms), F.lit(False))
    return (
        parts.withColumn("_new", (~goes_on).cast("int")).withColumn("_session", F.sum("_new").over(line))
        .groupBy("sensor_id", "_alone", "_session")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("points").alias("points"),
             energy_kwh(F.col("Pkw")).alias("energy_kwh"), F.sum("cost").alias("cost"))
        .drop("_alone", "_session")
    )


def approx_power_quantiles(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ``Pkw`` per sensor; rank error about 1/accuracy."""
    q = F.percentile_approx("Pkw", [0.5, 0.95], accuracy)
    return (
        points.where(F.col("Pkw").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count("Pkw").alias("samples"), q.alias("_q"))
        .select("sensor_id", "samples", F.col("_q")[0].alias("p50_kw"), F.col("_q")[1].alias("p95_kw"))
    )
