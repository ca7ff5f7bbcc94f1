"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the ``<table>.parquet``
inputs and returns a lazy DataFrame with the query's documented columns.
Parameters have defaults and can be passed by keyword.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import SECONDS_PER_DAY, utc_day
from ..operators import codec, households, messages, normalize, points, power, prices, quality, rollups, upkeep
from ..operators.asof import asof_join
from ..operators.joins import lookup_side
from ..operators.layout import by_sensor
from ..operators.normalize import ACCEPTED, REJECTED, UNKNOWN_SENSOR
from ..schemas import NORMALIZED_FIELDS, POWER_FIELDS
from ..session import run_folder
from ..sources import tables as T
from . import jobs
from .erasure import SENSORS, run_erase_homes
from .hourly import write_hours
from .sample_store import SAMPLE_COLUMNS, read_samples, shrink_aged, write_samples

NORMALIZE_COLUMNS = ["seq", "status", "reason", "timestamp", "sensor_id", "V", "I",
                     "sensor_name", "room", "lat", "lon", "value"]
POWER_RECORD_COLUMNS = ["seq", "timestamp", "sensor_id", "sensor_name", "room", "lat", "lon",
                        "V", "I", "Pkw", "price", "power_cons"]
POINT_COLUMNS = ["measurement", "time_ms", "sensor_id", "sensor_name", "room",
                 "V", "I", "Pkw", "power_cons", "seq"]


# ---- raw meter lines -------------------------------------------------------

def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize(T.raw_readings(spark, base_dir), T.sensor_catalog(spark, base_dir))


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _outcomes(spark, base_dir).where(F.col("status") == ACCEPTED).drop("status", "reason")


def filter_arity(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = messages.one_per_seq(T.raw_readings(spark, base_dir).select("seq", "value"))
    return normalize.filter_arity(raw).select("seq", "value", "fields")


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = messages.one_per_seq(T.raw_readings(spark, base_dir).select("seq", "value"))
    return normalize.parse_readings(raw).select("seq", "timestamp", "sensor_id", "V", "I")


def route_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _outcomes(spark, base_dir).where(F.col("status") == REJECTED)
    return out.select("seq", "reason", "value", "publish_time")


def enrich_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_readings(spark, base_dir)
    return normalize.enrich_sensors(parsed, T.sensor_catalog(spark, base_dir)).select(
        "seq", "timestamp", "sensor_id", "V", "I", "sensor_name", "room", "lat", "lon", "home_id"
    )


def normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _outcomes(spark, base_dir).select(*NORMALIZE_COLUMNS)


def encode_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.encode_normalized(_accepted(spark, base_dir))


def power_kw(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = _accepted(spark, base_dir)
    return acc.select("seq", "V", "I", power.power_kw(F.col("V"), F.col("I")).alias("Pkw"))


def asof_price(spark: SparkSession, base_dir: str) -> DataFrame:
    priced = power.with_price(_accepted(spark, base_dir), T.price_ticks(spark, base_dir))
    return priced.select("seq", "timestamp", "price", "tick_seq")


def sample_cost(spark: SparkSession, base_dir: str, sample_seconds: int = 1) -> DataFrame:
    priced = power.with_price(_accepted(spark, base_dir), T.price_ticks(spark, base_dir))
    return power.with_power(priced, sample_seconds).select("seq", "Pkw", "price", "power_cons")


def power_records(spark: SparkSession, base_dir: str) -> DataFrame:
    priced = power.with_price(_accepted(spark, base_dir), T.price_ticks(spark, base_dir))
    return power.power_records(priced).select(*POWER_RECORD_COLUMNS)


def encode_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.encode_power(power_records(spark, base_dir))


def arrival_order_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price each reading with the last valid tick published before the reading arrived."""
    acc = _accepted(spark, base_dir)
    ticks = prices.valid_ticks(T.price_ticks(spark, base_dir)).withColumn(
        "pub_ms", F.unix_millis("publish_time"))
    best = F.max_by(F.struct("price", "seq"), F.col("seq"))
    per_ms = ticks.groupBy("pub_ms").agg(best.alias("t")).select("pub_ms", "t.price", "t.seq")
    iv = prices.intervals_from_points(per_ms, "pub_ms", 86_400_000)
    priced = asof_join(acc, F.unix_millis("publish_time"), iv, ["price", "seq"], prefix="_t_")
    price = F.coalesce(F.col("_t_price"), F.lit(power.DEFAULT_PRICE))
    return priced.select(
        "seq", price.alias("price"), F.col("_t_seq").alias("tick_seq"),
        power.sample_cost(power.power_kw(F.col("V"), F.col("I")), price).alias("power_cons"),
    )


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reject_summary(_outcomes(spark, base_dir))


def unknown_sensor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    outcomes = _outcomes(spark, base_dir).where(F.col("reason") == UNKNOWN_SENSOR).select("seq", "value")
    unknown = normalize.parse_readings(outcomes)
    return quality.unknown_sensor_report(unknown)


def sensor_gaps(spark: SparkSession, base_dir: str, min_gap_s: int = 3600) -> DataFrame:
    return quality.sensor_gaps(_accepted(spark, base_dir), min_gap_s)


def sensor_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sensor_completeness(_accepted(spark, base_dir))


def late_readings(spark: SparkSession, base_dir: str, max_lag_ms: int = 300_000) -> DataFrame:
    return quality.late_readings(_accepted(spark, base_dir), max_lag_ms)


def reading_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reading_quality_profile(_accepted(spark, base_dir))


def silent_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.silent_sensors(T.sensor_catalog(spark, base_dir), _accepted(spark, base_dir))


def approx_active_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_active_sensors(_accepted(spark, base_dir))


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.duplicate_payloads(T.raw_readings(spark, base_dir))


def dedupe_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.dedupe_raw(T.raw_readings(spark, base_dir))


# ---- catalog ---------------------------------------------------------------

def catalog_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.catalog_issues(T.sensor_catalog(spark, base_dir))


# ---- JSON topics -----------------------------------------------------------

def decode_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    out = codec.decode_normalized_messages(T.norm_messages(spark, base_dir))
    return out.select("seq", "reason", "timestamp", "sensor_id", "V", "I",
                      "sensor_name", "room", "lat", "lon")


def decode_power(spark: SparkSession, base_dir: str) -> DataFrame:
    out = codec.decode_power_messages(T.power_messages(spark, base_dir))
    return out.select("seq", "reason", "timestamp", "sensor_id", "sensor_name", "room",
                      "lat", "lon", "V", "I", "Pkw", "price", "power_cons")


def _loaded_points(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = codec.decode_power_messages(T.power_messages(spark, base_dir))
    return power.to_points(decoded.where(F.col("reason").isNull()))


def load_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _loaded_points(spark, base_dir).select(*POINT_COLUMNS)


def to_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return power.point_maps(_loaded_points(spark, base_dir))


def json_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.json_reject_summary(
        codec.decode_normalized_messages(T.norm_messages(spark, base_dir)),
        codec.decode_power_messages(T.power_messages(spark, base_dir)),
    )


# ---- price ticks -----------------------------------------------------------

def parse_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.parse_prices(T.price_ticks(spark, base_dir)).select("seq", "tick_time", "price", "reason")


def price_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_intervals(T.price_ticks(spark, base_dir))


def price_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_daily_stats(T.price_ticks(spark, base_dir))


def price_gaps(spark: SparkSession, base_dir: str, max_gap_s: int = 60) -> DataFrame:
    return prices.price_gaps(T.price_ticks(spark, base_dir), max_gap_s)


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.latest_price(T.price_ticks(spark, base_dir))


def late_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.late_ticks(T.price_ticks(spark, base_dir))


# ---- stored points ---------------------------------------------------------

def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return points.upsert_points(T.power_points(spark, base_dir))


def upsert_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept(spark, base_dir)


# Default selection: the mains meter's second week of data.
SELECT_LO_MS = 1736726400000   # 2025-01-13 00:00 UTC
SELECT_HI_MS = 1737331200000   # 2025-01-20 00:00 UTC
SELECT_SENSORS = ("4200000003",)


def select_series(spark: SparkSession, base_dir: str, lo_ms: int = SELECT_LO_MS, hi_ms: int = SELECT_HI_MS,
                  sensor_ids: Iterable[str] = SELECT_SENSORS) -> DataFrame:
    return points.select_series(T.power_points(spark, base_dir), lo_ms, hi_ms, sensor_ids)


def consumption_by_window(spark: SparkSession, base_dir: str, width_s: int = 3600,
                          sample_seconds: int = 1) -> DataFrame:
    return rollups.consumption_by_window(_kept(spark, base_dir), width_s, sample_seconds)


def consumption_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.consumption_totals(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def latest_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.latest_by_sensor(_kept(spark, base_dir))


def line_protocol_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return points.line_protocol(_kept(spark, base_dir))


def cost_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return points.cost_reconciliation(T.power_points(spark, base_dir))


def merge_points(spark: SparkSession, base_dir: str) -> DataFrame:
    incoming = _loaded_points(spark, base_dir)
    return points.merge_points(T.power_points(spark, base_dir), incoming)


def hourly_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_load_profile(_kept(spark, base_dir))


def sensor_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.sensor_daily_energy(_kept(spark, base_dir))


def home_daily_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.home_daily_bill(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def home_monthly_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.home_monthly_bill(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def top_sensors_by_cost(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return rollups.top_sensors_by_cost(_kept(spark, base_dir), k)


def peak_demand_by_home(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.peak_demand_by_home(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def cost_share_by_room(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.cost_share_by_room(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def rolling_cost_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.rolling_cost_24h(_kept(spark, base_dir))


def day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.day_over_day_change(rollups.sensor_daily_energy(_kept(spark, base_dir)))


def standby_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.standby_power(_kept(spark, base_dir))


def appliance_on_sessions(spark: SparkSession, base_dir: str, on_kw: float = 0.05,
                          max_gap_s: int = 300) -> DataFrame:
    return rollups.appliance_on_sessions(_kept(spark, base_dir), on_kw, max_gap_s)


def approx_power_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_power_quantiles(_kept(spark, base_dir))


def downsample_points_job(spark: SparkSession, base_dir: str, keep_days: int = 7, width_s: int = 60) -> DataFrame:
    """The long-term store after its old days were replaced by one row per series and minute; totals stay."""
    path = f"{run_folder(spark, 'downsample')}/samples"
    write_samples(_kept(spark, base_dir), path)
    shrink_aged(spark, path, keep_days, width_s)
    return read_samples(spark, path).select(*SAMPLE_COLUMNS)


def store_upkeep_job(spark: SparkSession, base_dir: str, keep_days: int = 3, width_s: int = 60) -> DataFrame:
    """The long-term store after every night's upkeep: recent points, and one row per series and minute before."""
    paths = jobs.run_store_upkeep(spark, T.power_messages(spark, base_dir), run_folder(spark, "upkeep"), keep_days, width_s)
    return read_samples(spark, paths["samples"]).select(*SAMPLE_COLUMNS)


def retag_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored points under the catalog's current tags, so that a correction does not split a history."""
    return upkeep.retag_points(T.power_points(spark, base_dir), T.sensor_catalog(spark, base_dir)).select(*POINT_COLUMNS)


def tariff_period_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy and cost of each home in the cheap, middling and expensive thirds of each day's prices.

    After the day of the last tick one price is in force all day, which counts as ``low``.
    """
    ticks = T.price_ticks(spark, base_dir)
    homes = rollups.with_home(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))
    seconds = homes.withColumn("timestamp", F.floor(F.col("time_ms") / 1000))
    priced = power.with_price(seconds, ticks).withColumn("d", F.floor(F.col("timestamp") / SECONDS_PER_DAY))
    band = (
        F.when(F.col("tick_seq").isNull(), "none")
        .when(F.col("low_to").isNull() | (F.col("price") <= F.col("low_to")), "low")
        .when(F.col("price") <= F.col("mid_to"), "mid").otherwise("high")
    )
    return priced.join(lookup_side(prices.price_bands(ticks)), "d", "left").groupBy("home_id", band.alias("band")).agg(
        F.count("*").alias("samples"), rollups.energy_kwh(F.col("Pkw")).alias("energy_kwh"),
        F.sum("power_cons").alias("cost"))


# ---- households ------------------------------------------------------------

def unmetered_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each home's mains power no appliance sensor accounts for."""
    return households.unmetered_load(_kept(spark, base_dir), T.sensor_catalog(spark, base_dir))


def filled_load_curve(spark: SparkSession, base_dir: str, step_s: int = 3600) -> DataFrame:
    """Each sensor's power at a regular step without holes, as charts and models need it."""
    return households.filled_load_curve(_kept(spark, base_dir), step_s)


def load_forecast(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Hourly power of each sensor on ``day`` (ISO date, by default the last with points), forecast from earlier days."""
    kept = _kept(spark, base_dir)
    if day is None:
        number = T.power_points(spark, base_dir).agg(F.max(F.floor(F.col("time_ms") / (SECONDS_PER_DAY * 1000)))).first()[0] or 0
    else:
        number = (date.fromisoformat(day) - date(1970, 1, 1)).days
    return households.load_forecast(kept, number)


def erase_homes_job(spark: SparkSession, base_dir: str, home_ids: Iterable[int] | None = None) -> DataFrame:
    """Rows deleted from each table when homes leave and ask for their data to be erased."""
    catalog = T.sensor_catalog(spark, base_dir)
    if home_ids is None:
        owner = catalog.where(F.col("sensor_id") == int(SELECT_SENSORS[0])).select("home_id").distinct()
        home_ids = [r.home_id for r in owner.collect()]
    tables = {name: T.read_table(spark, base_dir, name) for name in SENSORS}
    return run_erase_homes(spark, tables, [int(h) for h in home_ids if h is not None], run_folder(spark, "erased"))


# ---- meter archives --------------------------------------------------------


def archive_to_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored points and, where they leave time uncovered, the priced samples of the uploaded archives."""
    out = run_folder(spark, "archive")
    write_samples(_kept(spark, base_dir), f"{out}/samples")
    jobs.run_archive_to_store(spark, T.archive_lines(spark, base_dir), T.price_ticks(spark, base_dir),
                              T.sensor_catalog(spark, base_dir), f"{out}/samples", out)
    return read_samples(spark, f"{out}/samples").select(*[c for c in SAMPLE_COLUMNS if c != "samples"])


# ---- additional reports ------------------------------------------------------

def hourly_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """When is electricity cheap: time-weighted price in force per UTC hour of day."""
    return prices.hourly_price_profile(T.price_ticks(spark, base_dir))
