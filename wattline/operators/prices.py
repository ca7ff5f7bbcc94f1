"""Price ticks: parsing, validity intervals, daily statistics and anomalies.

A tick's payload is a price per kWh as decimal text; its time is the message's
``event_time`` in whole epoch seconds. Within one second only the tick with the
highest ``seq`` counts. A price stays in force until the next counting tick and
never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_double, strip_whitespace
from ..functions.timeparts import SECONDS_PER_DAY
from .messages import one_per_seq
from .scans import with_next, with_running_max_before

BAD_NUMBER = "bad_number"


def parse_prices(ticks: DataFrame) -> DataFrame:
    """One row per tick message: ``seq, tick_time, price, reason`` (null price when unparseable)."""
    price = parse_double(strip_whitespace(F.col("value")))
    return one_per_seq(ticks).select(
        "seq",
        F.timestamp_seconds(F.unix_seconds("event_time")).alias("tick_time"),
        price.alias("price"),
        F.when(price.isNull(), F.lit(BAD_NUMBER)).alias("reason"),
        "publish_time",
    )


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Parseable ticks with ``tick_s``, their time in epoch seconds."""
    return (
        parse_prices(ticks)
        .where(F.col("reason").isNull())
        .select("seq", "price", F.unix_seconds("tick_time").alias("tick_s"), "publish_time")
    )


def counting_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per second: the highest ``seq`` among that second's valid ticks.

    Redelivered copies share their ``seq`` and payload, so picking the highest
    ``seq`` per second also drops them; no separate per-seq pass is needed.
    The rows are hash-partitioned once by day bucket, which serves both this
    aggregate and the ordered scan that turns ticks into intervals.
    """
    price = parse_double(strip_whitespace(F.col("value")))
    valid = ticks.select("seq", price.alias("price"), F.unix_seconds("event_time").alias("tick_s")).where(
        F.col("price").isNotNull()
    )
    best = F.max_by(F.struct("price", "seq"), F.col("seq"))
    return (
        valid.withColumn("_b", F.floor(F.col("tick_s") / SECONDS_PER_DAY))
        .repartition("_b")
        .groupBy("_b", "tick_s").agg(best.alias("t"))
        .select("tick_s", "t.price", "t.seq", "_b")
    )


def intervals_from_points(points: DataFrame, time_col: str, bucket_s: int) -> DataFrame:
    """Half-open validity intervals ``[lo, hi)`` of time-distinct points; ``hi`` null for the last.

    ``bucket_s`` only sizes the ordered scan's segments (see ``scans``); a
    ``_b`` column already holding those segments is reused.
    """
    keyed = points if "_b" in points.columns else points.withColumn("_b", F.floor(F.col(time_col) / bucket_s))
    nxt = with_next(keyed, [], "_b", [time_col], [time_col], prefix="_next_")
    return nxt.withColumnRenamed(time_col, "lo").withColumnRenamed(f"_next_{time_col}", "hi").drop("_b")


def price_intervals_s(ticks: DataFrame, bucket_s: int = SECONDS_PER_DAY) -> DataFrame:
    """Intervals in epoch seconds: ``lo, hi, price, seq``."""
    ticks_per_second = counting_ticks(ticks)
    if bucket_s != SECONDS_PER_DAY:
        ticks_per_second = ticks_per_second.drop("_b")
    return intervals_from_points(ticks_per_second, "tick_s", bucket_s).select("lo", "hi", "price", "seq")


def price_intervals(ticks: DataFrame) -> DataFrame:
    """Intervals with timestamp bounds, one per distinct counting tick second."""
    return price_intervals_s(ticks).select(
        F.timestamp_seconds("lo").alias("lo"),
        F.timestamp_seconds("hi").alias("hi"),
        "price",
        "seq",
    )


def latest_price(ticks: DataFrame) -> DataFrame:
    """The counting tick with the greatest time; no row when there is no valid tick."""
    last = F.max_by(F.struct("price", "tick_s", "seq"), F.col("tick_s"))
    return (
        counting_ticks(ticks).drop("_b").agg(last.alias("t"))
        .where(F.col("t").isNotNull())
        .select("t.price", F.timestamp_seconds("t.tick_s").alias("tick_time"), "t.seq")
    )


def price_gaps(ticks: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Intervals longer than ``max_gap_s`` seconds between consecutive counting ticks."""
    iv = price_intervals_s(ticks)
    return iv.where(F.col("hi").isNotNull() & ((F.col("hi") - F.col("lo")) > max_gap_s)).select(
        F.timestamp_seconds("lo").alias("lo"),
        F.timestamp_seconds("hi").alias("hi"),
        (F.col("hi") - F.col("lo")).alias("gap_s"),
    )


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose event time is earlier than that of a tick published before them.

    All tick messages count, valid or not, in ``publish_time`` order with ties
    broken by ``seq``. The running maximum is scanned per publish day.
    """
    t = one_per_seq(ticks).select(
        "seq", "event_time", "publish_time",
        F.unix_seconds("event_time").alias("ev_s"),
        F.floor(F.unix_seconds("publish_time") / SECONDS_PER_DAY).alias("_b"),
    )
    run = with_running_max_before(t, [], "_b", ["publish_time", "seq"], "ev_s", "_max_before")
    return run.where(F.col("ev_s") < F.col("_max_before")).select(
        "seq", "event_time", "publish_time", (F.col("_max_before") - F.col("ev_s")).alias("behind_s")
    )


def daily_pieces(intervals: DataFrame) -> DataFrame:
    """Intervals cut at UTC day edges: day number ``d``, ``price`` and seconds in force ``secs``.

    The last price lasts to the end of its day.
    """
    day0 = F.floor(F.col("lo") / SECONDS_PER_DAY)
    last_day = F.floor((F.coalesce(F.col("hi"), (day0 + 1) * SECONDS_PER_DAY) - 1) / SECONDS_PER_DAY)
    return (
        intervals.select("lo", "hi", "price", F.explode(F.sequence(day0, last_day)).alias("d"))
        .withColumn("end", F.coalesce(F.col("hi"), (F.col("d") + 1) * SECONDS_PER_DAY))
        .select(
            "d", "price",
            (F.least(F.col("end"), (F.col("d") + 1) * SECONDS_PER_DAY)
             - F.greatest(F.col("lo"), F.col("d") * SECONDS_PER_DAY)).alias("secs"),
        )
    )


def price_bands(ticks: DataFrame) -> DataFrame:
    """Price limits of each UTC day: ``d``, ``low_to`` and ``mid_to``.

    They are the smallest prices that at least a third and at least two thirds of
    the day's priced seconds do not exceed.
    """
    per_price = daily_pieces(price_intervals_s(ticks)).groupBy("d", "price").agg(F.sum("secs").alias("secs"))
    day = Window.partitionBy("d")
    upto = per_price.select(
        "d", "price", F.sum("secs").over(day.orderBy("price")).alias("upto"), F.sum("secs").over(day).alias("total"))
    return upto.groupBy("d").agg(
        F.min(F.when(F.col("upto") * 3 >= F.col("total"), F.col("price"))).alias("low_to"),
        F.min(F.when(F.col("upto") * 3 >= F.col("total") * 2, F.col("price"))).alias("mid_to"),
    )


def price_daily_stats(ticks: DataFrame) -> DataFrame:
    """Per UTC day from the first tick's day to the last's: tick count, range, mean, time-weighted mean.

    The time-weighted mean covers the day's seconds from the first tick on, with
    the price of ``price_intervals`` in force; the last price lasts to the end of
    its day. Each interval is cut at day edges, so the work is per (interval, day).
    """
    iv = price_intervals_s(ticks)
    pieces = daily_pieces(iv)
    weighted = pieces.groupBy("d").agg(
        (F.sum(F.col("price") * F.col("secs")) / F.sum("secs")).alias("twa_price")
    )
    counted = iv.groupBy(F.floor(F.col("lo") / SECONDS_PER_DAY).alias("d")).agg(
        F.count("*").alias("ticks"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    return (
        weighted.join(counted, "d", "left")
        .select(
            F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
            F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
            "min_price", "max_price", "avg_price", "twa_price",
        )
    )


def hourly_price_profile(ticks: DataFrame) -> DataFrame:
    """Time-weighted mean, minimum and maximum price in force for each UTC hour of day.

    Covers the seconds from the first counting tick to the end of the last
    tick's day, as ``price_daily_stats`` does. Intervals are cut at hour edges,
    so each piece is one (interval, hour) pair and the fan-out is bounded by the
    covered hours plus the intervals.
    """
    iv = price_intervals_s(ticks)
    end = F.coalesce(F.col("hi"), (F.floor(F.col("lo") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY)
    pieces = (
        iv.select("lo", "price", end.alias("end"))
        .select("lo", "end", "price",
                F.explode(F.sequence(F.floor(F.col("lo") / 3600), F.floor((F.col("end") - 1) / 3600))).alias("h"))
        .select(
            "price", F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour_of_day"),
            (F.least(F.col("end"), (F.col("h") + 1) * 3600) - F.greatest(F.col("lo"), F.col("h") * 3600)).alias("secs"),
        )
    )
    return pieces.groupBy("hour_of_day").agg(
        F.sum("secs").alias("seconds"),
        (F.sum(F.col("price") * F.col("secs")) / F.sum("secs")).alias("twa_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
