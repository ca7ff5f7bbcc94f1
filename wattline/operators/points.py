"""The point store: last-write-wins per series and time, selection, merge, export.

A series is ``measurement`` plus the tags ``sensor_id``, ``sensor_name`` and
``room`` compared as exact text, with null equal to null. Writing a point again
for the same series and time replaces it, as a time-series database does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import POINT_FIELDS, SERIES_KEY

POINT_KEY = [*SERIES_KEY, "time_ms"]
KEPT_COLUMNS = [*SERIES_KEY, "time_ms", *POINT_FIELDS, "seq"]


def upsert_points(points: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One row per series and time: the write with the highest ``seq``.

    Grouping keys include the time, so even a hot sensor spreads over all
    tasks; partial aggregation keeps one candidate per key per input split.
    Idempotent: applying it to its own output changes nothing.
    """
    extra = list(extra)
    # One aggregate per field keeps the buffer flat, so Spark hashes instead of sorting.
    last = [F.max_by(c, "seq").alias(c) for c in (*POINT_FIELDS, *extra)]
    return points.groupBy(*POINT_KEY).agg(*last, F.max("seq").alias("seq")).select(*KEPT_COLUMNS, *extra)


def select_series(points: DataFrame, lo_ms: int, hi_ms: int, sensor_ids: Iterable[str]) -> DataFrame:
    """Kept points of the given ``sensor_id`` tags with ``lo_ms <= time_ms < hi_ms``.

    The predicate is on grouping columns, so Catalyst evaluates it before the
    upsert and pushes it into the Parquet scan.
    """
    ids = list(sensor_ids)
    wanted = (F.col("time_ms") >= lo_ms) & (F.col("time_ms") < hi_ms) & F.col("sensor_id").isin(ids)
    return upsert_points(points.where(wanted))


def merge_points(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming points into stored ones: incoming wins per series and time.

    On each side the highest ``seq`` per key counts. ``origin`` tells which side
    each row came from. One shuffle on the point key does the whole merge.
    """
    both = (
        stored.select(*KEPT_COLUMNS, F.lit(False).alias("_new"))
        .unionByName(incoming.select(*KEPT_COLUMNS, F.lit(True).alias("_new")))
    )
    # Flat aggregates per side, so Spark hashes instead of sorting.
    fields = [*POINT_FIELDS, "seq"]
    new_seq, old_seq = F.when(F.col("_new"), F.col("seq")), F.when(~F.col("_new"), F.col("seq"))
    sides = [F.max_by(c, seq).alias(f"_{side}_{c}") for side, seq in (("new", new_seq), ("old", old_seq)) for c in fields]
    merged = both.groupBy(*POINT_KEY).agg(F.max("_new").alias("_new"), *sides)
    picked = {c: F.when(F.col("_new"), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in fields}
    origin = F.when(F.col("_new"), F.lit("incoming")).otherwise(F.lit("stored")).alias("origin")
    return merged.select(*POINT_KEY, *[picked[c] for c in POINT_FIELDS], origin, picked["seq"])


def _escape_tag(c: Column) -> Column:
    """Backslash-escape comma, space and equals sign in a tag value."""
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def _number_text(c: Column) -> Column:
    """Shortest decimal text that parses back to the same double."""
    return c.cast("string")


def line_protocol(points: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Line-protocol text of each point with at least one non-null field.

    ``series`` is the measurement and the non-null tags in key order
    (room, sensor_id, sensor_name); ``line`` adds the non-null fields and the
    time in milliseconds. ``keep`` names further columns to return.
    """
    tag_parts = [
        F.when(F.col(t).isNotNull(), F.concat(F.lit(f",{t}="), _escape_tag(F.col(t))))
        for t in ("room", "sensor_id", "sensor_name")
    ]
    series = F.concat(F.col("measurement"), *[F.coalesce(p, F.lit("")) for p in tag_parts])
    field_parts = [
        F.when(F.col(f).isNotNull(), F.concat(F.lit(f"{f}="), _number_text(F.col(f))))
        for f in POINT_FIELDS
    ]
    fields = F.concat_ws(",", *field_parts)
    has_field = None
    for f in POINT_FIELDS:
        has_field = F.col(f).isNotNull() if has_field is None else has_field | F.col(f).isNotNull()
    return points.where(has_field).select(
        "sensor_id", "time_ms",
        series.alias("series"),
        F.concat_ws(" ", series, fields, F.col("time_ms").cast("string")).alias("line"),
        *keep,
    )


def cost_reconciliation(points: DataFrame) -> DataFrame:
    """Daily room cost over every stored write beside the cost after overwrites.

    The writes are hash-partitioned once by point key; dropping redelivered
    copies (same ``seq``), picking the surviving write, and summing both
    ways then reuse that partitioning, so only one shuffle touches every write.
    """
    from ..functions.timeparts import utc_day_of_ms

    p = points.repartition(*POINT_KEY)
    writes = p.groupBy(*POINT_KEY, "seq").agg(F.first("power_cons").alias("power_cons"))
    per_key = writes.groupBy(*POINT_KEY).agg(
        F.count("*").alias("writes"),
        F.sum("power_cons").alias("all_cost"),
        F.max_by("power_cons", "seq").alias("kept_cost"),
    )
    zero = F.lit(0.0)
    return (
        per_key.groupBy("room", utc_day_of_ms(F.col("time_ms")).alias("day"))
        .agg(
            F.sum("writes").alias("writes"),
            F.count("*").alias("kept"),
            F.coalesce(F.sum("all_cost"), zero).alias("all_cost"),
            F.coalesce(F.sum("kept_cost"), zero).alias("kept_cost"),
        )
        .withColumn("diff", F.col("all_cost") - F.col("kept_cost"))
    )
