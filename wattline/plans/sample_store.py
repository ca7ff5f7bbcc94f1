"""The long-term store: points of recent dates, and one row per series and minute before them.

A row stands for ``samples`` points over ``width_s`` seconds. ``V``, ``I`` and ``Pkw`` are
their means, ``energy_kwh`` and ``power_cons`` their totals, so a report adds up rows of any
width. The ``n_`` columns count the values behind each mean, so that a late point can still
join a row.

The table is partitioned by UTC date, and a date is only ever replaced as a whole. Its rows
name the ``run`` that wrote them: a run that is repeated, after a failure or by mistake,
passes over the dates it has already written and counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeparts import SECONDS_PER_DAY
from ..operators.points import POINT_KEY
from ..schemas import POINT, POINT_FIELDS, SERIES_KEY
from ..session import ensure_checkpoint_dir
from .store import DATE, folder_exists, on_days, overwrite_partitions, with_date

MEANS = ["V", "I", "Pkw"]
SAMPLE_COLUMNS = [*SERIES_KEY, "time_ms", "width_s", "samples", *MEANS, "energy_kwh", "power_cons"]
_STORED = T.StructType([
    *[POINT[c] for c in [*POINT_KEY, *POINT_FIELDS, "seq"]],
    T.StructField("width_s", T.IntegerType()),
    T.StructField("samples", T.LongType()),
    T.StructField("energy_kwh", T.DoubleType()),
    *[T.StructField(f"n_{c}", T.LongType()) for c in MEANS],
    T.StructField("run", T.DateType()),
    T.StructField(DATE, T.DateType()),
])


def as_samples(points: DataFrame, width_s: int = 1) -> DataFrame:
    """Points that each stand for ``width_s`` seconds as rows of the store, with their UTC date."""
    energy = F.col("Pkw") / 3600.0 if width_s == 1 else F.col("Pkw") * float(width_s) / 3600.0
    return with_date(points).select(
        *POINT_KEY, *POINT_FIELDS, "seq", DATE, F.lit(width_s).alias("width_s"), F.lit(1).cast("bigint").alias("samples"),
        energy.alias("energy_kwh"), *[F.col(c).isNotNull().cast("bigint").alias(f"n_{c}") for c in MEANS])


def shrink(rows: DataFrame, due: Column, width_s: int) -> DataFrame:
    """Rows that are ``due`` as one per series and window of ``width_s`` seconds; the others as they are."""
    if SECONDS_PER_DAY % width_s:
        raise ValueError(f"windows of {width_s} seconds do not divide a day")
    start = F.col("time_ms") - F.pmod("time_ms", F.lit(width_s * 1000))
    windows = rows.withColumn("time_ms", F.when(due, start).otherwise(F.col("time_ms"))).withColumn(
        "width_s", F.when(due, width_s).otherwise(F.col("width_s")))
    means = [F.try_divide(F.sum(F.col(c) * F.col(f"n_{c}")), F.sum(f"n_{c}")).alias(c) for c in MEANS]
    totals = [F.sum(c).alias(c) for c in ("samples", "energy_kwh", "power_cons", *[f"n_{c}" for c in MEANS])]
    return windows.groupBy(*POINT_KEY, "width_s", DATE).agg(*means, *totals, F.max("seq").alias("seq"))


def _last_writes(rows: DataFrame, late: Column) -> DataFrame:
    """The highest ``seq`` of each series and time; every row that is ``late`` stays."""
    values = [c for c in rows.columns if c not in (*POINT_KEY, "seq", DATE)]
    # A late row is a group of its own: its seq, or its place among the stored windows, sets it apart.
    apart = F.when(late, F.struct("seq", "width_s"))
    best = F.max_by(F.struct(*values), "seq")
    return rows.groupBy(*POINT_KEY, DATE, apart.alias("_apart")).agg(best.alias("_v"), F.max("seq").alias("seq")).select(
        *POINT_KEY, DATE, "seq", "_v.*")


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not folder_exists(spark, path):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(path)


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows; none when the store does not exist yet."""
    return _read(spark, path).select(*SAMPLE_COLUMNS, DATE)


def _replace(spark: SparkSession, path: str, rows: DataFrame, run: dt.date | None) -> None:
    """Write whole dates in place of the stored ones, which ``rows`` may be computed from."""
    ensure_checkpoint_dir(spark)
    overwrite_partitions(rows.withColumn("run", F.lit(run).cast("date")).checkpoint(), path)


def _days(dates: DataFrame) -> set[int | None]:
    """Distinct dates as day numbers: one value per partition comes to the driver."""
    return {r[0] for r in dates.select(F.unix_date(DATE)).distinct().collect()}


def write_samples(points: DataFrame, path: str) -> None:
    """Start a store from points, one per series and time."""
    as_samples(points).withColumn("run", F.lit(None).cast("date")).write.mode("overwrite").partitionBy(DATE).parquet(path)


def append_samples(points: DataFrame, path: str, width_s: int) -> None:
    """Add points that each stand for ``width_s`` seconds; stored rows stay as they are."""
    rows = as_samples(points, width_s).withColumn("run", F.lit(None).cast("date"))
    rows.write.mode("append").partitionBy(DATE).parquet(path)


def shrink_aged(spark: SparkSession, path: str, keep_days: int = 7, width_s: int = 60) -> None:
    """Replace the dates before the last ``keep_days`` by one row per series and window.

    The latest stored date counts as the last day. Dates that are recent, or hold no row
    narrower than ``width_s``, are left untouched.
    """
    stored = _read(spark, path)
    latest = stored.agg(F.max(F.unix_date(DATE))).first()[0]
    if latest is None:
        return
    aged = stored.where(f"{DATE} <= date_from_unix_date({latest - keep_days})")
    days = _days(aged.where(F.col("width_s") < width_s))
    if days:
        _replace(spark, path, shrink(on_days(aged, days), F.lit(True), width_s), None)


def load_and_shrink(spark: SparkSession, path: str, points: DataFrame, run: dt.date, last_run: dt.date | None,
                    keep_days: int = 3, width_s: int = 60) -> None:
    """One night's upkeep: add the day's points, then shrink the dates that have come due.

    A date is due ``keep_days`` days before ``run``. Until then the highest ``seq`` of a series
    and time replaces the others. A point for a date that was due at ``last_run`` already joins
    its window as one more sample. Each date is read and written at most once, and only
    if it gets points or comes due.
    """
    epoch = dt.date(1970, 1, 1).toordinal()
    due = run.toordinal() - epoch - keep_days
    was_due = None if last_run is None else last_run.toordinal() - epoch - keep_days
    incoming, stored = as_samples(points), _read(spark, path)
    came_due = f"{DATE} <= date_from_unix_date({due})"
    if was_due is not None:
        came_due += f" and {DATE} > date_from_unix_date({was_due})"
    days = _days(incoming.select(DATE).unionByName(stored.where(came_due).select(DATE)))
    written = _days(on_days(stored, days).where(F.col("run") == F.lit(run)))
    days -= written
    if not days:
        return
    rows = on_days(stored.drop("run"), days).unionByName(on_days(incoming, days))
    day = F.unix_date(DATE)
    late = F.coalesce(day <= F.lit(was_due).cast("int"), F.lit(False))
    _replace(spark, path, shrink(_last_writes(rows, late), F.coalesce(day <= due, F.lit(False)), width_s), run)
