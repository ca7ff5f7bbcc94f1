"""Calendar parts of epoch times, computed arithmetically in UTC.

They do not depend on the session time zone, so a job gives the same days and
hours on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column; null if the calendar does not reach so far."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_day_of_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / (SECONDS_PER_DAY * 1000)).try_cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).try_cast("int"))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def floor_to(epoch_seconds: Column, width_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds holding a time."""
    return F.floor(epoch_seconds / width_s).cast("bigint") * width_s


def hour_of_day(epoch_seconds: Column) -> Column:
    return F.floor(F.pmod(epoch_seconds, SECONDS_PER_DAY) / 3600).cast("int")
