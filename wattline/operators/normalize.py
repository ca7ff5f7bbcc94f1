"""Raw meter lines to typed, catalog-enriched readings and reasoned rejects.

A raw line is ``timestamp,sensor_id,V,I,`` followed by nine unused channels,
with no header or quoting. The first reason that applies rejects a line:
``too_few_fields`` (fewer than four comma-separated fields), ``bad_number``
(a field that is not a plain number) and ``unknown_sensor`` (an id missing from
the catalog). Every message gets exactly one outcome, so accepted plus rejected
equals the distinct input messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_double, parse_long, strip_spaces
from .joins import lookup_side
from .messages import one_per_seq

ACCEPTED = "accepted"
REJECTED = "rejected"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
UNKNOWN_SENSOR = "unknown_sensor"

READING_COLUMNS = ["timestamp", "sensor_id", "V", "I"]
CATALOG_COLUMNS = ["sensor_name", "room", "lat", "lon"]


def split_fields(value: Column) -> Column:
    """Split on every comma; quotes mean nothing and trailing empty fields stay."""
    return F.split(value, ",", -1)


def filter_arity(messages: DataFrame, min_fields: int = 4) -> DataFrame:
    """Messages whose payload has at least ``min_fields`` comma-separated fields."""
    return (
        messages.withColumn("fields", split_fields(F.col("value")))
        .where(F.size("fields") >= min_fields)
    )


def _field(fields: Column, i: int) -> Column:
    return strip_spaces(F.get(fields, i))


def with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the four typed leading fields (null when not a number)."""
    fields = split_fields(F.col("value"))
    return messages.select(
        "*",
        F.size(fields).alias("n_fields"),
        parse_long(_field(fields, 0)).alias("timestamp"),
        parse_long(_field(fields, 1)).alias("sensor_id"),
        parse_double(_field(fields, 2)).alias("V"),
        parse_double(_field(fields, 3)).alias("I"),
    )


def active_power_w(value: Column) -> Column:
    """Measured active power in watts, the line's eighth field; null when it is not a number."""
    return parse_double(_field(split_fields(value), 7))


def _all_parsed() -> Column:
    return (F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
            & F.col("V").isNotNull() & F.col("I").isNotNull())


def parse_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of lines with four usable leading fields; the catalog is not consulted."""
    return (
        with_parsed_fields(messages)
        .where((F.col("n_fields") >= 4) & _all_parsed())
        .drop("n_fields")
    )


def enrich_sensors(readings: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Attach name, room, position and home by ``sensor_id`` (many-to-one lookup).

    The catalog is broadcast only when its size is proven small; otherwise the
    join shuffles and adaptive execution splits the hot sensor's partitions.
    """
    side = catalog.select("sensor_id", *CATALOG_COLUMNS, "home_id", F.lit(True).alias("_known"))
    return readings.join(lookup_side(side), "sensor_id", how)


def classify(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One outcome per input row: status, reason, typed reading and catalog values.

    Input rows should already be one per ``seq``. Rejected rows keep the payload
    and carry nulls in every reading and catalog column. Extra input columns
    (``publish_time``, ``key``...) pass through.
    """
    return classify_parsed(with_parsed_fields(messages), catalog)


def classify_parsed(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``classify`` for rows that already carry the parsed fields of ``with_parsed_fields``."""
    enriched = enrich_sensors(parsed, catalog, how="left")
    reason = (
        F.when(F.col("n_fields") < 4, F.lit(TOO_FEW_FIELDS))
        .when(~_all_parsed(), F.lit(BAD_NUMBER))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_SENSOR))
    )
    out = enriched.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )
    accepted = F.col("reason").isNull()
    nulled = [F.when(accepted, F.col(c)).alias(c)
              for c in (*READING_COLUMNS, *CATALOG_COLUMNS, "home_id")]
    passthrough = [c for c in parsed.columns if c not in (*READING_COLUMNS, "n_fields")]
    return out.select(*passthrough, "status", "reason", *nulled)


def normalize(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify every message once: parse, deduplicate by ``seq``, enrich.

    Parsing comes before the deduplicating aggregate. When a caller does not
    use the payload text, Catalyst prunes it from that aggregate, so the
    shuffle carries only fixed-width typed columns.
    """
    return classify_parsed(one_per_seq(with_parsed_fields(messages)), catalog)


def accepted_readings(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted readings only, one per ``seq``, with catalog values and ``home_id``."""
    return normalize(messages, catalog).where(F.col("status") == ACCEPTED).drop("status", "reason")


def rejected_lines(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rejected messages only, one per ``seq``, with their reason."""
    return normalize(messages, catalog).where(F.col("status") == REJECTED)
