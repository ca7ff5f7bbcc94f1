"""Encoding and decoding of the normalized and power topics' JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import (
    BAD_JSON,
    MISSING_FIELD,
    encode_object,
    extract_keys,
    get_double,
    get_long,
    get_text,
    is_integer,
    is_number,
    is_string,
    only_object,
    parse_closed,
)
from ..functions.numbers import is_finite
from ..schemas import NORMALIZED_FIELDS, POWER_FIELDS
from .messages import one_per_seq

NORM_NUMERIC_KEYS = ["timestamp", "sensor_id", "V", "I", "lat", "lon"]
KEYS = ["timestamp", "sensor_id", "sensor_name", "room", "lat", "lon", "V", "I", "Pkw", "price", "power_cons"]


def encode_normalized(readings: DataFrame) -> DataFrame:
    """``seq, json``: the 8-key normalized reading with a numeric ``sensor_id``."""
    return readings.select("seq", encode_object(NORMALIZED_FIELDS).alias("json"))


def decode_normalized(messages: DataFrame) -> DataFrame:
    """One row per message: ``reason`` and, for a usable message, the typed reading.

    Usable: a JSON object whose ``timestamp`` is an integer and whose
    ``sensor_id``, ``V`` and ``I`` are non-null numbers, ``V`` and ``I`` finite.
    ``bad_json`` when the payload is not an object or a numeric key holds a
    string; otherwise ``missing_field``. Extra keys are ignored.
    """
    v = F.col("_v")
    quoted = None
    for k in NORM_NUMERIC_KEYS:
        term = is_string(v, k)
        quoted = term if quoted is None else quoted | term
    V, I = get_double(v, "V"), get_double(v, "I")
    usable = (is_integer(v, "timestamp") & is_number(v, "sensor_id")
              & is_number(v, "V") & is_number(v, "I") & is_finite(V) & is_finite(I))
    reason = (F.when(v.isNull() | quoted, F.lit(BAD_JSON))
              .when(~F.coalesce(usable, F.lit(False)), F.lit(MISSING_FIELD)))
    ok = F.col("reason").isNull()
    decoded = {
        "timestamp": get_long(v, "timestamp"),
        "sensor_id": get_text(v, "sensor_id"),
        "V": V,
        "I": I,
        "sensor_name": get_text(v, "sensor_name"),
        "room": get_text(v, "room"),
        "lat": get_double(v, "lat"),
        "lon": get_double(v, "lon"),
    }
    passthrough = [c for c in messages.columns if c not in decoded]
    return (
        messages.withColumn("_closed", parse_closed(F.col("value")))
        .withColumn("_v", only_object(F.col("_closed"), F.col("value")))
        .select(*passthrough, "_v", *extract_keys(F.col("_v"), KEYS))
        .withColumn("reason", reason)
        .select(*passthrough, "reason", *[F.when(ok, e).alias(k) for k, e in decoded.items()])
    )


def encode_power(records: DataFrame) -> DataFrame:
    """``seq, key, json``: the 11-key power record keyed by its ``sensor_id`` text."""
    return records.select("seq", F.col("sensor_id").alias("key"), encode_object(POWER_FIELDS).alias("json"))


def decode_power(messages: DataFrame) -> DataFrame:
    """One row per message: ``reason`` and, when accepted, the 11 decoded record fields.

    Accepted: a JSON object with a non-null integer ``timestamp`` and a non-null
    ``sensor_id`` (a number becomes its decimal text). ``bad_json`` when the
    payload is not an object, otherwise ``missing_field``.
    """
    v = F.col("_v")
    has_id = F.coalesce(~F.col("_t_sensor_id").isin("VOID"), F.lit(False))
    reason = (F.when(v.isNull(), F.lit(BAD_JSON))
              .when(~(is_integer(v, "timestamp") & has_id), F.lit(MISSING_FIELD)))
    ok = F.col("reason").isNull()
    decoded = {
        "timestamp": get_long(v, "timestamp"),
        "sensor_id": get_text(v, "sensor_id"),
        "sensor_name": get_text(v, "sensor_name"),
        "room": get_text(v, "room"),
        "lat": get_double(v, "lat"),
        "lon": get_double(v, "lon"),
        "V": get_double(v, "V"),
        "I": get_double(v, "I"),
        "Pkw": get_double(v, "Pkw"),
        "price": get_double(v, "price"),
        "power_cons": get_double(v, "power_cons"),
    }
    passthrough = [c for c in messages.columns if c not in decoded]
    return (
        messages.withColumn("_closed", parse_closed(F.col("value")))
        .withColumn("_v", only_object(F.col("_closed"), F.col("value")))
        .select(*passthrough, "_v", *extract_keys(F.col("_v"), KEYS))
        .withColumn("reason", reason)
        .select(*passthrough, "reason", *[F.when(ok, e).alias(k) for k, e in decoded.items()])
    )


def decode_normalized_messages(messages: DataFrame) -> DataFrame:
    """Decode, then keep one row per ``seq``.

    Decoding before the deduplicating aggregate keeps later filters on
    ``reason`` above the aggregate, so the optimizer cannot copy the decoding
    expressions into a pushed-down filter and parse each payload twice.
    """
    return one_per_seq(decode_normalized(messages))


def decode_power_messages(messages: DataFrame) -> DataFrame:
    """Decode, then keep one row per ``seq`` (see ``decode_normalized_messages``)."""
    return one_per_seq(decode_power(messages))
