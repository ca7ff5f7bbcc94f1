"""Explicit schemas. Nothing in wattline is inferred."""

from pyspark.sql import types as T

_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampType()}


def columns(text: str) -> T.StructType:
    """Schema from ``"name type, name type"``, without a running session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, text.split(","))])


# Envelope of a message in a log topic: one delivered message per row.
ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("publish_time", T.TimestampType()),
])

# Price ticks carry no key.
TICK_ENVELOPE = T.StructType([f for f in ENVELOPE.fields if f.name != "key"])

SENSOR_CATALOG = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("home_id", T.LongType()),
])

# One write to the time-series store; series = measurement + three tags.
POINT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("V", T.DoubleType()),
    T.StructField("I", T.DoubleType()),
    T.StructField("Pkw", T.DoubleType()),
    T.StructField("power_cons", T.DoubleType()),
])

# Results of normalizing raw lines and of pricing readings.
OUTCOME = columns(
    "seq long, status string, reason string, timestamp long, sensor_id long, V double, I double,"
    " sensor_name string, room string, lat double, lon double, value string")
POWER_RECORD = columns(
    "seq long, timestamp long, sensor_id string, sensor_name string, room string, lat double, lon double,"
    " V double, I double, Pkw double, price double, power_cons double")
PROTOCOL_LINE = columns("seq long, sensor_id string, time_ms long, series string, line string")

ARCHIVE_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "sensor_catalog": SENSOR_CATALOG,
    "raw_readings": ENVELOPE,
    "price_ticks": TICK_ENVELOPE,
    "norm_messages": ENVELOPE,
    "power_messages": ENVELOPE,
    "power_points": POINT,
    "archive_lines": ARCHIVE_LINE,
}

# Field order of the normalized reading and of the power record.
NORMALIZED_FIELDS = ["timestamp", "sensor_id", "V", "I", "sensor_name", "room", "lat", "lon"]
POWER_FIELDS = ["timestamp", "sensor_id", "sensor_name", "room", "lat", "lon",
                "V", "I", "Pkw", "price", "power_cons"]
POINT_TAGS = ["sensor_id", "sensor_name", "room"]
POINT_FIELDS = ["V", "I", "Pkw", "power_cons"]
SERIES_KEY = ["measurement", *POINT_TAGS]
