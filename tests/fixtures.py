"""Small inputs built by the tests. All readings, prices and payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wattline.schemas import ENVELOPE, SENSOR_CATALOG, TICK_ENVELOPE

BASE = 1_700_000_000  # 2023-11-14 22:13:20 UTC


def ts(offset_s: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + offset_s, dt.timezone.utc).replace(tzinfo=None)


def catalog(spark):
    # A made-up flat (home 7) and cabin (home 12).
    rows = [
        (0, "heat_pump", "cellar", 41.25, 2.5, 7),
        (1, "lathe", "workshop", 41.25, 2.5, 7),
        (3, "aquarium", "study", 41.25, 2.5, 7),
        (4, "router", "hall", 41.25, 2.5, 7),
        (8, "kettle", "pantry", 61.5, 24.75, 12),
        (9, "sauna", None, None, 24.75, 12),
    ]
    return spark.createDataFrame(rows, SENSOR_CATALOG)


def messages(spark, payloads, publish_offsets=None):
    """Envelope rows with seq 1..n; a payload listed twice with the same seq is a redelivery."""
    rows = []
    for i, p in enumerate(payloads):
        seq, value = p if isinstance(p, tuple) else (i + 1, p)
        off = publish_offsets[i] if publish_offsets else i
        rows.append((seq, None, value, ts(off), ts(off)))
    return spark.createDataFrame(rows, ENVELOPE)


def ticks(spark, rows):
    """Ticks from ``(seq, event_offset_s, price_text, publish_offset_s)``."""
    return spark.createDataFrame(
        [(seq, value, ts(ev), ts(pub)) for seq, ev, value, pub in rows], TICK_ENVELOPE
    )
