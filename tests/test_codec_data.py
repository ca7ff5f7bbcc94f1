"""JSON decoding of the stored topics against Python's json module, message by message."""

import bisect
import json
import math
from collections import Counter

import pytest

from wattline.plans import queries as Q
from wattline.sources import tables as T

NUMERIC = ("timestamp", "sensor_id", "V", "I", "lat", "lon")


def _reject_constant(name):
    raise ValueError(name)


def _load(text):
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2 ** 63) <= x < 2 ** 63


def _norm_reason(text):
    obj = _load(text)
    if obj is None or any(isinstance(obj.get(k), str) for k in NUMERIC):
        return "bad_json"
    ok = (_is_int(obj.get("timestamp")) and all(_is_num(obj.get(k)) for k in ("sensor_id", "V", "I"))
          and math.isfinite(obj["V"]) and math.isfinite(obj["I"]))
    return None if ok else "missing_field"


def _power_reason(text):
    obj = _load(text)
    if obj is None:
        return "bad_json"
    return None if _is_int(obj.get("timestamp")) and obj.get("sensor_id") is not None else "missing_field"


def _text(x):
    if x is None or isinstance(x, str):
        return x
    return str(x)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_normalized_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    msgs = {r.seq: r.value for r in T.norm_messages(spark, base).collect()}
    got = {r.seq: r for r in Q.decode_normalized(spark, base).collect()}
    assert set(got) == set(msgs)
    for seq, text in msgs.items():
        want = _norm_reason(text)
        assert got[seq].reason == want, (seq, text)
        if want is None:
            obj = _load(text)
            r = got[seq]
            assert (r.timestamp, r.V, r.I) == (obj["timestamp"], float(obj["V"]), float(obj["I"]))
            assert r.sensor_id == _text(obj["sensor_id"])
            assert (r.sensor_name, r.room) == (_text(obj.get("sensor_name")), _text(obj.get("room")))
            for k in ("lat", "lon"):
                v = obj.get(k)
                assert getattr(r, k) == (float(v) if _is_num(v) else None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_power_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    msgs = {r.seq: r.value for r in T.power_messages(spark, base).collect()}
    got = {r.seq: r for r in Q.decode_power(spark, base).collect()}
    assert set(got) == set(msgs)
    for seq, text in msgs.items():
        want = _power_reason(text)
        assert got[seq].reason == want, (seq, text)
        if want is None:
            obj = _load(text)
            r = got[seq]
            assert r.timestamp == obj["timestamp"] and r.sensor_id == _text(obj["sensor_id"])
            for k in ("V", "I", "Pkw", "price", "power_cons", "lat", "lon"):
                v = obj.get(k)
                assert getattr(r, k) == (float(v) if _is_num(v) else None), (seq, k)


def test_encoders_round_trip_exactly(spark, sf001):
    recs = {r.seq: r for r in Q.power_records(spark, sf001).collect()}
    for row in Q.encode_power(spark, sf001).collect():
        obj = json.loads(row.json)
        rec = recs[row.seq]
        assert row.key == rec.sensor_id and isinstance(obj["sensor_id"], str)
        for k in ("timestamp", "sensor_name", "room", "lat", "lon", "V", "I", "Pkw", "price", "power_cons"):
            assert obj[k] == getattr(rec, k), (row.seq, k)
    norm = {r.seq: r for r in Q.enrich_sensors(spark, sf001).collect()}
    for row in Q.encode_normalized(spark, sf001).collect():
        obj = json.loads(row.json)
        rec = norm[row.seq]
        assert isinstance(obj["sensor_id"], int) and isinstance(obj["timestamp"], int)
        for k in ("timestamp", "sensor_id", "V", "I", "sensor_name", "room", "lat", "lon"):
            assert obj[k] == getattr(rec, k), (row.seq, k)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_reject_summary_counts_every_rejected_message(spark, request, which):
    base = request.getfixturevalue(which)
    want = Counter()
    for topic, table, reason in (("norm", T.norm_messages, _norm_reason), ("power", T.power_messages, _power_reason)):
        want.update((topic, reason(text)) for text in {r.seq: r.value for r in table(spark, base).collect()}.values())
    got = {(r.topic, r.reason): r.rejects for r in Q.json_reject_summary(spark, base).collect()}
    assert got == {k: n for k, n in want.items() if k[1] is not None}
