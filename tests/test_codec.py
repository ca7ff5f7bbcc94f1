"""JSON payloads of the normalized and power topics."""

import json

from fixtures import messages
from wattline.operators import codec

GOOD = '{"timestamp": 1700000000, "sensor_id": 3, "V": 120.5, "I": 2, "sensor_name": "aquarium", "room": "x", "lat": 41, "lon": 3}'


def _decode(spark, payloads):
    return {r.seq: r for r in codec.decode_normalized_messages(messages(spark, payloads)).collect()}


def test_normalized_reasons(spark):
    payloads = [
        GOOD,
        GOOD.replace('"lon": 3}', '"lon": 200, "extra": [1]}'),
        "oops",
        GOOD.replace('"V": 120.5', '"V": "120.5"'),
        GOOD.replace('"V": 120.5', '"V": NaN'),
        "null",
        GOOD[:40],
        "{}",
        GOOD.replace('"I": 2', '"I_": 2'),
        GOOD.replace('"V": 120.5', '"v": 120.5'),
        GOOD.replace('"V": 120.5', '"V": null'),
        GOOD.replace('"timestamp": 1700000000', '"timestamp": 1700000000.5'),
        GOOD.replace('"lat": 41', '"lat": "north"'),
        GOOD.replace('"V": 120.5', '"V": 1e999'),
    ]
    got = _decode(spark, payloads)
    reasons = [got[i + 1].reason for i in range(len(payloads))]
    assert reasons == [None, None, "bad_json", "bad_json", "bad_json", "bad_json", "bad_json",
                       "missing_field", "missing_field", "missing_field", "missing_field", "missing_field",
                       "bad_json", "missing_field"]


def test_payload_must_be_one_object_and_nothing_else(spark):
    # deliberately malformed payloads, made up for the test
    bad = [GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + ",0", GOOD + "] x", GOOD + ",0] x", "[" + GOOD + "]",
           "", " ", "7", '"{}"', GOOD + ","]
    good = ["\n" + GOOD, GOOD + "\r\n", "  " + GOOD + "  "]
    got = _decode(spark, bad + good)
    assert [got[i + 1].reason for i in range(len(bad + good))] == ["bad_json"] * len(bad) + [None] * len(good)


def test_normalized_coercions(spark):
    r = _decode(spark, [GOOD])[1]
    assert (r.timestamp, r.sensor_id, r.V, r.I, r.lat, r.lon) == (1700000000, "3", 120.5, 2.0, 41.0, 3.0)


def test_power_reasons_and_values(spark):
    rec = {"timestamp": 1700000000, "sensor_id": "4", "sensor_name": None, "room": "k", "lat": 1, "lon": 2,
           "V": None, "I": 1.5, "Pkw": 0.1, "price": 0.2, "power_cons": 1e-05, "extra": True}
    payloads = [json.dumps(rec), "{}", "[1]", json.dumps({**rec, "sensor_id": 42}), json.dumps({**rec, "timestamp": None})]
    got = {r.seq: r for r in codec.decode_power_messages(messages(spark, payloads)).collect()}
    assert [got[i].reason for i in range(1, 6)] == [None, "missing_field", "bad_json", None, "missing_field"]
    assert got[1].V is None and got[1].I == 1.5 and got[1].sensor_name is None
    assert got[4].sensor_id == "42"


def test_encode_round_trips(spark):
    decoded = codec.decode_normalized_messages(messages(spark, [GOOD, GOOD.replace('"room": "x"', '"room": null')]))
    encoded = codec.encode_normalized(decoded.withColumn("sensor_id", decoded.sensor_id.cast("bigint")))
    for row in encoded.collect():
        obj = json.loads(row.json)
        assert set(obj) == {"timestamp", "sensor_id", "V", "I", "sensor_name", "room", "lat", "lon"}
        assert isinstance(obj["sensor_id"], int) and obj["V"] == 120.5
    again = codec.decode_normalized_messages(
        encoded.selectExpr("seq", "CAST(NULL AS STRING) AS key", "json AS value",
                           "CAST(NULL AS TIMESTAMP) AS event_time", "CAST(NULL AS TIMESTAMP) AS publish_time"))
    assert sorted(tuple(r) for r in again.drop("publish_time", "key", "event_time", "value").collect()) == \
        sorted(tuple(r) for r in decoded.drop("publish_time", "key", "event_time", "value").collect())
