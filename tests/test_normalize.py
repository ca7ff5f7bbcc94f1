"""Parsing, validation and enrichment of raw meter lines."""

import pytest

from fixtures import catalog, messages
from wattline.operators import normalize as N

CASES = [
    ("1700000000,0,120.0,1.5,60,1,1,0,0,0,0,0,0", None),
    ("1700000000,8,120,3", None),
    ("1700000000, 03 ,1.2e2,-3,junk", None),
    ("1700000000,8,120", "too_few_fields"),
    ("", "too_few_fields"),
    ("1700000000,8,120,", "bad_number"),
    ("1700000000.5,8,120,3", "bad_number"),
    ('1700000000,8,"120",3', "bad_number"),
    ("1700000000,8,120f,3", "bad_number"),
    ("1700000000,8,1d,3", "bad_number"),
    ("1700000000,8,nan,3", "bad_number"),
    ("1700000000,8,inf,3", "bad_number"),
    ("1700000000,8,1_000,3", "bad_number"),
    ("1700000000,8,0x1p3,3", "bad_number"),
    ("1700000000,8,1.2.3,3", "bad_number"),
    ("1700000000,8,１２０,3", "bad_number"),  # full-width digits
    ("1700000000,8,1e400,3", "bad_number"),
    ("99999999999999999999,8,120,3", "bad_number"),
    ("1700000000,8,120,3\r", "bad_number"),  # only spaces are removed
    ("1700000000,8,120,3\n", "bad_number"),
    ("1700000000,10,120,3", "unknown_sensor"),
    ("1700000000,+4,.5,5.,x" + "é" * 3000, None),  # long non-ASCII trailing junk is ignored
    ("1700000000,-0,0,0", None),  # -0 is sensor 0
]


def test_reasons_follow_first_failing_rule(spark):
    out = N.normalize(messages(spark, [p for p, _ in CASES]), catalog(spark)).orderBy("seq").collect()
    assert [r.reason for r in out] == [want for _, want in CASES]
    assert [r.status for r in out] == ["accepted" if w is None else "rejected" for _, w in CASES]


def test_typed_values_and_catalog_copy(spark):
    out = {r.seq: r for r in N.normalize(messages(spark, [p for p, _ in CASES]), catalog(spark)).collect()}
    r = out[3]
    assert (r.timestamp, r.sensor_id, r.V, r.I, r.sensor_name, r.room) == (1700000000, 3, 120.0, -3.0, "aquarium", "study")
    r = out[22]
    assert (r.sensor_id, r.V, r.I) == (4, 0.5, 5.0)
    rejected = out[4]
    assert rejected.timestamp is None and rejected.sensor_name is None and rejected.value == "1700000000,8,120"


def test_catalog_nulls_are_kept(spark):
    out = N.normalize(messages(spark, ["1700000000,9,230,1"]), catalog(spark)).collect()[0]
    assert out.status == "accepted" and out.room is None and out.lat is None and out.lon == 24.75


def test_one_outcome_per_message_with_redeliveries(spark):
    payloads = [(1, "1700000000,8,120,3"), (1, "1700000000,8,120,3"), (2, "bad"), (2, "bad"), (3, "1,2,3,4")]
    out = N.normalize(messages(spark, payloads), catalog(spark))
    assert out.count() == 3
    assert sorted(r.seq for r in out.collect()) == [1, 2, 3]


def test_filter_arity_keeps_empty_fields(spark):
    df = messages(spark, ["a,b,c,", "a,b,c", ",,,", '"a,b",c,d', " a , b,c,d"])
    got = {r.value: r.fields for r in N.filter_arity(df).collect()}
    assert got == {"a,b,c,": ["a", "b", "c", ""], ",,,": ["", "", "", ""],
                   '"a,b",c,d': ['"a', 'b"', "c", "d"], " a , b,c,d": [" a ", " b", "c", "d"]}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_enrich_many_to_one(spark, how):
    parsed = N.parse_readings(messages(spark, ["1,3,1,1", "2,3,1,1", "3,11,1,1"]))
    out = N.enrich_sensors(parsed, catalog(spark), how=how).collect()
    assert len(out) == (2 if how == "inner" else 3)
