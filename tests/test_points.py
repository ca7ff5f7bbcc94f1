"""Point store operators: upsert, maps, line protocol, rollup consistency."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wattline.operators import points as P
from wattline.operators import rollups as R
from wattline.operators.power import point_maps
from wattline.schemas import POINT
from wattline.sources import tables as T


def _points(spark):
    # made-up writes: a rewrite of the same series and second, a retry with the same seq, odd tags
    rows = [
        (1, "power", 1_000, "1", "tv", "living room", 230.0, 1.0, 0.23, 1e-5),
        (2, "power", 1_000, "1", "tv", "living room", 231.0, 2.0, 0.462, 2e-5),
        (2, "power", 1_000, "1", "tv", "living room", 231.0, 2.0, 0.462, 2e-5),
        (3, "power", 1_000, "1", "tv", "Living_Room ", 229.0, None, None, None),
        (4, "power", 2_000, None, None, "a,b=c", 1.0, 1.0, 0.001, 0.0),
    ]
    return spark.createDataFrame(rows, POINT)


def test_upsert_keeps_last_write_and_is_idempotent(spark):
    kept = P.upsert_points(_points(spark))
    rows = sorted(kept.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == [2, 3, 4]
    again = P.upsert_points(kept)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_point_maps_omit_nulls(spark):
    maps = {r.seq: r for r in point_maps(_points(spark)).collect()}
    assert maps[3].fields == {"V": 229.0}
    assert maps[4].tags == {"room": "a,b=c"}


def test_line_protocol_escapes_tags(spark):
    lines = {r.time_ms: r for r in P.line_protocol(P.upsert_points(_points(spark))).collect()}
    assert lines[2000].series == r"power,room=a\,b\=c"
    assert lines[2000].line.startswith(r"power,room=a\,b\=c V=1.0,I=1.0,Pkw=0.001,power_cons=0.0 2000")
    for r in P.line_protocol(P.upsert_points(_points(spark))).collect():
        fields = r.line.split(" ")[-2]
        for kv in fields.split(","):
            float(kv.split("=")[1])


def test_totals_add_up(spark, odd):
    kept = P.upsert_points(T.power_points(spark, odd))
    totals = R.consumption_totals(kept, T.sensor_catalog(spark, odd)).collect()
    by_level = {}
    for r in totals:
        by_level.setdefault(r.level, []).append(r)
    overall = by_level["all"][0]
    for level in ("sensor", "room", "home"):
        assert sum(r.samples for r in by_level[level]) == overall.samples
        assert math.isclose(sum(r.cost or 0 for r in by_level[level]), overall.cost, rel_tol=1e-9)


def test_window_rollup_conserves_energy(spark, odd):
    kept = P.upsert_points(T.power_points(spark, odd))
    for width in (60, 3600, 86400):
        w = R.consumption_by_window(kept, width).agg(F.sum("samples"), F.sum("cost")).first()
        t = kept.agg(F.count("*"), F.sum("power_cons")).first()
        assert w[0] == t[0] and math.isclose(w[1], t[1], rel_tol=1e-9)


@pytest.mark.parametrize("max_gap_s", [20_000, 100_000])
def test_sessions_run_on_across_midnight(spark, max_gap_s):
    rng = random.Random(max_gap_s)
    # made-up points over ten days, mostly on, some days empty or all off
    rows = [(seq, rng.choice(["1", None]), t * 1000, 0.0 if t // 86_400 == 4 else rng.choice([0.0, 1.0, 1.0, 1.0, 1.0]))
            for seq, t in enumerate(rng.sample(range(864_000), 150)) if t // 86_400 != 7]
    want = []
    for sensor in ("1", None):
        last = None
        for _, _, ms, kw in sorted((r for r in rows if r[1] == sensor), key=lambda r: r[2]):
            if kw and last is not None and ms - last <= max_gap_s * 1000:
                want[-1][2:] = [ms, want[-1][3] + 1]
            elif kw:
                want.append([sensor, ms, ms, 1])
            last = ms if kw else None
    points = spark.createDataFrame(rows, "seq long, sensor_id string, time_ms long, Pkw double").withColumn("power_cons", F.lit(1.0))
    got = R.appliance_on_sessions(points, max_gap_s=max_gap_s).select("sensor_id", "start_ms", "end_ms", "points", "cost").collect()
    assert sorted(map(repr, want)) == sorted(repr(list(r[:4])) for r in got)
    assert all(r.cost == r.points for r in got) and any(r.end_ms // 86_400_000 > r.start_ms // 86_400_000 for r in got)
