"""Forecasts, erasure of homes and meter registers, checked against plain Python."""

import datetime as dt
import math
from collections import defaultdict

from fixtures import catalog, messages
from wattline.operators.households import filled_load_curve
from wattline.plans import queries as Q
from wattline.plans.erasure import run_erase_homes
from wattline.sources import tables as T


def test_forecast_beats_the_mean_and_ignores_the_day_itself(spark, sf001):
    rows = Q.load_forecast(spark, sf001).collect()
    day = rows[0].hour_start.date()
    past = defaultdict(list)
    for r in Q.upsert_points(spark, sf001).select("sensor_id", "time_ms", "Pkw").collect():
        if r.Pkw is not None and r.time_ms // 86_400_000 < (day - dt.date(1970, 1, 1)).days:
            past[r.sensor_id].append(r.Pkw)
    past.pop(None, None)
    assert len(rows) == 24 * len(past) and {r.sensor_id for r in rows} == set(past)
    known = [r for r in rows if r.actual_kw is not None]
    error = sum((r.forecast_kw - r.actual_kw) ** 2 for r in known)
    plain = sum((sum(past[r.sensor_id]) / len(past[r.sensor_id]) - r.actual_kw) ** 2 for r in known)
    assert known and math.sqrt(error) <= 1.05 * math.sqrt(plain)
    later = Q.load_forecast(spark, sf001, day=str(day + dt.timedelta(days=400))).collect()
    assert later and all(r.actual_kw is None and r.forecast_kw is not None for r in later)


def test_erased_homes_leave_all_other_rows(spark, tmp_path):
    # Sensors 8 and 9 belong to home 12; the payloads are made up.
    def rows(values):
        return messages(spark, values)

    tables = {
        "sensor_catalog": catalog(spark),
        "raw_readings": rows(["1,8,230,1", "1, 008 ,230,1", "1,3,230,1", "no sensor", "1,3,230,1"]),
        "norm_messages": rows(['{"sensor_id": "8", "V', '{"sensor_id": x, "sensor_id": 8}', '{"sensor_id":9}', '{"a": 8}']),
    }
    report = {r.table_name: tuple(r)[1:] for r in run_erase_homes(spark, tables, [12], str(tmp_path)).collect()}
    assert report == {"sensor_catalog": (6, 2, 4), "raw_readings": (5, 2, 3), "norm_messages": (4, 2, 2)}
    left = spark.read.parquet(f"{tmp_path}/raw_readings")
    assert left.schema == tables["raw_readings"].schema
    assert sorted(r.value for r in left.collect()) == ["1,3,230,1", "1,3,230,1", "no sensor"]


def test_erasure_covers_all_tables(spark, odd):
    report = Q.erase_homes_job(spark, odd).collect()
    assert len(report) == 6
    for r in report:
        assert r.rows_before == T.read_table(spark, odd, r.table_name).count() == r.rows_deleted + r.rows_left


def test_curve_crosses_long_holes(spark):
    rows = [("a", 0, 1.0), ("a", 1, 3.0), ("a", 40_000_000, 12.0), ("b", 5, 7.0), (None, 9, None)]
    points = spark.createDataFrame(rows, "sensor_id string, time_ms long, Pkw double")
    curve = filled_load_curve(points, 1).where("sensor_id = 'a'").orderBy("step_start").collect()
    assert len(curve) == 40_001 and [r.samples for r in curve[:2]] == [2, 0]
    assert all(math.isclose(r.pkw, 2 + k * 10 / 40_000) for k, r in enumerate(curve))
