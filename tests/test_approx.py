"""Approximate operators stay within their stated error."""

import math

from pyspark.sql import functions as F

from wattline.plans import queries as Q


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.sensor_id: r for r in Q.approx_power_quantiles(spark, sf001).collect()}
    values = {}
    for r in Q.upsert_points(spark, sf001).where(F.col("Pkw").isNotNull()).select("sensor_id", "Pkw").collect():
        values.setdefault(r.sensor_id, []).append(r.Pkw)
    assert set(got) == set(values)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sid].samples == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[sid].p50_kw), (0.95, got[sid].p95_kw)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= tol for rk in ranks), (sid, q)


def test_active_sensors_within_five_percent(spark, sf001):
    got = {r.day: r.active_sensors_est for r in Q.approx_active_sensors(spark, sf001).collect()}
    exact = {r.day: r.n for r in Q.sensor_completeness(spark, sf001).groupBy("day")
             .agg(F.countDistinct("sensor_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
