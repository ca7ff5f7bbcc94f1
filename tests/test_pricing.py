"""Price in force, power and cost; the as-of joins against brute force."""

import math
import random

import pytest

from fixtures import BASE, catalog, messages, ticks
from wattline.operators import normalize as N
from wattline.operators import power as P
from wattline.operators.points import upsert_points

READINGS = [  # (offset, sensor, V, I)
    (0, 0, 120, 1.5), (10, 8, 120, 3), (15, 9, 240, 15), (20, 3, 120, 0),
    (25, 9, 240, 7.5), (25, 9, 240, 15), (90000, 1, 120, -3),
]
TICKS = [(1, 10, "0.10", 10), (2, 20, "0.15", 20), (3, 20, "0.20", 20)]
WANT = [  # (price, power_cons)
    (0.0, 0.0), (0.1, 0.00001), (0.1, 0.0001), (0.2, 0.0), (0.2, 0.0001), (0.2, 0.0002), (0.2, -0.00002),
]


def _accepted(spark):
    lines = [f"{BASE + off},{s},{v},{i}" for off, s, v, i in READINGS]
    return N.accepted_readings(messages(spark, lines), catalog(spark))


@pytest.mark.parametrize("bucket_s", [1, 7, 3600, 86400 * 10])
def test_golden_prices_any_bucket_width(spark, bucket_s):
    priced = P.with_power(P.with_price(_accepted(spark), ticks(spark, TICKS), bucket_s=bucket_s))
    got = sorted((r.seq, r.price, r.power_cons) for r in priced.collect())
    assert len(got) == len(WANT)
    for (_, price, cons), (wp, wc) in zip(got, WANT):
        assert math.isclose(price, wp, rel_tol=1e-12) and math.isclose(cons, wc, rel_tol=1e-12, abs_tol=1e-18)


def test_no_ticks_gives_zero(spark):
    priced = P.with_price(_accepted(spark), ticks(spark, []))
    assert {(r.price, r.tick_seq) for r in priced.collect()} == {(0.0, None)}


def test_bad_ticks_are_ignored(spark):
    bad = TICKS + [(4, 21, "abc", 21), (5, 22, "NaN", 22), (6, 23, "", 23), (7, 24, " 0,15", 24), (8, 24, "Infinity", 24)]
    priced = {r.seq: r.price for r in P.with_price(_accepted(spark), ticks(spark, bad)).collect()}
    assert priced[5] == 0.2 and priced[6] == 0.2


def test_one_tick_decades_early_does_not_multiply_the_intervals(spark):
    from wattline.operators.asof import SPARE_COPIES, fit_buckets
    from wattline.operators.prices import price_intervals_s

    stray = ticks(spark, [*TICKS, (9, 30 - BASE, "0.05", 30)])
    buckets = fit_buckets(price_intervals_s(stray))
    assert buckets.copies <= SPARE_COPIES + 2 * 3
    priced = {r.seq: r.price for r in P.with_price(_accepted(spark), stray).collect()}
    assert priced == {1: 0.05, 2: 0.1, 3: 0.1, 4: 0.2, 5: 0.2, 6: 0.2, 7: 0.2}


def test_buckets_are_as_wide_as_a_typical_interval(spark):
    from wattline.operators.asof import fit_buckets

    regular = spark.range(1000).selectExpr("id * 10 lo", "nullif(id, 999) * 10 + 10 hi")
    assert fit_buckets(regular).width == 10


def _random_case(rng, n_ticks, n_readings):
    tick_rows, readings = [], []
    for seq in range(1, n_ticks + 1):
        ev = rng.randint(0, 400)
        pub = ev + (rng.randint(0, 2) if rng.random() < 0.8 else rng.randint(0, 300))
        tick_rows.append((seq, ev, f"{rng.uniform(-0.05, 0.2):.6f}", pub + rng.random()))
    for seq in range(1, n_readings + 1):
        t = rng.randint(-20, 450)
        pub = t + (rng.randint(0, 3) if rng.random() < 0.8 else rng.randint(0, 200))
        readings.append((seq, t, pub + rng.random()))
    return tick_rows, readings


def _brute(tick_rows, readings, live):
    out = {}
    for seq, t, pub in readings:
        best = None
        for tseq, ev, price, tpub in tick_rows:
            if ev <= t and (not live or tpub <= pub):
                if best is None or (ev, tseq) > (best[0], best[1]):
                    best = (ev, tseq, float(price))
        out[seq] = (best[2], best[1]) if best else (0.0, None)
    return out
