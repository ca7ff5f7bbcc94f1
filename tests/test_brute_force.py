"""Queries without a reference statement, checked against plain Python over the same rows."""

import bisect
import datetime as dt
import math

from wattline.plans import queries as Q


def _counting_ticks(spark, base):
    best = {}
    for r in Q.parse_prices(spark, base).collect():
        if r.reason is None:
            s = int(r.tick_time.replace(tzinfo=dt.timezone.utc).timestamp()) if r.tick_time.tzinfo is None \
                else int(r.tick_time.timestamp())
            if s not in best or r.seq > best[s][1]:
                best[s] = (r.price, r.seq)
    secs = sorted(best)
    return secs, [best[s][0] for s in secs]


def test_merge_points(spark, odd):
    def key(r):
        return (r.measurement, r.sensor_id, r.sensor_name, r.room, r.time_ms)

    merged = {key(r): ("stored", r.seq) for r in Q.upsert_points(spark, odd).collect()}
    incoming = {}
    for r in Q.load_points_job(spark, odd).collect():
        if key(r) not in incoming or r.seq > incoming[key(r)]:
            incoming[key(r)] = r.seq
    for k, seq in incoming.items():
        merged[k] = ("incoming", seq)
    got = {key(r): (r.origin, r.seq) for r in Q.merge_points(spark, odd).collect()}
    assert got == merged
