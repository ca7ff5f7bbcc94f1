"""Batch jobs write their outputs and read back consistently."""

import glob
import gzip
import json
import os

from pyspark.sql import functions as F

from wattline.operators import messages as M
from wattline.plans import jobs as J
from wattline.plans import queries as Q
from wattline.sources import tables as T


def test_normalize_job_outputs(spark, odd, tmp_path):
    paths = J.run_normalize_job(spark, T.raw_readings(spark, odd), T.sensor_catalog(spark, odd), str(tmp_path))
    distinct = T.raw_readings(spark, odd).select("seq").distinct().count()
    accepted = spark.read.parquet(paths["norm_topic"])
    rejects = spark.read.parquet(paths["rejects"])
    assert accepted.count() + rejects.count() == distinct
    assert accepted.join(rejects, "seq").count() == 0
    row = accepted.first()
    obj = json.loads(row.value)
    assert isinstance(obj["sensor_id"], int) and set(obj) == {"timestamp", "sensor_id", "V", "I", "sensor_name",
                                                               "room", "lat", "lon"}


def test_published_messages_keep_their_times_from_job_to_job(spark, odd, tmp_path):
    raw, ticks = T.raw_readings(spark, odd), T.price_ticks(spark, odd)
    norm = J.run_normalize_job(spark, raw, T.sensor_catalog(spark, odd), str(tmp_path / "norm"))["norm_topic"]
    power = J.run_pricing_job(spark, spark.read.parquet(norm), ticks, str(tmp_path / "power"))["power_topic"]
    times = ["seq", "event_time", "publish_time"]
    want = {tuple(r) for r in raw.select(*times).collect()}
    got = {tuple(r) for r in spark.read.parquet(power).select(*times).collect()}
    assert got and got <= want and len(got) == spark.read.parquet(norm).count()


def test_load_points_job_partitions_by_date(spark, odd, tmp_path):
    paths = J.run_load_points_job(spark, T.power_messages(spark, odd), str(tmp_path))
    assert glob.glob(os.path.join(paths["points"], "date=*"))
    stored = spark.read.parquet(paths["points"])
    assert stored.count() == Q.load_points_job(spark, odd).count()
    assert stored.where(F.to_date(F.timestamp_millis("time_ms")) != F.col("date")).count() == 0


def test_archive_backfill_writes_messages_and_skips(spark, odd, tmp_path):
    paths = J.run_archive_backfill_job(spark, T.archive_lines(spark, odd), str(tmp_path))
    msgs = spark.read.parquet(paths["raw_topic"])
    skipped = spark.read.parquet(paths["skipped"])
    data_lines = T.archive_lines(spark, odd).where("line_no > 1").count()
    assert msgs.count() + skipped.count() == data_lines
    assert all(len(r.value.split(",")) == 13 for r in msgs.collect())
    assert msgs.select("seq").distinct().count() == msgs.count()


def test_line_protocol_files(spark, odd, tmp_path):
    path = J.run_line_protocol_export(T.power_points(spark, odd), str(tmp_path), lines_per_file=100)
    files = glob.glob(os.path.join(path, "*.gz"))
    counts = []
    for f in files:
        with gzip.open(f, "rt") as fh:
            counts.append(sum(1 for _ in fh))
    assert counts and max(counts) <= 100
    assert sum(counts) == Q.line_protocol_export(spark, odd).count()


def test_dedupe_raw_has_no_repeats(spark, odd):
    out = M.dedupe_raw(T.raw_readings(spark, odd))
    assert out.count() == out.select("seq").distinct().count() == out.select("value").distinct().count()
