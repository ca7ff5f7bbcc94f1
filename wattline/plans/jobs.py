"""Batch jobs that write their outputs: topics, reject logs, the point store, exports.

Each job computes its result once: the main table is written first and the
side outputs are derived from what was written, so no input is scanned twice.
Outputs go to folders under ``out_dir``; writes are whole-folder overwrites or
date-partition overwrites, so rerunning a job over the same input leaves the
same files' contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_codec import encode_object
from ..functions.timeparts import utc_day_of_timestamp
from ..operators import archive as arc
from ..operators import codec, power
from ..operators.joins import lookup_side
from ..operators.layout import by_sensor
from ..operators.messages import one_per_seq
from ..operators.normalize import ACCEPTED, REJECTED, classify, normalize
from ..operators.points import line_protocol, upsert_points
from ..schemas import NORMALIZED_FIELDS, POINT, POWER_FIELDS
from .readings import as_points, end_to_end_points
from ..sources.topics import Topic, publish
from .hourly import refresh_hours
from .sample_store import append_samples, load_and_shrink, read_samples
from .store import merge_into_store, read_store, with_date

TIMES = ["event_time", "publish_time"]
REJECT_COLUMNS = ["seq", "reason", "value", "publish_time"]
LINES_PER_FILE = 1000


def _messages(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    """``fields`` as JSON messages that keep the ``seq`` and times of the message they come from."""
    return df.select("seq", key.cast("string").alias("key"), encode_object(fields).alias("value"), *TIMES)


def run_normalize_job(spark: SparkSession, raw: DataFrame, catalog: DataFrame, out_dir: str,
                      topic: Topic | None = None) -> dict[str, str]:
    """Outcomes table, accepted readings as normalized JSON messages, and the reject log.

    The messages go to ``topic``, or to the folder ``norm_topic``.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("outcomes", "norm_topic", "rejects")}
    normalize(raw, catalog).write.mode("overwrite").parquet(paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    accepted = outcomes.where(F.col("status") == ACCEPTED)
    publish(_messages(accepted, F.lit(None), NORMALIZED_FIELDS), topic or Topic({"path": paths["norm_topic"]}))
    outcomes.where(F.col("status") == REJECTED).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_pricing_job(spark: SparkSession, norm: DataFrame, ticks: DataFrame, out_dir: str,
                    partitions: int | None = None, topic: Topic | None = None,
                    split_sensors: bool = False) -> dict[str, str]:
    """Power records, keyed power JSON messages partitioned by sensor, and rejected messages.

    Messages of one sensor share a partition: one of ``partitions``, or of the
    session's shuffle partitions. ``split_sensors`` spreads a sensor with very many
    messages over several. They go to ``topic``, or to the folder ``power_topic``.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("decoded", "records", "power_topic", "rejects")}
    codec.decode_normalized_messages(norm).write.mode("overwrite").parquet(paths["decoded"])
    decoded = spark.read.parquet(paths["decoded"])
    recs = power.power_records(power.with_price(decoded.where(F.col("reason").isNull()), ticks), keep=TIMES)
    recs.write.mode("overwrite").parquet(paths["records"])
    keyed = _messages(spark.read.parquet(paths["records"]), F.col("sensor_id"), POWER_FIELDS)
    publish(by_sensor(keyed, ["key", "seq"], partitions, split_sensors), topic or Topic({"path": paths["power_topic"]}))
    decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_publish_job(spark: SparkSession, raw: DataFrame, catalog: DataFrame, ticks: DataFrame, out_dir: str,
                    norm: Topic, priced: Topic, rejects: Topic) -> None:
    """Publish readings, power records and rejected lines to three topics, each in its own format.

    Readings have no key, power records that of their sensor. Rejected lines are JSON with
    ``reason`` and ``line``. Raw lines are normalized once, into a table under ``out_dir``.
    """
    normalize(raw, catalog).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    accepted = outcomes.where(F.col("status") == ACCEPTED)
    publish(_messages(accepted, F.lit(None), NORMALIZED_FIELDS), norm)
    records = power.power_records(power.with_price(accepted, ticks), keep=TIMES)
    publish(_messages(records, F.col("sensor_id"), POWER_FIELDS), priced)
    rejected = outcomes.where(F.col("status") == REJECTED).withColumnRenamed("value", "line")
    publish(_messages(rejected, F.lit(None), ["reason", "line"]), rejects)


def run_load_points_job(spark: SparkSession, messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Points partitioned by UTC date, one per stored message, and rejected messages."""
    paths = {k: f"{out_dir}/{k}" for k in ("decoded", "points", "rejects")}
    codec.decode_power_messages(messages).write.mode("overwrite").parquet(paths["decoded"])
    decoded = spark.read.parquet(paths["decoded"])
    pts = power.to_points(decoded.where(F.col("reason").isNull()))
    with_date(pts).write.mode("overwrite").partitionBy("date").parquet(paths["points"])
    decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_end_to_end_job(spark: SparkSession, raw: DataFrame, catalog: DataFrame, ticks: DataFrame,
                       out_dir: str) -> dict[str, str]:
    """Outcomes, rejects, and deduplicated points merged into the date-partitioned store (highest seq wins)."""
    paths = {k: f"{out_dir}/{k}" for k in ("outcomes", "rejects", "points")}
    classify(raw, catalog).write.mode("overwrite").parquet(paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    rejected = one_per_seq(outcomes.where(F.col("status") == REJECTED))
    rejected.select(*REJECT_COLUMNS).write.mode("overwrite").parquet(paths["rejects"])
    merge_into_store(spark, paths["points"], end_to_end_points(outcomes, ticks), rule="highest_seq")
    return paths


def run_archive_backfill_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Raw meter messages from archived CSV lines, keyed by sensor, and a report of skipped lines."""
    paths = {k: f"{out_dir}/{k}" for k in ("raw_topic", "skipped")}
    msgs = arc.backfill_raw(lines)
    (msgs.select(
        F.xxhash64("file_name", "line_no").alias("seq"), F.col("sensor_id").cast("string").alias("key"),
        "value", "event_time", F.lit(None).cast("timestamp").alias("publish_time"), "file_name", "line_no")
     .write.mode("overwrite").parquet(paths["raw_topic"]))
    arc.skipped_archive_lines(lines).write.mode("overwrite").parquet(paths["skipped"])
    return paths


def run_archive_to_store(spark: SparkSession, lines: DataFrame, ticks: DataFrame, catalog: DataFrame,
                         store_path: str, out_dir: str, sample_seconds: int = 60) -> dict[str, str]:
    """Add archived samples to the long-term store as priced points, where it has nothing of their time.

    Samples of sensors that the catalog lacks are counted in a report instead. A second run
    finds all its samples covered and adds nothing.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("archived", "unknown_sensors")}
    known = lookup_side(catalog.select(F.col("sensor_id").alias("_id"), "sensor_name", "room"))
    samples = arc.archive_samples(lines)
    samples.join(known, samples["sensor_id"] == known["_id"], "left").write.mode("overwrite").parquet(paths["archived"])
    archived = spark.read.parquet(paths["archived"])
    (archived.where("_id is null").groupBy("sensor_id").agg(F.count("*").alias("samples"))
     .write.mode("overwrite").parquet(paths["unknown_sensors"]))
    priced = power.with_price(archived.where("_id is not null").withColumnRenamed("ts", "timestamp"), ticks)
    # No message stands behind these points: their seq comes before any other.
    points = power.to_points(power.with_power(priced, sample_seconds).withColumn("seq", F.lit(-1).cast("bigint")))
    fresh = arc.uncovered(points.where("time_ms is not null"), read_samples(spark, store_path), sample_seconds)
    append_samples(fresh, store_path, sample_seconds)
    return paths


def run_line_protocol_export(points: DataFrame, out_dir: str, lines_per_file: int = LINES_PER_FILE) -> str:
    """Gzip text files of line protocol, at most ``lines_per_file`` lines each."""
    path = f"{out_dir}/line_protocol"
    (line_protocol(upsert_points(points)).select("line")
     .write.mode("overwrite").option("compression", "gzip")
     .option("maxRecordsPerFile", lines_per_file).text(path))
    return path


def run_merge_points(spark: SparkSession, store_path: str, incoming: DataFrame) -> DataFrame:
    """Merge newly loaded points into the store in place, rewriting only the dates they touch."""
    return merge_into_store(spark, store_path, incoming, rule="incoming")


def run_store_upkeep(spark: SparkSession, messages: DataFrame, out_dir: str, keep_days: int = 3,
                     width_s: int = 60) -> dict[str, str]:
    """Every night's upkeep in turn: load the points published that UTC day, then shrink the dates that are due.

    The messages are decoded once and stored by publish day, so each night reads its own
    folder. A rerun over the same messages passes over the dates that its last night wrote.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("incoming", "samples")}
    decoded = codec.decode_power_messages(messages).where(F.col("reason").isNull())
    published = power.to_points(decoded, keep=["publish_time"])
    (published.withColumn("run", utc_day_of_timestamp(F.col("publish_time"))).drop("publish_time")
     .write.mode("overwrite").partitionBy("run").parquet(paths["incoming"]))
    schema = T.StructType([*POINT.fields, T.StructField("run", T.DateType())])
    incoming = spark.read.schema(schema).parquet(paths["incoming"])
    last = None
    for night in sorted(r[0] for r in messages.select(utc_day_of_timestamp(F.col("publish_time"))).distinct().collect()):
        load_and_shrink(spark, paths["samples"], incoming.where(F.col("run") == F.lit(night)).drop("run"),
                        night, last, keep_days, width_s)
        last = night
    return paths


def run_refresh_rollups(spark: SparkSession, store_path: str, hourly_path: str, incoming: DataFrame) -> DataFrame:
    """Merge new points into the store and bring the hourly table up to date on the dates they touch.

    Returns the whole hourly table with the values from before the load beside it. A
    repeated load computes the same dates again, with the same result.
    """
    merged = merge_into_store(spark, store_path, incoming, rule="incoming")
    return refresh_hours(spark, hourly_path, merged)


def run_reprice_corrections(spark: SparkSession, corrections: DataFrame, accepted: DataFrame,
                            store_path: str) -> DataFrame:
    """Rewrite stored points whose reading was priced live, at the event-time price.

    Only points whose stored write is the corrected reading itself (same sensor,
    second and ``seq``) are rewritten; a corrected reading that a later write
    superseded changes nothing.
    """
    fixed = accepted.join(corrections.select("seq", F.col("batch_price").alias("price")), "seq")
    pts = as_points(power.with_power(fixed))
    stored = read_store(spark, store_path).select("sensor_id", "time_ms", "seq")
    current = pts.join(stored, ["sensor_id", "time_ms", "seq"], "left_semi")
    return merge_into_store(spark, store_path, current, rule="incoming")


__all__ = [
    "run_normalize_job", "run_pricing_job", "run_load_points_job", "run_end_to_end_job",
    "run_archive_backfill_job", "run_line_protocol_export", "run_merge_points", "run_reprice_corrections",
    "run_archive_to_store", "run_publish_job", "run_store_upkeep", "run_refresh_rollups",
]
