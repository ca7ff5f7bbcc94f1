"""Uploaded meter archives as files: one CSV per sensor, ``<upload>/<room>/<sensor_id>.csv``.

Headers differ between uploads, so the files are not read with a CSV schema but
as numbered lines, and the archive operators bind columns by each file's own
header. Large files are read in splits, by many tasks at once: one pass counts
the lines of every split, and a line's number is its place in its split after
the lines of the splits before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.caching import cached
from ..operators.joins import lookup_side

_SPLIT = ["_path", "_start"]


def read_archive_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every CSV under ``folder``: ``line_id, file_name, line_no, line``.

    ``file_name`` is the path below ``folder``; ``line_no`` counts from 1 (the
    header). A final line ending does not add an empty line, and an empty file
    has no lines. The session's settings for the size of file splits must stay
    the same until the result has been read.
    """
    root = folder.rstrip("/")
    # Rows of one split follow each other in one partition, so their ids there are consecutive.
    lines = (
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = cached(
        lines.groupBy(*_SPLIT).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(*_SPLIT, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
    return lines.join(lookup_side(splits), _SPLIT).select(
        rel.alias("file_name"), (F.col("_id") + F.col("_shift") + 1).alias("line_no"), "line",
    ).select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
