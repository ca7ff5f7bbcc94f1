"""Message-log hygiene: redeliveries, producer retries and duplicate payloads.

A redelivered message comes again as an identical row with the same ``seq``; a
producer retry sends the same payload under a new ``seq``. Both collapse with
hash aggregates, whose partial (map-side) step shrinks a hot key to one row per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_seq(messages: DataFrame) -> DataFrame:
    """One row per log position. Rows sharing a ``seq`` are identical copies."""
    return messages.dropDuplicates(["seq"])


def dedupe_raw(messages: DataFrame) -> DataFrame:
    """Keep each payload's first publication: per exact ``value``, the smallest ``seq``."""
    cols = messages.columns
    first = F.min_by(F.struct(*[c for c in cols if c != "value"]), F.col("seq"))
    return messages.groupBy("value").agg(first.alias("_row")).select("value", "_row.*").select(*cols)


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads published under two or more distinct log positions."""
    return (
        messages.groupBy("value")
        .agg(
            F.count_distinct("seq").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("copies") >= 2)
    )
