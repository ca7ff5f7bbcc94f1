"""Mix sources to target weights that change during training.

Every source has a weight schedule over training progress, 0 to 1. Its integral
gives the share of words the source should supply; as words are supplied, the
integral grows, and inverting it tells at what progress each document is due.
Sorting by that position gives the training order.

Only DataFrame functions are used. Running totals within a source are taken over
hash ranges of its documents, so the largest source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_RANGES_BITS = 12


def _key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def ranked_schedule(docs: DataFrame, weights: Sequence[float], tilts: Sequence[float]) -> DataFrame:
    """A schedule for every source of ``docs``: weights repeat over the sources in name order, null last.

    A weight ``w`` with tilt ``d`` falls (or, below 0, rises) linearly from
    ``w * (1 + d)`` to ``w * (1 - d)``, so its integral is ``w``.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    place = (rank % len(weights) + 1).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), place).cast("double")
    tilt = F.element_at(F.array(*map(F.lit, tilts)), place).cast("double")
    return (
        docs.select("source").distinct()
        .withColumn("weight", weight).withColumn("tilt", tilt)
        .select("source", F.lit(0.0).alias("begin"), F.lit(1.0).alias("end"),
                (F.col("weight") * (1 + F.col("tilt"))).alias("begin_weight"),
                (F.col("weight") * (1 - F.col("tilt"))).alias("end_weight"))
    )


def _integrated(schedule: DataFrame) -> DataFrame:
    """One row per source: its integrated weight, and its pieces with the integral before each."""
    area = (F.col("begin_weight") + F.col("end_weight")) / 2 * (F.col("end") - F.col("begin"))
    order = W.partitionBy("key").orderBy("begin", "end")
    return (
        schedule.select(_key("source").alias("key"), *(F.col(c).cast("double") for c in
                        ("begin", "end", "begin_weight", "end_weight")))
        .withColumn("area", area).filter("area > 0")
        .withColumn("before", F.sum("area").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("area"))
        .groupBy("key")
        .agg(F.sum("area").alias("weight"),
             F.array_sort(F.collect_list(F.struct("before", "begin", "end", "begin_weight", "end_weight"))).alias("pieces"))
    )


def _targets(sizes: DataFrame, schedule: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Words each source should supply: in proportion to its weight, at most ``max_repeats`` times its size.

    Filling by weight reaches the sources in the order of cap over weight, so the
    level at which the total is met follows from running sums over that order.
    The windows here go over sources, one row each.
    """
    sources = sizes.join(_integrated(schedule), "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = W.orderBy("reach", "key")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    every = W.partitionBy(F.lit(0))
    return (
        sources.withColumn("cap", cap)
        .withColumn("reach", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(total_share)))
        .withColumn("weighted_cap", F.when(F.col("weight") > 0, F.col("cap")).otherwise(0.0))
        .withColumn("full", F.coalesce(F.sum("weighted_cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(after))
        .withColumn("level", F.when(F.col("weight") > 0, (F.col("total") - F.col("full")) / F.col("open")))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(every)["level"])
        .select("key", "source_size", "pieces", "weight",
                F.when(F.col("weight") <= 0, 0.0)
                .otherwise(F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))).alias("target"))
    )


def _due(supplied: Column) -> Column:
    """Training progress at which a source has supplied ``supplied`` words: the inverse of its integral."""
    area = supplied / F.col("target") * F.col("weight")
    piece = F.element_at(F.filter("pieces", lambda p: p.before <= area), -1)
    rest, slope = area - piece.before, (piece.end_weight - piece.begin_weight) / (piece.end - piece.begin)
    root = F.sqrt(F.greatest(piece.begin_weight * piece.begin_weight + 2 * slope * rest, F.lit(0.0)))
    return piece.begin + F.when(rest > 0, 2 * rest / (piece.begin_weight + root)).otherwise(0.0)


def mix_sources(
    docs: DataFrame, schedule: DataFrame, keep: Sequence[str], total_share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Choose how many words of each document to train on, and when.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``schedule`` has linear
    pieces ``source, begin, end, begin_weight, end_weight``. The mix holds
    ``total_share`` times the words of ``docs``. No source gives more than
    ``max_repeats`` times its size; what it cannot give is shared among the
    others by weight.

    Returns one row per input row: ``doc`` (the ``keep`` columns), ``size`` in
    words, ``source_size``, ``target`` of its source, ``taken`` (words the mix
    takes, repeats counted), and ``uses``, an array of ``position`` (training
    progress) and ``taken``, one for each time the document is used. A source is
    read in a fixed pseudo-random order; where its target ends within a document,
    only the words up to there are taken.

    Null and empty texts have size 0 and are never used. A null source is a
    source of its own; a source without a schedule gets nothing. Repeated rows
    count as documents of their own.
    """
    order = F.xxhash64("doc_id")
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), _key("source").alias("key"), order.alias("order"),
        F.shiftrightunsigned(order, 64 - _RANGES_BITS).alias("range"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    ranges = sized.groupBy("key", "range").agg(F.sum("size").alias("range_size"))
    earlier = W.partitionBy("key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("key").agg(F.sum("range_size").alias("source_size"))
    plan = ranges.select("key", "range", "offset").join(_targets(sizes, schedule, total_share, max_repeats), "key")
    inner = W.partitionBy("key", "range").orderBy("order", "size").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce("inner", F.lit(0))

    def use(k: Column) -> Column:
        at = F.col("start") + k * F.col("source_size")
        taken = F.least("size", F.greatest(F.round("target").cast("long") - at, F.lit(0)))
        return F.struct(F.when(taken > 0, _due(at)).alias("position"), taken.alias("taken"))

    uses = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), use)
    return (
        sized.withColumn("inner", F.sum("size").over(inner))
        .join(plan, ["key", "range"])
        .withColumn("start", start)
        .withColumn("uses", F.filter(uses, lambda u: u.taken > 0))
        .select("doc", "size", "source_size", "target",
                F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u.taken).alias("taken"), "uses")
    )
