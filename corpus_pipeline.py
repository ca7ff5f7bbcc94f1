"""Prepare a training corpus: five stages from raw documents to a training order.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns documents with the same columns; the last adds when and how
much of each to train on. ``run`` writes every stage as Parquet under
``spark.checkpoint.dir`` and reads it back, so a lost executor costs at most the
stage at hand. What a stage has read or made on the way is deleted once its output is
written; only the last output stays. Columns other than ``doc_id``, ``text`` and ``source`` pass through;
``n_chars``, where present, follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.curriculum import mix_sources, ranked_schedule
from wattline.llm.decontamination import find_benchmark_passages
from wattline.llm.near_duplicates import near_duplicate_classes
from wattline.llm.quality_rules import apply_quality_rules
from wattline.llm.queries import SOURCE_TILTS, SOURCE_WEIGHTS
from wattline.llm.secrets import redact_secrets
from wattline.llm.storage import drop_tables, numbered, recorded_tables, stored


def _measured(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and lines that fill a host."""
    return _measured(apply_quality_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: the smallest ``doc_id``, or any row if none has one."""
    number = "number of the row"
    rows = numbered(docs, number).select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(number).alias("row"))
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = (
        classes.select(F.col("doc_id").alias("row"), "class_id").join(ids, "row")
        .groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    )
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, keep=docs.columns)
    return found.filter(F.size("hit_words") == 0).select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return _measured(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each time a document is trained on, in training order.

    Adds ``position`` (training progress, 0 to 1) and ``taken`` (words to take);
    they replace columns of these names.
    """
    keep = [c for c in docs.columns if c.lower() not in ("position", "taken")]
    mixed = mix_sources(docs, ranked_schedule(docs, SOURCE_WEIGHTS, SOURCE_TILTS), keep=keep)
    return mixed.select("doc", F.explode("uses").alias("use")).select("doc.*", "use.*").orderBy("position", "doc_id")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scans", redact),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before: list[str] = []
    for name, stage in STAGES:
        with recorded_tables() as tables:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        drop_tables(spark, before + tables[:-1])
        before = tables[-1:]
    return docs
