"""Corpus queries: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.collocations import mine_collocations
from wattline.llm.curriculum import mix_sources, ranked_schedule
from wattline.llm.decontamination import find_benchmark_passages
from wattline.llm.language_mixture import infer_languages, learn_languages
from wattline.llm.near_duplicates import near_duplicate_classes
from wattline.llm.odd_sketches import near_copy_components
from wattline.llm.quality_rules import judge_quality
from wattline.llm.repeated_passages import remove_repeated_passages
from wattline.llm.secrets import find_secrets
from wattline.llm.storage import stored
from wattline.llm.token_spans import count_tokens, load_ranks
from wattline.llm.toxicity import score_toxicity, train_toxicity
from wattline.llm.url_rules import judge_urls
from wattline.llm.vector_codes import compress_vectors
from wattline.operators.joins import join_null_safe, lookup_side

# Host, path and verdict of the rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Weights that repeat over the sources by name, and how far each declines during training.
SOURCE_WEIGHTS, SOURCE_TILTS = (5, 2, 1), (0.2, 0.0, -0.5)
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    found = infer_languages(docs, learn_languages(docs.filter(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document, in training order."""
    docs = _table(spark, folder, "documents")
    mixed = mix_sources(docs, ranked_schedule(docs, SOURCE_WEIGHTS, SOURCE_TILTS), keep=["doc_id"])
    position = F.try_element_at("uses", F.lit(1))["position"]
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", position.alias("position")).orderBy(
        F.coalesce("position", 1 + F.rand(7)), "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the plain kinds, and all spans."""
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        _digest(text(plain)).alias("base_sha256"), text(F.col("spans")).alias("spans"),
    )


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, by the ranks in ``TOKENIZER_DIR``."""
    ranks = load_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return count_tokens(_table(spark, folder, "documents"), ranks)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(docs, labels.filter(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, longest matching rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, folder, "documents")).drop("removed_lines")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier documents, and a digest of the text left."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding in hex digits, its error and that of its label, and a digest of the codebooks."""
    found = compress_vectors(_table(spark, folder, "embeddings"), keep=["vec_id", "label"])
    rows = stored(found.rows, "codes")
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    books = F.lit(",".join(map(str, found.codebooks.ravel().tolist())))
    return join_null_safe(rows, lookup_side(labels), ["label"]).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", _digest(books).alias("codebooks_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document, of which the one with the smallest id is kept."""
    found = near_copy_components(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most above chance."""
    return mine_collocations(_table(spark, folder, "documents"))
