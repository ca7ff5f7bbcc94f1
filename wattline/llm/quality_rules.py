"""Quality rules: per-text statistics and line frequency across documents.

Navigation, cookie notices and other boilerplate repeat on many pages of one
host. Lines are normalised (case and spacing), hashed, and counted by distinct
texts per host. Lines above the limit are removed, except from the first
document that has them, and a document that loses most of its words is
rejected as depleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.storage import numbered, stored

_SYMBOLS = T.byte_table(lambda b: b in b"#*$%&|<>")
_ROW = "number of the row"
_FEATURES = (
    "row long, doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>"
)


def _by_doc(doc: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(doc, minlength=n)


def _normal_lines(block: T.Block, lines: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the lower-case words of each line, and how many there are."""
    words = T.words(block.lower())
    line = np.searchsorted(lines.start, words.start, "right") - 1
    count = np.bincount(line, minlength=len(lines.start))
    place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    total = np.zeros(len(lines.start), dtype=np.uint64)
    np.add.at(total, line, T.mix(words.hash + place.astype(np.uint64)))
    return T.mix(total), count


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        n = block.rows.num_rows
        words, lines = T.words(block), T.words(block, T.LINE)
        normal, line_words = _normal_lines(block, lines)
        used = line_words > 0
        doc_key = T.mix(lines.doc.astype(np.uint64) + np.uint64(1))
        _, first = np.unique((lines.hash ^ doc_key)[used], return_index=True)
        at, triple = words.windows(3)
        _, which, count = np.unique(
            triple ^ T.mix(words.doc[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True
        )
        repeated = T.covered(at[count[which] > 1], 3, len(words.doc))
        _, one = np.unique((normal ^ doc_key)[used], return_index=True)
        one.sort()
        whole = np.zeros(n, dtype=np.uint64)
        np.add.at(whole, lines.doc, T.mix(lines.hash + lines.start.astype(np.uint64) - block.bounds[lines.doc].astype(np.uint64)))
        per_line = np.zeros(len(lines.start), dtype=np.int64)
        order = np.flatnonzero(used)
        # Words of equal lines of one text are counted together, under the first of them.
        keys, inverse = np.unique((normal ^ doc_key)[used], return_inverse=True)
        sums = np.bincount(inverse, weights=line_words[used], minlength=len(keys)).astype(np.int64)
        per_line[order] = sums[inverse]
        kept = order[one]
        bounds = np.searchsorted(lines.doc[kept], np.arange(n + 1))
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("row"),
                block.rows.column("doc_id"),
                block.rows.column("host"),
                pa.array(T.mix(whole).view(np.int64)),
                pa.array(words.per_doc()),
                pa.array(block.count(T.FIRST_OF_CHARACTER, T.SPACED_WORD[block.data])),
                pa.array(block.count(_SYMBOLS)),
                pa.array(_by_doc(lines.doc[used], n) - _by_doc(lines.doc[used][first], n)),
                pa.array(_by_doc(words.doc[repeated], n)),
                T.lists(normal[kept].view(np.int64), bounds),
                T.lists(per_line[kept].astype(np.int32), bounds),
            ],
            names=["row", "doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "lines", "line_words"],
        )


def judge_quality(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_share: float = 0.05,
    min_line_texts: int = 20,
    min_share_texts: int = 5,
    min_kept_share: float = 0.5,
    row: str | None = None,
) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    line of the text), ``n_repeat_words`` (words in three-word runs found more
    than once in the text), ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of them repeated), ``n_removed_words`` (in
    lines above the limit), ``removed_lines`` (hashes of those lines) and
    ``kept``.

    A line is above the limit if at least ``min_line_texts`` distinct texts of
    its host hold it, however large the host is. In a small host it also is if
    more than ``max_line_share`` of the texts hold it, and at least
    ``min_share_texts``. Equal texts count once, so copies do not make a line
    boilerplate. The document with the smallest id keeps the line.

    Null and empty texts have no words and fail. A null host is a host of its
    own. With ``row``, a column that numbers the rows, the result has it too, as
    ``row``. Repeated rows are judged alike, one row each; columns of ``docs`` that
    are not named here play no part.
    """
    rows = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"),
        "text",
    )
    features = stored(rows.mapInArrow(_features, _FEATURES), "quality")
    texts = features.groupBy("host", "text_hash").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("n_texts"))
    frequent = (
        texts.select("host", "doc_id", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
        .filter(F.col("n") >= min(min_line_texts, min_share_texts))
        .join(sizes, "host")
        .filter((F.col("n") >= min_line_texts)
                | (F.col("n") >= min_share_texts) & (F.col("n") > max_line_share * F.col("n_texts")))
        .select("host", "line", "first_id")
    )
    removed = (
        features.select("row", "doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
        .select("row", "doc_id", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
        .join(frequent, ["host", "line"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("row")
        .agg(F.sum("words").alias("n_removed_words"), F.collect_list("line").alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        features.drop("lines", "line_words", "text_hash", "host")
        .join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0).cast("long")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_kept_share * F.col("n_words")))
        .select(*["row"] * bool(row), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "n_removed_words", F.coalesce("removed_lines", F.array().cast("array<long>")).alias("removed_lines"))
    )


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        removed = block.rows.column("removed_lines")
        count = pc.fill_null(pc.list_value_length(removed), 0).to_numpy(zero_copy_only=False)
        text = block.rows.column("text")
        if count.any():
            lines = T.words(block, T.LINE)
            normal, _ = _normal_lines(block, lines)
            gone = removed.flatten().to_numpy().view(np.uint64) ^ T.mix(np.repeat(np.arange(len(count)), count).astype(np.uint64))
            left = ~np.isin(normal ^ T.mix(lines.doc.astype(np.uint64)), gone)
            text = pc.if_else(pa.array(count > 0), T.joined(block, lines, left, 0x0A), text)
        yield pa.RecordBatch.from_arrays([block.rows.column("others"), text, removed], names=["others", "text", "removed_lines"])


def apply_quality_rules(docs: DataFrame, host: str = "source", **rules: object) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects and without lines above the limit.

    All columns stay. Texts that lose a line also lose their blank lines; other
    texts stay as they are. Every row is judged by its own text, also where rows
    share a ``doc_id``; those without one come after all others.
    """
    names = docs.columns
    packed = numbered(docs, _ROW).select(
        F.struct(*(F.col(f"`{c}`") for c in names if c != "text")).alias("others"), "text", F.col(host).alias("host"), F.col(_ROW).alias("row"))
    order = F.coalesce(F.col("others.doc_id").cast("long"), F.lit((1 << 63) - 1) - F.col("row"))
    verdicts = judge_quality(packed.select("row", order.alias("doc_id"), "host", "text"), host="host", row="row", **rules)
    judged = packed.join(verdicts.filter("kept").select("row", "removed_lines"), "row")
    left = judged.select("others", "text", "removed_lines")
    out = left.mapInArrow(_without_lines, left.schema)
    return out.select(*(F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in names))
