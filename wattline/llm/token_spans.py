"""Count tokens per section of a document without encoding the sections apart.

Encoding a section by itself can give other tokens than encoding the document, so
the document is encoded once. Byte-level tokens spell the text out in order, and
their lengths give the span of each. Spans are joined with the sections they lie
in; a token that crosses a boundary goes to one side by a stated rule.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import texts as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = 1 << 20


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file (a base64 token and its rank on each line) from any store Spark reads."""
    lines = spark.read.text(path).filter("length(value) > 0").toArrow().column(0).to_pylist()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def _encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, in pieces cut before a space that follows a letter, where tokens end anyway."""
    out, at = [], 0
    while at < len(text):
        stop = at + _PIECE
        while stop < len(text) and not (text[stop] == " " and text[stop - 1].isalpha()):
            stop += 1
        out += encoder.encode_ordinary(text[at:stop])
        at = stop
    return np.array(out, dtype=np.int64)


def _attribute(ranks: dict[bytes, int], rule: str) -> Callable:
    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        length = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        length[list(ranks.values())] = [len(token) for token in ranks]
        for block in T.blocks(batches):
            # A section ends after its line end, so sections cover the whole text.
            breaks = np.flatnonzero(block.data == 0x0A) + 1
            starts = np.unique(np.concatenate((block.bounds[:-1][np.diff(block.bounds) > 0], breaks[breaks < len(block.data)])))
            tokens = np.zeros(len(starts), dtype=np.int64)
            for d, text in enumerate(block.rows.column("text").to_pylist()):
                if text:
                    size = length[_encode(encoder, text)]
                    end = block.bounds[d] + np.cumsum(size)
                    first = np.searchsorted(starts, end - size, "right") - 1
                    last = np.searchsorted(starts, end - 1, "right") - 1
                    own = first if rule == "first" else last
                    if rule == "most":
                        # Bytes before the second section against those from the last one on.
                        before = starts[np.minimum(first + 1, len(starts) - 1)] - (end - size)
                        own = np.where((first == last) | (before >= end - starts[last]), first, last)
                    tokens += np.bincount(own, minlength=len(starts))
            doc = np.searchsorted(block.bounds, starts, "right") - 1
            place = np.concatenate(([0], np.cumsum(T.FIRST_OF_CHARACTER[block.data])))
            ends = np.append(starts[1:], len(block.data))[: len(starts)]
            base = place[block.bounds[doc]]
            bounds = np.searchsorted(doc, np.arange(block.rows.num_rows + 1)).astype(np.int32)
            sections = pa.StructArray.from_arrays(
                [pa.array((place[starts] - base).astype(np.int32)), pa.array((place[ends] - base).astype(np.int32)), pa.array(tokens)],
                names=["start", "end", "n_tokens"],
            )
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), sections)], names=["doc_id", "sections"])

    return attribute


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "most") -> DataFrame:
    """Tokens of each ``text`` and of each of its lines.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``sections``, one
    for each line with its ``start`` and ``end`` (code points; the line end
    belongs to its line) and ``n_tokens``. These add up to the total.

    A token over a boundary goes to the section of its ``first`` or ``last`` byte,
    or to the one of these two that holds ``most`` of its bytes, the first if equal.

    Null and empty texts have no tokens and no sections. Repeated rows are counted
    alike, one row each; further columns play no part.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(_attribute(ranks, rule), "doc_id long, sections array<struct<start:int,end:int,n_tokens:long>>")
    total = F.aggregate("sections", F.lit(0).cast("long"), lambda a, s: a + s.n_tokens)
    return found.select("doc_id", total.alias("n_tokens"), "sections")
