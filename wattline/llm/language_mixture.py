"""Infer which languages a text mixes, and in what proportions.

Each language is a distribution over short byte sequences, learned from labelled
texts. For every document, expectation-maximisation estimates the proportions
under which its sequences are most likely. Languages are then tried in order of
their share, and a further one is accepted only if it raises the likelihood by
more than a penalty that grows with the length of the text.

Sequences reach over both ends of a text, so a single letter has one too. A text
of which most sequences are unknown, mostly a very short one, is judged by its
pairs of bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T

GRAM = 4
BITS = 16
_LETTERS = np.array([b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)], dtype=np.uint8)
_U = np.uint64


def _spaced(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    """Letters of a block, with a space before and two after each text, and the text index of each byte."""
    rows = block.rows.num_rows
    start = block.bounds[:-1] + 3 * np.arange(rows)
    end = block.bounds[1:] + 3 * np.arange(rows) + 1
    inside = np.ones(len(block.data) + 3 * rows, dtype=bool)
    inside[np.concatenate((start, end, end + 1))] = False
    data = np.full(len(inside), 0x20, dtype=np.uint8)
    data[inside] = _LETTERS[block.lower().data]
    return data, np.repeat(np.arange(rows, dtype=np.uint32), np.diff(block.bounds) + 3)


def _counts(block: T.Block, pairs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, bucket and number of every distinct sequence of a block, in text order.

    ``pairs`` counts the first two bytes of the sequences, in buckets above those of whole ones.
    """
    data, doc = _spaced(block)
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = np.zeros(n, dtype=np.uint32)
    for j in range(GRAM):
        value = value << np.uint32(8) | data[j : j + n]
    good = (doc[:n] == doc[GRAM - 1 :]) & (value >> np.uint32(16) != 0x2020)
    bucket = value >> np.uint32(16) | np.uint32(1 << BITS) if pairs else (value * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    key = np.sort((doc[:n].astype(_U) << _U(BITS + 1) | bucket)[good])
    first = np.flatnonzero(np.diff(key, prepend=_U(1 << 63)))
    count = np.diff(np.append(first, len(key)))
    return (key[first] >> _U(BITS + 1)).astype(np.int64), (key[first] & _U((2 << BITS) - 1)).astype(np.int64), count


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        names, lang = np.unique(block.rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        doc, bucket, count = (np.concatenate(x) for x in zip(_counts(block), _counts(block, pairs=True), strict=True))
        key, same = np.unique(lang[doc] << BITS + 1 | bucket, return_inverse=True)
        total = np.bincount(same, weights=count, minlength=len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[key >> BITS + 1], pa.string()), pa.array((key & (2 << BITS) - 1).astype(np.int32)), pa.array(total)],
            names=["lang", "bucket", "n"],
        )


def learn_languages(labelled: DataFrame) -> pa.Table:
    """Sequence counts per language from ``text`` and ``lang``, over all rows where both are given.

    At most ``2 ** (BITS + 1)`` counts per language come back, however large the corpus.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")
    return rows.mapInArrow(_learn, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()


def _mixture(like: np.ndarray, count: np.ndarray, first: np.ndarray, doc: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions that maximise the likelihood of each text, starting from ``share``, and its logarithm."""
    total = np.add.reduceat(count, first)[:, None]
    for _ in range(rounds):
        part = share[doc] * like
        part *= (count / part.sum(axis=1))[:, None]
        share = np.add.reduceat(part, first) / total
    mixed = np.einsum("ij,ij->i", share[doc], like)
    return share, np.add.reduceat(count * np.log(mixed), first)


def _infer(model: pa.Table, rounds: int, penalty: float, least: float) -> Callable:
    names, lang = np.unique(model.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    table = np.full((2 << BITS, len(names)), 0.5)
    table[model.column("bucket").to_numpy(), lang] += model.column("n").to_numpy()
    learned = table.max(axis=1, initial=0) > 0.5
    whole, pairs = table[: 1 << BITS], table[1 << BITS :]
    size = whole.sum(axis=0)
    whole /= size
    pairs /= pairs.sum(axis=0)
    pairs[~learned[1 << BITS :]] = size  # an unknown pair speaks for the language with the most text
    table /= table.max(axis=1, keepdims=True) if len(names) else 1

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            shares = np.zeros((block.rows.num_rows, len(names)))
            doc, bucket, count = _counts(block)
            if len(doc) and len(names):
                unknown = np.bincount(doc, learned[bucket] - 0.5, len(shares)) < 0
                if unknown[doc].any():
                    own, pair, times = _counts(block, pairs=True)
                    order = np.argsort(np.concatenate((doc[~unknown[doc]], own[unknown[own]])), kind="stable")
                    doc, bucket, count = (np.concatenate((x[~unknown[doc]], y[unknown[own]]))[order]
                                          for x, y in ((doc, own), (bucket, pair), (count, times)))
                texts, doc = np.unique(doc, return_inverse=True)
                shares[texts] = _select(table[bucket], count.astype(float), doc, rounds, penalty, least)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("has_letter"),
                 T.lists(shares.ravel(), np.arange(block.rows.num_rows + 1) * len(names))],
                names=["doc_id", "has_letter", "shares"],
            )

    return infer


def _select(like: np.ndarray, count: np.ndarray, doc: np.ndarray, rounds: int, penalty: float, least: float) -> np.ndarray:
    """Proportions of each text over its best set of languages."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    n, k = len(first), like.shape[1]
    alone = np.add.reduceat(count[:, None] * np.log(like), first)
    best, score = np.eye(k)[alone.argmax(axis=1)], alone.max(axis=1)
    every, _ = _mixture(like, count, first, doc, np.full((n, k), 1 / k), rounds)
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    cost = penalty * np.log(np.add.reduceat(count, first) + 1)
    for size in range(2, k + 1):
        chosen = np.flatnonzero((np.where(rank == size - 1, every, 0).sum(axis=1)) >= least)
        if not len(chosen):
            break
        inside = np.isin(doc, chosen)
        own = np.searchsorted(chosen, doc[inside])
        start = np.where(rank[chosen] < size, every[chosen] + 1e-6, 0)
        start /= start.sum(axis=1, keepdims=True)
        share, found = _mixture(like[inside], count[inside], np.flatnonzero(np.diff(own, prepend=-1)), own, start, rounds)
        found -= cost[chosen] * (size - 1)
        better = found > score[chosen]
        best[chosen[better]], score[chosen[better]] = share[better], found[better]
    return best


def infer_languages(docs: DataFrame, model: pa.Table, rounds: int = 12, penalty: float = 4.0, least: float = 0.02) -> DataFrame:
    """Languages of every ``text``, from ``model`` as ``learn_languages`` returns it.

    Returns one row per input row: ``doc_id``; ``lang``, the one with the largest
    share; ``score``, that share; and ``languages``, all languages of the text with
    their shares, largest first. ``rounds`` of expectation-maximisation are run;
    each further language must gain ``penalty`` times the logarithm of the text's
    length; languages with a share below ``least`` are not tried.

    Null texts, texts without a letter, and all texts under an empty model are
    ``und`` with score 0 and no languages. A text with a letter always has a language;
    if nothing in it was learned, the one with the most text. Ties go to the language first by name.
    """
    names = sorted(set(model.column("lang").to_pylist()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    shares = rows.mapInArrow(_infer(model, rounds, penalty, least), "doc_id long, has_letter boolean, shares array<double>")
    pairs = F.arrays_zip(F.transform("shares", lambda s: -s).alias("share"), F.array(*map(F.lit, names)).cast("array<string>").alias("lang"))
    ranked = F.array_sort(F.filter(pairs, lambda p: p["share"] < 0))
    top = F.try_element_at("languages", F.lit(1))
    return (
        shares.withColumn("languages", F.when(F.col("has_letter"), F.transform(ranked, lambda p: F.struct(
            p["lang"].alias("lang"), F.least(-p["share"], F.lit(1.0)).alias("share")))).otherwise(F.array()))
        .select("doc_id", F.coalesce(top["lang"], F.lit("und")).alias("lang"),
                F.coalesce(top["share"], F.lit(0.0)).alias("score"), "languages")
    )
