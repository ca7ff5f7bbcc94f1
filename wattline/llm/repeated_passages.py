"""Remove passages that an earlier document already holds.

Every run of ``window`` words contains ``window - seed + 1``
shorter runs, of which the one with the smallest hash is its anchor
(winnowing), so equal passages always share an anchor. Documents meet on
anchors; of an anchor that several of them hold, the windows that chose it are
compared by their hashes. Windows that match join up to maximal repeats.

Anchors are shuffled in packed groups of bounded size. A task first settles
what repeats within its own texts, so a passage that a third of all documents
hold reaches its group once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T

_SEEDS = "part int, anchor binary, doc_id binary, start binary, n binary, windows binary, known binary"
_REPEATS = "doc_id long, start int, n int"
_GROUP_BYTES = 16 << 20
_U = np.uint64


def _anchors(words: T.Words, at: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Position of the anchor of each window: its smallest seed, the first among equals."""
    grams = T.sequence_hash(words.hash, seed)
    best, place = grams[at], at.copy()
    for j in range(1, window - seed + 1):
        other = grams[at + j]
        less = other < best
        best[less] = other[less]
        place[less] = at[less] + j
    return place, best


def _runs(doc: np.ndarray, start: np.ndarray, extra: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of stretches with one document and consecutive starts."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    if extra is not None:
        new[1:] |= extra[1:] != extra[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(doc)))


def _seeds(window: int, seed: int, parts: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            words = T.words(block)
            at, content = words.windows(window)
            if not len(at):
                continue
            ids = block.rows.column("doc_id").to_numpy(zero_copy_only=False)[words.doc[at]]
            start = at - words.bounds[words.doc[at]]
            _, same = np.unique(content, return_inverse=True)
            lowest = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(lowest, same, ids)
            known = ids > lowest[same]
            k, size = _runs(ids[known], start[known])
            ids_known = ids[known][k]
            settled = T.pack(np.concatenate((ids_known.view(_U), start[known][k].astype(_U), size.astype(_U))))
            place, anchor = _anchors(words, at, window, seed)
            ids, start, content, place, anchor = (x[~known] for x in (ids, start, content, place, anchor))
            first, size = _runs(ids, start, place)
            part = (anchor[first] >> _U(40)) % _U(parts)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=_U(parts + 1)))
            groups = np.split(order, cuts[1:]) if len(order) else []
            # Settled runs need no further comparison; those of each block go to a part of their own.
            rows = [(int(T.mix(ids_known[:1].view(_U))[0] % _U(parts)), b"", b"", b"", b"", b"", settled)] if len(k) else []
            for g in groups:
                n = size[g]
                inner = np.repeat(first[g] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                rows.append((
                    int(part[g[0]]), T.pack(anchor[first[g]], 6), T.pack(ids[first[g]].view(_U)),
                    T.pack(start[first[g]], 4), T.pack(n, 1), T.pack(content[inner]), b"",
                ))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows, strict=True))],
                names=["part", "anchor", "doc_id", "start", "n", "windows", "known"],
            )

    return find


def _extend(group: pa.Table) -> pa.Table:
    """Windows of one group of anchors that a document with a smaller id holds too."""
    def read(name: str, width: int) -> np.ndarray:
        return np.concatenate([T.unpack(x, width) for x in group.column(name).to_pylist()])

    known = [T.unpack(x).reshape(3, -1) for x in group.column("known").to_pylist() if x]
    ids, start, size = np.concatenate([*known, np.zeros((3, 0), _U)], axis=1)
    found = [(ids.view(np.int64), start, size)]
    anchor, doc, n = read("anchor", 6), read("doc_id", 8).view(np.int64), read("n", 1).astype(np.int64)
    first, start = np.cumsum(n) - n, read("start", 4).astype(np.int64)
    if len(anchor):
        _, same, count = np.unique(anchor, return_inverse=True, return_counts=True)
        shared = count[same] > 1
        anchor, doc, start, first, n = (x[shared] for x in (anchor, doc, start, first, n))
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        content = read("windows", 8)[np.repeat(first, n) + step]
        doc, start = np.repeat(doc, n), np.repeat(start, n) + step
        if len(doc):
            _, same = np.unique(content, return_inverse=True)
            lowest = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(lowest, same, doc)
            again = doc > lowest[same]
            doc, start = doc[again], start[again]
            k, size = _runs(doc, start)
            found.append((doc[k], start[k], size))
    ids, start, size = (np.concatenate([f[k] for f in found]) for k in range(3))
    return pa.table({"doc_id": pa.array(ids.astype(np.int64)), "start": pa.array(start.astype(np.int32)),
                     "n": pa.array(size.astype(np.int32))})


def _cut(window: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            words = T.words(block)
            found = block.rows.column("repeats")
            spans = found.flatten()
            per_doc = np.diff(found.offsets.to_numpy()) if len(found) else np.zeros(0, int)
            doc = np.repeat(np.arange(len(found)), per_doc)
            start = words.bounds[doc] + spans.field("start").to_numpy(zero_copy_only=False)
            end = np.minimum(start + spans.field("n").to_numpy(zero_copy_only=False) + window - 1, words.bounds[doc + 1])
            start = np.minimum(start, end)
            size = len(words.doc) + 1
            change = np.bincount(start, minlength=size) - np.bincount(end, minlength=size)
            gone = np.cumsum(change)[: len(words.doc)] > 0
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(words.per_doc()),
                    pa.array(np.bincount(words.doc[gone], minlength=len(found))),
                    T.joined(block, words, ~gone, 0x20),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 13, seed: int = 6) -> DataFrame:
    """Cut from each text every word inside a repeat of ``window`` words or more.

    A run of ``window`` consecutive words repeats if a document with a smaller
    ``doc_id`` holds the same run; all runs are judged on the texts as given.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces.

    Null and empty texts have no words. Texts of fewer than ``window`` words
    stay whole. A row without a ``doc_id`` has no place in the order: it is
    returned whole and takes nothing from others. Repeated rows, being one
    document, do not cut each other. Further columns of ``docs`` play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // _GROUP_BYTES + 1
    repeats = (
        docs.filter(F.col("doc_id").isNotNull())
        .mapInArrow(_seeds(window, seed, parts), _SEEDS)
        .groupBy("part")
        .applyInArrow(_extend, _REPEATS)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    )
    none = F.array().cast("array<struct<start:int,n:int>>")
    return (
        docs.join(repeats, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("repeats", none).alias("repeats"))
        .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_text string")
    )
