"""Find benchmark passages in a corpus with a multi-pattern search.

Wu-Manber over words: the test strings are the runs of ``window`` consecutive
words of each benchmark item. A table tells for every pair of words how far the
search may move on without missing a test string; only where it may not move at
all are the strings that end in this pair (its bucket) compared with the text,
word by word. All texts of a block are searched side by side, each by its own
cursor, so every step is one array operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.storage import stored, widened

_BITS = 20
_STRETCH = 512
_U = np.uint64


def _tail(h: np.ndarray, end: np.ndarray, pair: int) -> np.ndarray:
    """Hash of the ``pair`` words (one or two) that end at ``end``."""
    return T.mix(h[end] * _U(3) + h[end - 1]) if pair == 2 else h[end]


@dataclass
class Strings:
    """Test strings of one length in words, ready for the search."""

    words: np.ndarray  # one row of word hashes per string, ordered by tail
    tails: np.ndarray
    items: np.ndarray  # index of the item of each string
    shift: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Strings:
        n, length = words.shape
        pair = min(2, length)
        flat = words.ravel()
        ends = np.arange(n)[:, None] * length + np.arange(pair - 1, length)
        tails = _tail(flat, ends, pair)
        shift = np.full(1 << _BITS, length - pair + 1, dtype=np.int64)
        np.minimum.at(shift, tails >> _U(64 - _BITS), np.broadcast_to(length - 1 - np.arange(pair - 1, length), tails.shape))
        order = np.argsort(tails[:, -1], kind="stable")
        return cls(words[order], tails[order, -1], items[order], shift)

    def search(self, words: T.Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item index of every occurrence in the texts."""
        length = self.words.shape[1]
        pair, h = min(2, length), words.hash
        stretches = -(-np.diff(words.bounds) // _STRETCH)
        step = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = np.repeat(words.bounds[:-1], stretches)
        stop = np.minimum(begin + (step + 1) * _STRETCH, np.repeat(words.bounds[1:], stretches))
        at = np.maximum(begin + step * _STRETCH, begin + length - 1)
        candidates = [np.zeros(0, dtype=np.int64)]
        while True:
            going = at < stop
            at, stop = at[going], stop[going]
            if not len(at):
                break
            move = self.shift[_tail(h, at, pair) >> _U(64 - _BITS)]
            candidates.append(at[move == 0])
            at = at + np.maximum(move, 1)
        end = np.concatenate(candidates)
        tail = _tail(h, end, pair)
        low, high = np.searchsorted(self.tails, tail, "left"), np.searchsorted(self.tails, tail, "right")
        n = high - low
        start = np.repeat(end - length + 1, n)
        string = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        for j in range(length):
            same = h[start + j] == self.words[string, j]
            start, string = start[same], string[same]
        return start, self.items[string]


def _test_strings(items: pa.Table, window: int) -> tuple[list[Strings], list[str | None]]:
    names, by_length, seen = [], {}, 0
    for block in T.blocks(items.to_batches()):
        block = block.lower()
        words = T.words(block, T.PLAIN_WORD)
        names += block.rows.column("item_id").to_pylist()
        count = words.per_doc()
        at, _ = words.windows(window)
        by_length.setdefault(window, []).append((words.hash[at[:, None] + np.arange(window)], seen + words.doc[at]))
        for length in np.unique(count[(count > 0) & (count < window)]):
            short = np.flatnonzero(count == length)
            rows = words.hash[words.bounds[short][:, None] + np.arange(length)]
            by_length.setdefault(int(length), []).append((rows, seen + short))
        seen += block.rows.num_rows
    parts = {k: [np.concatenate(x) for x in zip(*v, strict=True)] for k, v in by_length.items()}
    return [Strings.build(w, i) for w, i in parts.values() if len(i)], names


def _search(items: pa.Table, window: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, names = _test_strings(items, window)
        for block in T.blocks(batches):
            words = T.words(block.lower(), T.PLAIN_WORD)
            n = block.rows.num_rows
            change = np.zeros(len(words.doc) + 1, dtype=np.int64)
            found = [np.zeros((2, 0), dtype=np.int64)]
            for s in strings:
                start, item = s.search(words)
                np.add.at(change, start, 1)
                np.add.at(change, start + s.words.shape[1], -1)
                found.append(np.stack((words.doc[start], item)))
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            doc, item = np.unique(np.concatenate(found, axis=1), axis=1)
            before = block.rows.column("hit_words"), block.rows.column("items")
            hits, item_ids = before if len(before[0].flatten()) else (None, None)
            new_hits = T.lists((hit - words.bounds[words.doc[hit]]).astype(np.int32), np.searchsorted(words.doc[hit], np.arange(n + 1)))
            ids = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)),
                pa.array([names[i] for i in item], pa.string()),
            )
            if hits is not None:
                new_hits = pa.array([sorted({*a, *b}) for a, b in zip(hits.to_pylist(), new_hits.to_pylist(), strict=True)], pa.list_(pa.int32()))
                ids = pa.array([a + b for a, b in zip(item_ids.to_pylist(), ids.to_pylist(), strict=True)], pa.list_(pa.string()))
            keep = [i for i, name in enumerate(block.rows.schema.names) if name not in ("n_words", "hit_words", "items")]
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(i) for i in keep), pa.array(words.per_doc()), new_hits, ids],
                names=[*(block.rows.schema.names[i] for i in keep), "n_words", "hit_words", "items"],
            )

    return search


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Mark the words of ``docs`` that lie in a passage of ``benchmark``.

    Words are runs of ASCII letters, digits and characters beyond ASCII,
    compared without regard to ASCII case. A passage is ``window`` consecutive
    words of one item; an item with fewer words is one passage. Returns one row
    per input row: ``doc`` (the ``keep`` columns), ``n_words``, ``hit_words``
    (positions of the words inside a passage) and ``items`` (sorted ids, as text,
    of the items found).

    The test strings go to every task, so the benchmark is taken in blocks of at
    most ``block_bytes`` of text (or one longer item), and the corpus is searched
    once for each. Null and empty texts on either side have no words and match
    nothing. Passages of an item without an id count as hits but name no item.
    Repeated rows are judged alike, one row each; further columns play no part.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size * 2 // block_bytes + 1 if size > block_bytes else 1
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), "text")
    schema = widened(rows, "n_words long, hit_words array<int>, items array<string>")
    out = rows.select(
        "*", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        out = out.mapInArrow(_search(part, window), schema)
        if k + 1 < blocks:
            out = stored(out, "decontamination")
    named = F.filter("items", lambda x: x.isNotNull())
    return out.select("doc", "n_words", "hit_words", F.array_sort(F.array_distinct(named)).alias("items"))
