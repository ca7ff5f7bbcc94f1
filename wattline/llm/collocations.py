"""Find phrases whose words stand together more often than chance.

Phrases are read off a weighted de Bruijn graph. Its edges are the longest runs of
words (five by default) and join two nodes, the run without its last and without its
first word. Only edges are counted in the texts. The count of a shorter phrase is the
flow out of its node: all edges that begin with it, plus the pieces that end before the
run is full. A node whose whole flow goes on along one edge lies on a unary path; the
path is compacted, so only its longest phrase is reported.

Edges are summed within each block of text and travel packed, as numbers of frequent
words. They are dealt out by their first two words, and by further words where those are
very frequent, so no task holds all edges of a common pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.storage import stored
from wattline.operators.joins import lookup_side

_ENDS = b".,;:!?\x0A\x0B\x0C\x0D"
_END = T.byte_table(lambda b: b in _ENDS)
_WORD = T.byte_table(lambda b: b not in b"\x20\x09" + _ENDS)
# Words that travel under a short number; all others under their 64-bit key.
_NUMBERED = 1 << 20
_EDGES_PER_PART = 1 << 20
# A word is very frequent from this share of all words.
_FREQUENT_SHARE = 1 / 128
_RANK_GROUPS = 64
_U = np.uint64
_KEY_BIT = _U(1 << 63)


def _keyed_words(block: T.Block) -> tuple[T.Words, np.ndarray]:
    """Words of a block in lower case, and a key for each that also tells its language."""
    words = T.words(block, _WORD)
    langs = block.rows.column("lang").dictionary_encode()
    seeds = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    seed = np.array(seeds, dtype=_U)[langs.indices.to_numpy()]
    return words, T.mix(words.hash ^ seed[words.doc]) | _KEY_BIT


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at].tobytes()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each block with their counts, and one row without a word for the total of each language."""
    for block in T.blocks(batches):
        block = block.lower()
        words, key = _keyed_words(block)
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        lang = block.rows.column("lang")
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([lang.take(pa.array(words.doc[at])), lang]),
                pa.concat_arrays([_slices(block.data, words.start[at], words.end[at]), pa.nulls(len(lang), pa.string())]),
                pa.array(np.concatenate((key[at].view(np.int64), np.zeros(len(lang), np.int64)))),
                pa.array(np.concatenate((n, words.per_doc())).astype(np.int64)),
            ],
            names=["lang", "word", "key", "n"],
        )


def _edges(length: int, known: Callable[[], np.ndarray], complete: bool, very_frequent: int, parts: int) -> Callable:
    """Count the longest runs of each block. ``known`` are the keys of numbered words, most frequent first."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(known())
        keys = known()[order]
        for block in T.blocks(batches):
            block = block.lower()
            words, key = _keyed_words(block)
            if not len(key) or not len(keys):
                continue
            piece = np.concatenate(([0], np.cumsum(_END[block.data])))[words.start] + words.doc
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            # Runs stop at a word that is too rare for any phrase.
            code = np.where(keys[at] == key, order[at].astype(_U) + _U(1), _U(0) if complete else key)
            edge = np.zeros((length, len(code)), dtype=_U)
            edge[0], on = code, code > 0
            for j in range(1, min(length, len(code))):
                on = on[:-1] & (piece[j:] == piece[:-j]) & (code[j:] > 0)
                edge[j, : len(on)] = code[j:] * on
            edge = edge[:, edge[1] > 0]
            place = T.mix(edge[0] * _U(31) + edge[1])
            common = (edge[0] <= very_frequent) & (edge[1] <= very_frequent)
            whole = place.copy()
            for word in edge[2:]:
                whole = T.mix(whole * _U(31) + word)
                place = np.where(common, whole, place)
                common &= word <= very_frequent
            part = place % _U(parts)
            by = np.argsort(part << _U(40) | whole >> _U(24))
            edge, part = edge[:, by], part[by]
            new = np.ones(len(by), dtype=bool)
            new[1:] = (edge[:, 1:] != edge[:, :-1]).any(axis=0)
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(by))).astype(_U)
            rows, part = np.vstack((edge[:, first], n)), part[first]
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=_U(parts))), len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]].astype(np.int32)),
                 pa.array([T.pack(rows[:, a:b].ravel()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                names=["part", "edges"],
            )

    return find


def _flows(length: int, known: Callable[[], np.ndarray], very_frequent: int, min_count: int) -> Callable:
    def flows(group: pa.Table) -> pa.Table:
        """Counts of all phrases that begin an edge of this part, from ``min_count``.

        Phrases of very frequent words only go on in other parts too, so their counts here are partial.
        """
        rows = np.concatenate([T.unpack(x).reshape(length + 1, -1) for x in group.column("edges").to_pylist()], axis=1)
        edge, n = rows[:length], rows[length].astype(np.int64)
        by = np.lexsort(edge[::-1])
        edge, n = edge[:, by], n[by]
        keys, out, counts = known(), [], []
        new = np.ones(len(n), dtype=bool)
        new[1:] = edge[0, 1:] != edge[0, :-1]
        partial = edge[0] <= very_frequent
        for size in range(2, length + 1):
            word = edge[size - 1]
            new[1:] |= word[1:] != word[:-1]
            partial &= word <= very_frequent
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            use = (word[first] > 0) & ((total >= min_count) | partial[first])
            phrase = edge[:size, first[use]].T
            numbered = phrase <= _NUMBERED
            phrase[numbered] = keys[phrase[numbered].astype(np.int64) - 1]
            out.append(T.lists(phrase.ravel().view(np.int64), np.arange(len(phrase) + 1) * size))
            counts.append(total[use])
        return pa.table({"phrase": pa.chunked_array(out), "n": pa.array(np.concatenate(counts))})

    return flows


def _phrases(texts: DataFrame, words: DataFrame, length: int, min_count: int) -> DataFrame:
    """Every phrase of 2 to ``length`` words found ``min_count`` times or more: keys of its words, and ``n``."""
    context = texts.sparkSession.sparkContext
    total = words.filter("word is null").agg(F.sum("n")).first()[0] or 0
    frequent = words.filter("word is not null").select("key", "n").orderBy(F.desc("n"), "key").limit(_NUMBERED + 1).toArrow()
    keys, n = (frequent.column(c).to_numpy() for c in ("key", "n"))
    shared = context.broadcast(keys[:_NUMBERED].view(_U))
    very_frequent = int((n[:_NUMBERED] > max(min_count, total * _FREQUENT_SHARE)).sum())
    parts = total // _EDGES_PER_PART + 1
    find = _edges(length, lambda: shared.value, len(keys) <= _NUMBERED, very_frequent, parts)
    return (
        texts.mapInArrow(find, "part int, edges binary")
        .groupBy("part").applyInArrow(_flows(length, lambda: shared.value, very_frequent, min_count), "phrase array<long>, n long")
        .groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    )


def _exact(count: str | Column) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(15,0)")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Score of each phrase at its weakest cut, with the counts of both sides."""
    counts = phrases.unionByName(words.filter("word is not null").select(F.array("key").alias("phrase"), "n"))
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, size))
    totals = words.filter("word is null").select("lang", F.col("n").alias("total"))
    langs = words.filter("word is not null").select("key", "lang").join(F.broadcast(totals), "lang")
    cut = (
        cuts.join(counts.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
        .join(counts.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
        .join(langs, F.col("phrase")[0] == F.col("key"))
        .withColumn("above", _exact("a") * F.lit(1000).cast("decimal(4,0)") * _exact("total"))
        .withColumn("below", _exact("l") * _exact("r"))
        .withColumn("score", F.expr("above div below"))
    )
    return cut.groupBy("phrase", "lang", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "lang", "a", "n", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    docs: DataFrame, lang: str = "lang", min_count: int = 100, length: int = 5, top: int = 2000, contained_percent: int = 100
) -> DataFrame:
    """The ``top`` phrases of 2 to ``length`` words of each language, best first.

    Texts are cut into pieces at line ends and at ``. , ; : ! ?``, and the pieces at
    spaces and tabs into words; A-Z count as lower case. A phrase is a run of words
    of one piece found at least ``min_count`` times, overlaps included. Cut in two,
    with ``l`` and ``r`` occurrences of its sides, it scores ``1000 * a * n / (l * r)``,
    rounded down: how much more often the sides meet than chance would have it. The
    lowest of its cuts counts, the first among equals. A phrase is left out if a longer
    one around it reaches ``contained_percent`` of its count.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, ``l``, ``r``, the
    language's number of words ``n`` and ``score``. Equal scores go by count, then by
    the bytes of the phrase.

    Null and empty texts have no words; a null language is called ``und``. Repeated rows
    count each time. Further columns play no part.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), "text")
    words = rows.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key")
    words = stored(words.agg(F.sum("n").alias("n")).filter((F.col("n") >= min_count) | F.col("word").isNull()), "words")
    phrases = stored(_phrases(rows, words, length, min_count), "phrases")

    size = F.size("phrase")
    inner = F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1)))
    around = phrases.filter(size > 2).select(inner.alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    ends = (
        phrases.join(around, "phrase", "left")
        .filter(F.col("around").isNull() | (100 * F.col("around") < contained_percent * F.col("n")))
        .select("phrase")
    )
    scored = stored(_scored(phrases, words).join(ends, "phrase"), "scored")
    spelled = (
        scored.select("phrase", F.posexplode("phrase").alias("place", "key"))
        .join(lookup_side(words.filter("word is not null").select("key", "word")), "key")
        .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("phrase", F.array_join(F.transform("words", lambda w: w.word), " ").alias("text"))
    )
    order = [F.desc("score"), F.desc("a"), F.col("text")]
    group = F.pmod(F.xxhash64("text"), F.lit(_RANK_GROUPS))
    return (
        scored.join(spelled, "phrase")
        .withColumn("rank", F.row_number().over(W.partitionBy("lang", group).orderBy(*order))).filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )
