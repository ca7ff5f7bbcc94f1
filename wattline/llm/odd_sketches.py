"""Group documents with nearly the same word shingles, by odd sketches.

Every distinct text gets MinHash values. Bands of them name buckets, and texts that share
a bucket are candidates. A larger number of MinHash samples, the smallest shingle of each
range of hashes, is folded into an odd sketch: a bitmap in which every sample flips one
bit, so the bits in which two sketches differ count the samples in which the texts differ.
That settles most false candidates with a few XORs and bit counts. Pairs that pass are
confirmed on their full sets of shingles.

Components need no list of all similar pairs. The hub of a bucket is the text
that meets most others over all its buckets: of a group of near copies, the one most like
all of them. A text is first compared with a few hubs of its buckets, which joins most of
such a group with a few comparisons per text. In buckets that still hold several components,
texts outside the largest are then compared with all texts of other components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.components import connected_components
from wattline.llm.storage import stored
from wattline.operators.joins import lookup_side

_SAMPLES_BITS = 10
_SAMPLES = 1 << _SAMPLES_BITS
_SKETCH_WORDS = 16
_SKETCH_BITS = 64 * _SKETCH_WORDS
_LOOKUP_ROWS = 200_000
_HUBS = 3
_U = np.uint64


def most_different_bits(sizes: Column, similarity: float, deviations: float = 4.5) -> Column:
    """Bits in which the sketches of two sets of this ``similarity`` differ at most; ``sizes`` is the sum of their sizes.

    ``deviations`` is the margin in standard deviations; 4.5 leave out 3 such pairs in a million.
    """
    union = sizes / (1 + similarity)
    used = _SAMPLES * (1 - F.exp(-union / _SAMPLES))
    flips = 2 * (_SAMPLES * (1 - F.exp(-sizes / (2 * _SAMPLES))) - similarity * used)
    stay = F.pow(F.lit(1 - 2 / _SKETCH_BITS), flips)
    expected = _SKETCH_BITS / 2 * (1 - stay)
    # Small sets are sampled whole, so only the folding is left to chance.
    from_samples = 4 * stay * stay * used * similarity * (1 - similarity) * (1 - used / union)
    return expected + 1 + deviations * F.sqrt(F.greatest(from_samples + flips - expected, F.lit(0.0)))


def _shingles(block: T.Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block: their hashes, and the bounds of each text."""
    words = T.words(block.lower())
    at, gram = words.windows(n)
    count = words.per_doc()
    short = np.flatnonzero((count > 0) & (count < n))
    place = (np.arange(len(words.doc)) - words.bounds[words.doc]).astype(_U)
    whole = np.zeros(len(count), dtype=_U)
    np.add.at(whole, words.doc, T.mix(words.hash + place))
    doc, gram = np.concatenate((words.doc[at], short)), np.concatenate((gram, T.mix(whole[short])))
    # A block has few long texts or many short ones: the longer a text, the more bits tell its shingles apart.
    bits = _U(max(1, len(count).bit_length()))
    _, first = np.unique(doc.astype(_U) << (_U(64) - bits) | gram >> bits, return_index=True)
    return gram[first], np.searchsorted(doc[first], np.arange(len(count) + 1))


def _odd_sketches(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fold each set's samples, the smallest shingle in each of ``_SAMPLES`` equal ranges, into a bitmap.

    The shingles of a text come in order, so its samples are those that open a range.
    """
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = doc << _SAMPLES_BITS | (gram >> _U(64 - _SAMPLES_BITS)).astype(np.int64)
    opens = np.diff(place, prepend=-1) != 0
    bit = (doc[opens] * _SKETCH_BITS + (T.mix(gram[opens]) % _U(_SKETCH_BITS)).astype(np.int64))
    odd = np.bincount(bit, minlength=(len(bounds) - 1) * _SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<i8").reshape(-1, _SKETCH_WORDS)


def _nodes(gram: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A hash of each set; null for an empty one."""
    size = np.diff(bounds)
    some = np.flatnonzero(size)
    node = np.zeros(len(size), dtype=_U)
    if len(some):
        node[some] = np.add.reduceat(T.mix(gram + _U(1)), bounds[some])
    return pa.array(T.mix(node).view(np.int64), mask=size == 0)


def _sketches(n: int, bands: int, rows: int) -> Callable:
    factors = np.random.default_rng(20250711).integers(1, 1 << 63, bands * rows, dtype=_U) * _U(2) + _U(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            gram, bounds = _shingles(block, n)
            size = np.diff(bounds)
            some = np.flatnonzero(size)
            first, keys = bounds[some], np.zeros((len(some), bands), dtype=_U)
            for k, factor in enumerate(factors if len(some) else []):
                sample = T.mix(np.minimum.reduceat(gram * factor, first) + _U(k))
                keys[:, k // rows] = T.mix(keys[:, k // rows] * _U(31) + sample)
            filled = np.concatenate(([0], np.cumsum(size > 0)))
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    _nodes(gram, bounds),
                    pa.array(size),
                    T.lists(keys.view(np.int64).ravel(), filled * bands),
                    T.lists(_odd_sketches(gram, bounds)[some].ravel(), filled * _SKETCH_WORDS),
                ],
                names=["doc_id", "node", "n_shingles", "keys", "odd"],
            )

    return sketch


def _sets(n: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            gram, bounds = _shingles(block, n)
            yield pa.RecordBatch.from_arrays(
                [_nodes(gram, bounds), T.lists(gram.view(np.int64), bounds)], names=["node", "shingles"])

    return sets


def _plausible(percent: int) -> Column:
    """Whether sizes and sketches of two texts allow a link."""
    different = sum((F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(_SKETCH_WORDS)), F.lit(0))
    sizes = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    # The bound for the largest text that could match is at hand and settles most pairs.
    return sizes & (different <= F.col("most_a")) & (
        different <= most_different_bits(F.col("n_shingles_a") + F.col("n_shingles_b"), percent / 100))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= percent * union).select("a", "b")


def _across_components(members: DataFrame, known: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Candidates in one bucket that ``links`` leave in different components."""
    labels = connected_components(links)
    placed = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"))
    mixed = placed.join(parts.filter("labels > 1").select("key", "largest"), "key").join(known, "node")
    mixed = stored(mixed.select("key", "largest", "node", "label", "n_shingles", "odd", "most", "keys"), "mixed")
    sides = [c for c in mixed.columns if c not in ("key", "largest")]
    left, right = (mixed.select("key", "largest", *(F.col(c).alias(f"{c}_{x}") for c in sides)) for x in "ab")
    return (
        left.filter("label_a != largest").join(right.drop("largest"), "key")
        .filter((F.col("label_a") != F.col("label_b"))
                & ((F.col("label_b") == F.col("largest")) | (F.col("node_a") < F.col("node_b")))
                & _plausible(percent)
                # Two texts may share several buckets; the first of them counts.
                & (F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )


def near_copy_components(docs: DataFrame, shingle: int = 4, percent: int = 80, bands: int = 28, rows: int = 5) -> DataFrame:
    """Connect documents whose sets of ``shingle`` words have a Jaccard similarity of ``percent`` % or more.

    Returns one row per input row: ``doc_id``; ``n_shingles``, the size of its set;
    ``component_id``, the smallest ``doc_id`` it is connected to, itself included. A-Z
    count as lower case. Links are confirmed on the full sets. A pair just at the limit
    becomes a candidate with a probability of ``1 - (1 - (percent / 100) ** rows) ** bands``,
    by default 0.99999.

    A text of fewer than ``shingle`` words has one shingle, the whole text. Null and empty
    texts have none and stay alone. Repeated rows, and different rows under one
    ``doc_id``, are documents of their own. Rows without a ``doc_id`` connect others but
    never name a component, unless all of it lack one. Further columns play no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, node long, n_shingles long, keys array<long>, odd array<long>"
    sketches = stored(texts.mapInArrow(_sketches(shingle, bands, rows), schema), "sketches")
    nodes = stored(
        sketches.filter("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", "odd"))),
        "nodes",
    )
    buckets = nodes.select("node", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(buckets.join(lookup_side(stored(shared, "shared"), _LOOKUP_ROWS), "key"), "members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    crowded = nodes.join(members.select("node").distinct(), "node", "left_semi")
    most = most_different_bits(F.col("n_shingles") * (1 + 100 / percent), percent / 100)
    known = stored(crowded.select("node", "doc_id", "n_shingles", "odd", "keys", most.alias("most")), "known")
    first_ids, known = known.select("doc_id"), lookup_side(known.drop("doc_id"), _LOOKUP_ROWS)

    sides = [known.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n_shingles", "odd", "most"))) for x in "ab"]
    near = members.join(hubs, "key").filter("node != hub.node").groupBy("node").agg(
        F.slice(F.sort_array(F.collect_set("hub"), asc=False), 1, _HUBS)["node"].alias("hubs"))
    stars = near.select(F.col("node").alias("a"), F.explode("hubs").alias("b"))
    stars = stars.join(sides[0], "a").join(sides[1], "b").filter(_plausible(percent)).select("a", "b")
    # Sets are made only for texts that have candidates, from one document each.
    again = texts.join(lookup_side(first_ids.distinct(), _LOOKUP_ROWS).withColumnRenamed("doc_id", "first_id"),
                       F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = again.mapInArrow(_sets(shingle), "node long, shingles array<long>").dropDuplicates(["node"])
    sets = stored(sets, "sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    more = stored(_confirmed(_across_components(members, known, links, percent), sets, percent), "links")
    labels = connected_components(links.unionByName(more))
    named = nodes.select("node", F.col("doc_id").alias("first_id")).join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    names = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = named.join(names, "label").select("node", "component_id")
    return sketches.select("doc_id", "node", "n_shingles").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
