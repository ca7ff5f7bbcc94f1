"""Join documents whose sets of word n-grams are similar.

A MinHash LSH forest. Every distinct text gets ``trees`` signatures of ``LEVELS``
hashes; the sorted signatures of one tree are a prefix trie. Texts that share a
prefix at which a pair at the threshold meets with the target recall are
brought together, and texts connected in this way form a family.

Within families, texts that share whole signatures are compared first, exactly and
over all n-grams. Then the matched prefixes are shortened hash by hash. The links found
so far and their similarities tell how many links prefixes of this length miss;
once these are few enough for the target, shortening ends. So the
comparisons follow from shared prefixes, not from the size of a family.

Copies count once throughout and come back with their number. A family beyond
``_UNIT`` n-grams is compared in blocks, each pair of blocks by itself, so no
task holds a whole large family, and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.components import connected_components
from wattline.llm.storage import stored
from wattline.operators.joins import lookup_side

_SKETCH = "doc_id long, node long, n_grams int, grams binary, signatures array<long>"
LEVELS = 8  # hashes of a signature, one byte each
_UNIT = 1 << 20
_U = np.uint64


def meeting(similarity: np.ndarray | float, trees: int, length: int) -> np.ndarray | float:
    """Probability that a pair shares a prefix of ``length`` in one of ``trees``."""
    return 1 - (1 - similarity**length) ** trees


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """Longest prefix at which a pair at ``threshold`` meets with probability ``recall``."""
    return next((n for n in range(LEVELS, 1, -1) if meeting(threshold, trees, n) >= recall), 1)


def _sketch(ngram: int, trees: int) -> Callable:
    factors = np.random.default_rng(20240229).integers(1, 1 << 63, trees * LEVELS, dtype=np.uint64) * _U(2) + _U(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches):
            n = block.rows.num_rows
            words = T.words(block)
            count = words.per_doc()
            at, gram = words.windows(ngram)
            short = np.flatnonzero((count > 0) & (count < ngram))
            whole = np.zeros(n, dtype=_U)
            np.add.at(whole, words.doc, T.mix(words.hash + (np.arange(len(words.doc)) - words.bounds[words.doc]).astype(_U)))
            key = np.concatenate((words.doc[at], short)).astype(_U) << _U(32) | np.concatenate((gram, whole[short])) >> _U(32)
            key = np.unique(key)
            doc, gram = (key >> _U(32)).astype(np.int64), key & _U(0xFFFFFFFF)
            bounds = np.searchsorted(doc, np.arange(n + 1))
            some = np.flatnonzero(np.diff(bounds))
            first = bounds[some]
            signatures = np.zeros((n, trees), dtype=_U)
            node = np.zeros(n, dtype=_U)
            if len(some):
                spread = T.mix(gram + _U(1))
                node[some] = np.add.reduceat(spread, first)
                for t in range(trees):
                    for factor in factors[t * LEVELS : (t + 1) * LEVELS]:
                        lowest = np.minimum.reduceat(spread * factor, first)
                        signatures[some, t] = signatures[some, t] << _U(8) | T.mix(lowest) >> _U(56)
            data = gram.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(T.mix(node).view(np.int64), mask=np.diff(bounds) == 0),
                    pa.array(np.diff(bounds).astype(np.int32)),
                    pa.array([data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    T.lists(signatures.view(np.int64).ravel(), np.arange(n + 1) * trees),
                ],
                names=["doc_id", "node", "n_grams", "grams", "signatures"],
            )

    return sketch


def _buckets(signatures: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each tree and text: where, in the tree's ``order``, texts with the same prefix begin, and their number."""
    begin, size = np.empty(order.shape, dtype=np.int64), np.empty(order.shape, dtype=np.int64)
    for t, texts in enumerate(order):
        prefix = signatures[texts, t] >> _U(8 * (LEVELS - length))
        first = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        n = np.diff(np.append(first, len(prefix)))
        begin[t, texts], size[t, texts] = np.repeat(first, n), np.repeat(n, n)
    return begin, size


def partners(signatures: np.ndarray, order: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text with the later ones whose longest prefix in common with it, over all trees, has ``length`` hashes.

    ``signatures`` has a row for each text and a column for each tree; ``order`` sorts each column.
    """
    n = len(signatures)
    begin, size = _buckets(signatures, order, length)
    longer = length < LEVELS
    grown = size > (_buckets(signatures, order, length + 1)[1] if longer else 1)
    flat = order.ravel()
    begin += np.arange(len(order))[:, None] * n
    for i in np.flatnonzero(grown.any(axis=0)):
        trees = grown[:, i]
        at, many = begin[trees, i], size[trees, i]
        others = flat[np.repeat(at - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        if len(others) * 8 < n:
            others = np.unique(others[others > i])
        else:
            met = np.zeros(n, dtype=bool)
            met[others] = True
            others = np.flatnonzero(met[i + 1 :]) + i + 1
        if longer and len(others):
            apart = (signatures[others] ^ signatures[i]) >> _U(8 * (LEVELS - length - 1))
            others = others[apart.all(axis=1)]
        if len(others):
            yield int(i), others


def _compare(threshold: float, recall: float) -> Callable:
    def compare(key: tuple[pa.Scalar, ...], unit: pa.Table) -> pa.Table:
        """Count the links of each text of a unit and connect those that are linked.

        A unit of two different blocks counts only links between them, also if one has no text here.
        """
        _, low_block, high_block = (k.as_py() for k in key)
        crossing = 0 <= low_block != high_block
        node, copies, side = (unit.column(c).to_numpy() for c in ("node", "copies", "side"))
        sets = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in unit.column("grams")]
        size = np.array([len(s) for s in sets])
        begin = np.cumsum(size) - size
        values, gram = np.unique(np.concatenate(sets), return_inverse=True)
        signatures = pa.concat_arrays([c.flatten() for c in unit.column("signatures").chunks]).to_numpy()
        signatures = signatures.view(_U).reshape(len(sets), -1)
        trees = signatures.shape[1]
        order = np.argsort(signatures, axis=0, kind="stable").T.copy()

        own = np.zeros(len(values), dtype=bool)
        links, label = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
        alike = []
        for length in range(LEVELS, 0, -1):
            for i, others in partners(signatures, order, length):
                if crossing:
                    others = others[side[others] != side[i]]
                n = size[others]
                fit = np.minimum(n, size[i]) >= threshold * np.maximum(n, size[i]) - 1e-9
                others, n = others[fit], n[fit]
                if not len(others):
                    continue
                mine = gram[begin[i] : begin[i] + size[i]]
                own[mine] = True
                first = np.cumsum(n) - n
                common = np.add.reduceat(own[gram[np.repeat(begin[others] - first, n) + np.arange(n.sum())]], first, dtype=np.int64)
                own[mine] = False
                union = n + size[i] - common
                near = common >= threshold * union - 1e-9
                if near.any():
                    alike.append(common[near] / union[near])
                    near = others[near]
                    links[i] += copies[near].sum()
                    links[near] += copies[i]
                    labels = np.unique(label[np.append(near, i)])
                    if len(labels) > 1:
                        label[np.isin(label, labels)] = labels[0]
            # One more link, right at the threshold, stands for those of a unit that has shown few.
            found = np.concatenate([*alike, [threshold]])
            if (1 / meeting(found, trees, length) - 1).sum() <= (1 - recall) * len(found):
                break
        linked = links > 0
        return pa.table({"a": node[linked], "b": node[label[linked]], "links": links[linked]})

    return compare


def near_duplicate_classes(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8, trees: int = 24, recall: float = 0.999
) -> DataFrame:
    """Group documents whose sets of ``ngram`` words have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest
    ``doc_id`` among all documents connected by links; ``n_links``, the number
    of other documents this similar, copies included; ``n_copies``, the number
    of documents with the same set of n-grams, itself included.

    A text of fewer than ``ngram`` words has one n-gram, the whole text. Null
    and empty texts resemble nothing and stay alone. Repeated rows are copies of
    each other. A row without a ``doc_id`` counts as a copy or link of others
    but never names a class, unless all of the class lack one. Further columns
    play no part.

    ``recall`` is the share of links at the threshold whose texts are expected to
    meet; within families a tenth of that loss is allowed on top.
    """
    shorter = 8 * (LEVELS - prefix_length(threshold, trees, recall))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(rows.mapInArrow(_sketch(ngram, trees), _SKETCH), "sketches")
    texts = stored(
        sketches.filter("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_grams").alias("n_grams"),
             F.first("signatures").alias("signatures")),
        "texts",
    )
    members = texts.select("node", F.posexplode("signatures").alias("tree", "signature"))
    members = members.select("node", F.xxhash64("tree", F.shiftrightunsigned("signature", shorter)).alias("prefix"))
    shared = members.groupBy("prefix").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(shared.select("prefix", "b"), "prefixes")
    candidates = members.join(lookup_side(shared), "prefix").select(F.col("node").alias("a"), "b")
    families = connected_components(candidates).join(texts.select("node", "doc_id", "copies", "n_grams"), "node")
    families = stored(families, "families")

    sizes = families.groupBy("label").agg(F.ceil(F.sum("n_grams") / _UNIT).cast("int").alias("blocks"))
    units = sizes.filter("blocks = 1").count() // 64 + 1
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    small = (F.col("blocks") == 1)
    placed = (
        families.join(sizes, "label")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "doc_id", "copies", "side",
                F.when(small, F.pmod(F.xxhash64("label"), F.lit(units))).otherwise(F.col("label")).alias("unit"),
                F.when(small, -1).otherwise(F.least("side", "other")).alias("low"),
                F.greatest("side", "other").alias("high"))
    )
    # Most texts resemble no other, so their n-grams stay where they are while the families are few enough to send.
    first = lookup_side(families.select("node", F.col("doc_id").alias("first_id")))
    grams = sketches.select("node", "doc_id", "grams", "signatures").join(first, "node").filter("doc_id <=> first_id").dropDuplicates(["node"])
    linked = stored(
        placed.join(grams.select("node", "grams", "signatures"), "node")
        .groupBy("unit", "low", "high").applyInArrow(_compare(threshold, 1 - (1 - recall) / 10), "a long, b long, links long"),
        "links",
    )
    labels = connected_components(linked.select("a", "b"))
    classes = labels.join(texts.select("node", "doc_id"), "node").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (
        texts.select("node", F.col("doc_id").alias("first_id"), "copies")
        .join(links, "node", "left")
        .join(labels.join(classes, "label").select("node", "class_id"), "node", "left")
        .select("node", F.coalesce("class_id", "first_id").alias("class_id"), "copies",
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return sketches.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
    )
