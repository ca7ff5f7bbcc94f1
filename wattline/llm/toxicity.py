"""Score texts for toxicity with logistic regression trained by FTRL-proximal.

Features are hashed single words, word pairs and pairs with one word skipped, each
present or not. FTRL-proximal gives every weight its own learning rate, and its L1
term leaves most weights at exactly zero, so the model that goes to the tasks is a
short list of indices and weights, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T

BITS = 20
_U = np.uint64


def _features(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word, pair and skip pair; repeats included."""
    words = T.words(block.lower(), T.PLAIN_WORD)
    h, doc = words.hash, words.doc
    docs, found = [doc], [h]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        found.append(T.mix(h[:-gap] * _U(2 * gap + 1) + h[gap:])[same])
    return np.concatenate(docs), (np.concatenate(found) >> _U(64 - BITS)).astype(np.int64)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches):
        doc, bucket = _features(block)
        key = np.unique(doc << BITS | bucket)
        bounds = np.searchsorted(key >> BITS, np.arange(block.rows.num_rows + 1))
        data = (key & (1 << BITS) - 1).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("label"), block.rows.column("order"),
             pa.array([data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
            names=["label", "order", "features"],
        )


def _train(alpha: float, beta: float, l1: float, l2: float, passes: int) -> Callable:
    def train(sample: pa.Table) -> pa.Table:
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        bias_z, bias_n = 0.0, 0.0
        sample = sample.sort_by("order")
        labels = sample.column("label").to_numpy()
        features = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in sample.column("features")]

        def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

        for _ in range(passes):
            for x, y in zip(features, labels, strict=True):
                zx, nx = z[x], n[x]
                w, bias = weight(zx, nx), -bias_z / ((beta + bias_n**0.5) / alpha)
                g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - y
                root = np.sqrt(nx + g * g)
                z[x] = zx + g - (root - np.sqrt(nx)) / alpha * w
                n[x] = nx + g * g
                bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / alpha * bias
                bias_n += g * g
        w = weight(z, n)
        used = np.flatnonzero(w)
        return pa.table({"bucket": np.append(used, -1),
                         "weight": np.append(w[used], -bias_z / ((beta + bias_n**0.5) / alpha))})

    return train


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 16_000, passes: int = 4,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0,
) -> pa.Table:
    """Fit the model on the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) marks 0 or 1.

    About ``max_examples`` labels are used at most, chosen by a hash of their id.
    That bounds what is sent to the scan of the texts, so these are not shuffled.
    FTRL takes the examples one after another, in one task. Returns the weights
    other than zero as ``bucket`` and ``weight``; bucket -1 is the bias. Null texts
    count as empty; labels without a document are ignored.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    share = min(1.0, max_examples / max(known.count(), 1))
    order = F.xxhash64("doc_id", F.lit("examples"))
    sample = known.withColumn("order", order).filter(F.pmod("order", F.lit(1 << 30)) < int(share * (1 << 30)))
    return (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "order", "text")
        .mapInArrow(_examples, "label int, order long, features binary")
        .withColumn("model", F.lit(0))
        .groupBy("model").applyInArrow(_train(alpha, beta, l1, l2, passes), "bucket long, weight double")
        .toArrow()
    )


def _score(model: pa.Table) -> Callable:
    bucket, weight = model.column("bucket").to_numpy(), model.column("weight").to_numpy()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[bucket[bucket >= 0]] = weight[bucket >= 0]
        bias = weight[bucket < 0].sum()
        for block in T.blocks(batches):
            doc, found = _features(block)
            used = table[found] != 0
            key = np.unique(doc[used] << BITS | found[used])
            total = np.bincount(key >> BITS, weights=table[key & (1 << BITS) - 1], minlength=block.rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total + bias, -35, 35))))],
                names=["doc_id", "score"],
            )

    return score


def score_toxicity(docs: DataFrame, model: pa.Table) -> DataFrame:
    """Probability that each text is toxic: one row per input row, ``doc_id`` and ``score`` from 0 to 1.

    Null and empty texts have no features and get the score of the bias alone.
    A model without weights scores every text 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_score(model), "doc_id long, score double")
