"""Near-copy components against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from wattline.llm.odd_sketches import _odd_sketches, most_different_bits, near_copy_components


def shingles(text, n=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def found(spark, rows, **more):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, label int")
    return sorted(map(tuple, near_copy_components(docs, **more).collect()), key=str)


def changed(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def test_matches_all_pairs(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "One", "one two three", "a b c d", "A b c d", "x y z"]
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 40, 200, 900]))]
        texts += [" ".join(changed(rng, base, rng.choice([0, 0.005, 0.02, 0.04]))) for _ in range(8)]
    rows = [(k * 7 % 1000, t) for k, t in enumerate(texts)]
    rows += rows[-3:] + [(None, texts[-1]), (None, "only here twice now"), (None, "only here twice now"), (rows[20][0], "another text here")]
    assert found(spark, rows) == brute(rows)


def test_chain_of_near_copies(spark):
    """Neighbours are linked, hubs of their buckets are not: the second comparison has to find them."""
    words = [f"w{k}" for k in range(500)]
    rows = [(k, " ".join(words[5 * k : 5 * k + 60])) for k in range(88)]
    assert found(spark, rows) == brute(rows)
    assert len({r[2] for r in found(spark, rows)}) == 1


def test_texts_just_too_different_stay_apart(spark):
    words = [f"w{k}" for k in range(900)]
    rows = [(k, " ".join(words[8 * k : 8 * k + 60])) for k in range(100)]
    assert len({r[2] for r in found(spark, rows)}) == 100


def test_long_text_and_empty_table(spark):
    long = " ".join(f"w{k}" for k in range(300_000))
    assert found(spark, [(1, long), (2, long + " end"), (3, "end")]) == [(1, 299_997, 1), (2, 299_998, 1), (3, 1, 3)]
    assert found(spark, []) == []


def test_sketches_settle_pairs(spark):
    """The bound holds for sets just similar enough and tells them from less similar ones."""
    rng = np.random.default_rng(5)
    for size in (20, 300, 3000, 30000):
        bound = spark.range(1).select(most_different_bits(F.lit(2.0 * size), 0.8)).first()[0]

        def different(similarity, size=size):
            common = round(2 * size * similarity / (1 + similarity))
            gram = rng.integers(0, 1 << 64, 2 * size - common, dtype=np.uint64)
            pair = np.concatenate((np.sort(gram[:size]), np.sort(gram[size - common :])))
            a, b = _odd_sketches(pair, np.array([0, size, 2 * size]))
            return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())

        assert max(different(0.8) for _ in range(300)) <= bound
        assert size < 100 or min(different(0.6) for _ in range(100)) > bound
