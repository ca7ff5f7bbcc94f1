"""The prefix forest that finds similar texts, and its recall."""

import itertools
import random

import numpy as np

from wattline.llm.near_duplicates import LEVELS, near_duplicate_classes, partners


def test_partners_come_once_and_at_their_longest_common_prefix():
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 3, (60, 4, LEVELS))
    signatures = np.zeros((60, 4), dtype=np.uint64)
    for level in range(LEVELS):
        signatures = signatures << np.uint64(8) | hashes[:, :, level].astype(np.uint64)
    order = np.argsort(signatures, axis=0).T.copy()
    want = {}
    for i, j in itertools.combinations(range(60), 2):
        common = max(int(np.cumprod(hashes[i, t] == hashes[j, t]).sum()) for t in range(4))
        want.setdefault(common, set()).add((i, j))
    for length in range(LEVELS, 0, -1):
        pairs = [(i, int(j)) for i, others in partners(signatures, order, length) for j in others]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == want.get(length, set())


def test_links_match_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for family in range(60):
        words = [f"f{family}w{i}" for i in range(rng.choice([40, 150, 400]))]
        for _ in range(8):
            changed = list(words)
            for _ in range(rng.randrange(1 + len(words) // 30)):
                changed[rng.randrange(len(words))] = f"x{rng.random()}"
            texts.append(changed)
    grams = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    want = set()
    for family in range(0, len(texts), 8):
        for i, j in itertools.combinations(range(family, family + 8), 2):
            if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
                want.add((i, j))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    links = {r.doc_id: r.n_links for r in near_duplicate_classes(docs).collect()}
    expected = {i: sum(i in pair for pair in want) for i in range(len(texts))}
    assert len(want) > 300
    assert all(links[i] <= expected[i] for i in links)
    assert sum(links.values()) >= 0.998 * sum(expected.values())


def test_comparisons_of_a_long_chain_grow_with_its_length():
    def compared(n):
        # Each text shares three quarters of its hashes with the next, and ever fewer with those further on.
        rng = np.random.default_rng(3)
        hashes = np.empty((n, 24, LEVELS), dtype=np.uint64)
        hashes[0] = rng.integers(0, 256, (24, LEVELS))
        for i in range(1, n):
            fresh = rng.integers(0, 256, (24, LEVELS))
            hashes[i] = np.where(rng.random((24, LEVELS)) < 0.76, hashes[i - 1], fresh)
        signatures = np.zeros((n, 24), dtype=np.uint64)
        for level in range(LEVELS):
            signatures = signatures << np.uint64(8) | hashes[:, :, level]
        order = np.argsort(signatures, axis=0).T.copy()
        return sum(len(others) for length in range(LEVELS, 4, -1) for _, others in partners(signatures, order, length))

    assert compared(4000) < 2.5 * compared(2000) < 2.5 * 2000 * 10
