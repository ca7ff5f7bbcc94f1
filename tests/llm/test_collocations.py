"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import wattline.llm.collocations as C


def brute(rows, min_count, top, longest=5):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    f[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for q, b in found.items():
            for size in range(2, len(q)):
                inside |= {q[i : i + size] for i in range(len(q) - size + 1) if b >= found[q[i : i + size]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "a", "of", "new", "york", "é", "x\x01y", "rare"] + [f"w{k}" for k in range(12)]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("fr", "...!?"), ("en", "alone")]
    for k in range(300):
        words = rng.choices(vocabulary, weights=[9, 3, 5, 5, 2, 2, 1, 1, 0.1] + [1] * 12, k=rng.randrange(1, 60))
        if k % 3 == 0:
            words[1:1] = ["once", "upon", "a", "time", "there", "was"]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return rows + rows[-9:]


def check(spark, rows, **rules):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, key int")
    found = C.mine_collocations(docs, **rules)
    assert sorted(map(tuple, found.collect())) == brute(rows, rules["min_count"], rules["top"])


def test_matches_plain_count(spark):
    check(spark, made_up(), min_count=6, top=40)


def test_common_pairs_are_dealt_to_many_parts(spark, monkeypatch):
    monkeypatch.setattr(C, "_EDGES_PER_PART", 500)
    monkeypatch.setattr(C, "_FREQUENT_SHARE", 0.02)
    check(spark, made_up(5), min_count=5, top=1000)


def test_long_text_and_empty_table(spark):
    rng = random.Random(1)
    check(spark, [("en", " ".join(rng.choices("abcdef", k=200_000)))], min_count=100, top=300)
    none = spark.createDataFrame([], "lang string, text string")
    assert C.mine_collocations(none).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = [(1, 3_000_000_000, "a"), (2, 4_000_000_000, "b"), (0, 9_000_000_000_000, None)]
    words = spark.createDataFrame([("en", w, k, n) for k, n, w in rows], "lang string, word string, key long, n long")
    phrases = spark.createDataFrame([([1, 2], 2_999_999_999)], "phrase array<long>, n long")
    score = 1000 * 2_999_999_999 * 9_000_000_000_000 // (3_000_000_000 * 4_000_000_000)
    assert [r.score for r in C._scored(phrases, words).collect()] == [score]
