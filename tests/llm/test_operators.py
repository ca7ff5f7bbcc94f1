"""Corpus operators against plain Python over small made-up texts, odd rows included."""

import collections
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from wattline.llm.curriculum import mix_sources, ranked_schedule
from wattline.llm.decontamination import find_benchmark_passages
from wattline.llm.language_mixture import infer_languages, learn_languages
from wattline.llm.near_duplicates import near_duplicate_classes
from wattline.llm.quality_rules import apply_quality_rules, judge_quality
from wattline.llm.repeated_passages import remove_repeated_passages
from wattline.llm.secrets import find_secrets, redact_secrets
from wattline.llm.token_spans import count_tokens
from wattline.llm.toxicity import score_toxicity, train_toxicity
from wattline.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Columns with the names that operators use inside.
CLASHING = "row long, node long, size string, key string, label string, hash int"
SCHEMA = f"doc_id long, text string, source string, lang string, {CLASHING}"


def _rows():
    """Made-up texts: random words, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve", "日本", "x", "#tag"]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    base, passage = words(120), words(30)
    texts = [" ".join(words(rng.randint(1, 150))) for _ in range(40)]
    texts += [" ".join(base)] * 3
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 20, 60, 119)]
    texts += ["\n".join((" ".join(words(60)), " ".join(passage), "", " ".join(words(20)))) for _ in range(8)]
    texts += [None, "", " \t\n ", "one", "a b c", "same line\nsame line\n" * 40, " ".join(words(9000)), "  ", "İ" * 30]
    rows = [(i * 7 % 101, t, (None, "a", "b", "b", "b")[i % 5], "en", 1, 2, "s", "k", "l", 3) for i, t in enumerate(texts)]
    return rows + rows[3:5] + [(None, " ".join(base), "a", None, *[None] * 6)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _same(found, expected):
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)


def test_quality_statistics(docs, rows, empty):
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j + k for j in range(len(w) - 2) if runs[tuple(w[j : j + 3])] > 1 for k in range(3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        expected.append((i, len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed))
    found = judge_quality(docs).drop("kept", "n_removed_words", "removed_lines").collect()
    _same(found, expected)
    assert judge_quality(empty).count() == 0


def test_frequent_lines_are_removed_and_depleted_documents_rejected(spark):
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(30)]
    menu = "Home  About " + " ".join(f"menu{j}" for j in range(20))
    long_menu = " ".join(f"notice{j}" for j in range(200))
    rows = [(i, f"{t}\n{menu if i % 2 else menu.upper()}" + (f"\n{long_menu}" if i >= 5 else ""), "h") for i, t in enumerate(own)]
    docs = spark.createDataFrame([*rows, (99, own[0], "other")], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in apply_quality_rules(docs, min_line_texts=10).collect()}
    assert kept[0] == rows[0][1] and kept[5] == f"{own[5]}\n{long_menu}"  # the first document keeps its line
    assert kept[1] == own[1] and kept[99] == own[0]
    assert set(kept) == {0, 1, 2, 3, 4, 5, 99}


def test_repeated_passages(docs, rows, empty):
    first = {}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        for j in range(len(w) - 12 if i is not None else 0):
            run = tuple(w[j : j + 13])
            first[run] = min(first.get(run, i), i)
    expected = []
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        starts = [j for j in range(len(w) - 12) if i is not None and first[tuple(w[j : j + 13])] < i]
        gone = {j + k for j in starts for k in range(13)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sum(e[2] for e in expected) > 500
    _same(remove_repeated_passages(docs).collect(), expected)
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_benchmark_passages(spark, docs, rows, empty, block_bytes):
    texts = [r[1] or "" for r in rows]
    items = [(1, texts[0]), (2, " ".join(texts[50].split()[40:75]).upper()), (10, "W1"), (3, None), (4, "..."), (None, texts[1]), (1, "w2 w3")]
    patterns = collections.defaultdict(set)
    for i, text in items:
        w = PLAIN.findall(_lower(text))
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            patterns[tuple(w[j : j + n])].add(i)
    expected = []
    for i, text, *_ in rows:
        w = PLAIN.findall(_lower(text))
        hits, found = set(), set()
        for n in {len(p) for p in patterns}:
            for j in range(len(w) - n + 1):
                if ids := patterns.get(tuple(w[j : j + n])):
                    hits |= set(range(j, j + n))
                    found |= ids
        expected.append((i, len(w), tuple(sorted(hits)), tuple(sorted(str(x) for x in found if x is not None))))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, table, keep=["doc_id"], block_bytes=block_bytes).collect()
    _same([(r.doc.doc_id, r.n_words, tuple(r.hit_words), tuple(r["items"])) for r in found], expected)
    assert find_benchmark_passages(empty, table, keep=["doc_id"]).count() == 0
    assert find_benchmark_passages(docs, table.limit(0), keep=["doc_id"]).filter(F.size("hit_words") > 0).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(text or "")
        sets.append(set(zip(*(w[k:] for k in range(5)), strict=False)) if len(w) >= 5 else {tuple(w)} - {()})
    links, group = [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                group = [group[b] if g == group[a] else g for g in group]
    lowest = [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None) for g in group]
    found = near_duplicate_classes(docs).select("doc_id", "class_id", "n_links").collect()
    _same(found, [(r[0], c, n) for r, c, n in zip(rows, lowest, links, strict=True)])
    assert near_duplicate_classes(empty).count() == 0


def test_secrets(spark, docs, rows, empty):
    # Made-up credentials for this test.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    n, digits = zlib.crc32(body.encode()), ""
    while n:
        n, d = divmod(n, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[d] + digits
    good = f"ghp_{body}{digits.rjust(6, '0')}"
    texts = ["İ PassWord: 'hunter2222' end", "password=short", "api_key=" + "ab" * 16, good, good[:-1] + "_", "AKIAABCDEFGHIJKL akiaabcdefghijkl", None]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(table).collect()}
    assert spans == {0: [("assign", 2, 23)], 1: [], 2: [("assign", 0, 40), ("hex", 8, 40)], 3: [("github", 0, 40)], 4: [], 5: [("access", 0, 16)], 6: []}
    clean = {r.doc_id: r.text for r in redact_secrets(table).collect()}
    assert clean[0] == "İ PassWord: '[REDACTED]' end" and clean[2] == "api_key=[REDACTED]" and clean[1] == texts[1] and clean[6] is None
    _same(redact_secrets(docs).select("doc_id", "text", "node").collect(), [(r[0], r[1], r[5]) for r in rows])
    assert find_secrets(empty).count() == redact_secrets(empty).count() == 0


def test_source_mixture(docs, rows, empty):
    mixed = mix_sources(docs, ranked_schedule(docs, (5, 2, 1), (0.2, 0.0, -0.5)), keep=["doc_id", "source"]).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in mixed:
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r.taken
        assert r.taken == sum(u.taken for u in r.uses) <= 2 * r["size"]
        assert all(0 <= u.position < 1 for u in r.uses)
    assert sum(sizes.values()) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    total = 1.5 * sum(sizes.values())
    weights, targets = {"a": 5, "b": 2, None: 1}, {}
    while True:
        left = {s: w for s, w in weights.items() if s not in targets}
        level = (total - sum(targets.values())) / sum(left.values())
        full = {s: 2 * sizes[s] for s, w in left.items() if level * w > 2 * sizes[s]}
        if not full:
            break
        targets |= full
    targets |= {s: level * w for s, w in left.items()}
    assert all(abs(taken[s] - targets[s]) < 1 and abs(r.target - targets[r.doc.source]) < 1e-6 for r in mixed for s in targets)
    # Words of source "b" are due at an even pace, so half of them before half time.
    early = sum(u.taken for r in mixed if r.doc.source == "b" for u in r.uses if u.position < 0.5)
    assert abs(early - taken["b"] / 2) <= 9000
    assert mix_sources(empty, ranked_schedule(empty, (1,), (0,)), keep=["doc_id"]).count() == 0


def test_languages(spark, docs, empty):
    # Made-up languages with their own letters.
    rng = random.Random(1)
    def text(letters, n=60):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    known = spark.createDataFrame([("aa", text("abcdef", 2000)), ("bb", text("uvwxyz", 2000)), ("cc", text("éèüß", 2000)), (None, "x"), ("aa", None)], "lang string, text string")
    model = learn_languages(known)
    asked = [(1, text("abcdef")), (2, text("uvwxyz", 30) + " " + text("abcdef", 90)), (3, text("éèüß")), (4, None), (5, "12 - 3"), (6, ""), (7, "ab"), (8, "12 v"), (9, "É."), (10, "日")]
    found = {r.doc_id: r for r in infer_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i].lang for i in range(1, 11)] == ["aa", "aa", "cc", "und", "und", "und", "aa", "bb", "cc", "cc"]
    assert all(found[i].score > 0 for i in range(7, 11))
    assert [x.lang for x in found[2].languages] == ["aa", "bb"] and abs(found[2].score - 0.75) < 0.05
    assert len(found[1].languages) == 1 and found[4].score == 0
    assert infer_languages(docs, model).count() == docs.count()
    assert infer_languages(docs, learn_languages(empty)).filter("lang != 'und' or score != 0").count() == 0


def test_toxicity(spark, docs, empty):
    # Made-up texts; "grrr" stands for an insult.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        if i % 3 == 0:
            words[rng.randint(0, 39)] = "grrr"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_toxicity(table, table.filter("doc_id < 400"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(400, 600))
    assert model.num_rows < 100
    assert score_toxicity(docs, model).filter("score is null or score < 0 or score > 1").count() == 0
    nothing = train_toxicity(empty.select("doc_id", "text"), table)
    assert score_toxicity(docs, nothing).filter("score != 0.5").count() == 0


@pytest.mark.parametrize("rule,expected", [("first", [3, 1]), ("last", [2, 2]), ("most", [3, 1])])
def test_tokens_that_cross_lines(spark, docs, rows, empty, rule, expected):
    ranks = {bytes([b]): b for b in range(256)} | {b"\n ": 256, b"ab": 257}
    table = spark.createDataFrame([(1, "ab!\n  é"), (2, None)], "doc_id long, text string")
    one = count_tokens(table, ranks, rule).filter("doc_id = 1").first()
    assert [(s.start, s.end) for s in one.sections] == [(0, 4), (4, 7)]
    assert [s.n_tokens for s in one.sections][0] == expected[0] and sum(s.n_tokens for s in one.sections) == one.n_tokens
    for r in count_tokens(docs, ranks, rule).collect():
        assert r.n_tokens == sum(s.n_tokens for s in r.sections)
    assert count_tokens(empty, ranks).count() == 0


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("Com", "/fr/", "allow"), ("com", "/fr/", "block"), (None, "/", "block")]
    urls = [None, "no host", "http://", "https://EXAMPLE.org/es/a?x", "https://a.b.example.org/es/ok/1", "http://example.org", "http://notexample.org/es/",
            "http://x.com/fr/1#t", "http://x.com/FR/", "http://com/fr/", "http://organic/es/", "http://example.org/es/a", "http://example.org/es0"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    found = {(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, u in enumerate(urls * 2):
        m = re.search("://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), (h + p).lower(), v) for h, p, v in rules if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (i, rule, verdict) in found, u
    assert len(found) == len(pages.collect())
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
