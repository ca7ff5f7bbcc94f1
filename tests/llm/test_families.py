"""Families of near copies that are compared in blocks."""

from wattline.llm import near_duplicates


def test_links_count_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_UNIT", 100)
    texts = []
    for i in range(16):
        words = [f"f{i}w{j}" for j in range(90)]
        texts += [" ".join(words), " ".join([*words, "more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {(i, i // 2 * 2, 1) for i in range(32)}
