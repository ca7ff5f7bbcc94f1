"""The corpus pipeline on made-up documents."""

from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from wattline.llm.storage import numbered
from wattline.session import checkpoint_root


def test_stages(spark, tmp_path):
    def text(seed, n=80):
        return " ".join(f"t{seed}x{k}" for k in range(n))

    leak = text("bench", 12)
    rows = [(1, text(1), "a"), (2, text(1), "a"), (3, text(3) + " " + leak, "a"), (4, "short", "b"),
            (5, text(5) + " password=hunter2222", "b"), (6, None, "b"), (None, text(7), None), (8, text(8), None), (8, text(8), None)]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], "doc_id long, text string, source string, n_chars long, position string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= {1, 5, 8, None} and len(out) >= 4
    assert all("hunter2222" not in r.text and r.n_chars == len(r.text) and 0 <= r.position < 1 for r in out)
    folder = str(tmp_path)
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        first = stage(spark, first, folder)
        assert first.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in first.collect()) == [0, 1, 5, 8]
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_rows_with_missing_or_shared_ids(spark):
    def text(seed):
        return " ".join(f"t{seed}x{k}" for k in range(80))

    rows = [(None, text(1)), (None, text(1)), (None, "short"), (None, None), (7, text(2)), (7, text(3)), (7, "short"), (9, text(1))]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    good = corpus_pipeline.quality(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted([text(1)] * 3 + [text(2), text(3)])
    left = corpus_pipeline.deduplicate(spark, good, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(9, text(1)), (7, text(2)), (7, text(3))} and left.count() == 3


def test_only_the_output_stays(spark, tmp_path):
    """Also with columns whose names need quotes or clash with those of the result."""
    root = Path(urlparse(checkpoint_root(spark)).path)
    words = " ".join(f"t{k}" for k in range(80))
    docs = spark.createDataFrame([(k, f"{k} {words} {k}", "a", "x", "y") for k in range(5)],
                                 "doc_id long, text string, source string, `a.b` string, Position string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    before = set(root.iterdir())
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert [p.name.rsplit("-", 1)[0] for p in set(root.iterdir()) - before] == ["source-mixing"]
    assert {r["a.b"] for r in out.collect()} == {"x"} and out.columns[-2:] == ["position", "taken"]


def test_row_numbers_stay(spark, tmp_path):
    spark.range(1000).repartition(7).write.parquet(str(tmp_path / "t"))
    for table in (spark.read.parquet(str(tmp_path / "t")), spark.range(1000).filter("id >= 0"), spark.range(0)):
        rows = numbered(table, "n.o")
        one, two = (dict(map(tuple, rows.repartition(k).collect())) for k in (3, 5))
        assert one == two and len(set(one.values())) == len(one) == table.count()
