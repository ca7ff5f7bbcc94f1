"""Which lines count as boilerplate, in small and large hosts."""

from wattline.llm.quality_rules import judge_quality


def test_frequent_lines_in_small_and_large_hosts(spark):
    def text(i, *lines):
        return "\n".join((" ".join(f"d{i}w{j}" for j in range(60)), *lines))

    rows = [(i, text(i, "all pages of a small host"), "small") for i in range(8)]
    rows += [(i, text(i, *["few pages of a large host"] * (i < 125), *["rare"] * (i >= 596)), "large") for i in range(100, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = judge_quality(docs)
    assert {r.doc_id for r in found.filter("n_removed_words > 0").collect()} == {*range(1, 8), *range(101, 125)}
    assert found.filter("not kept").count() == 0
