"""Sources and sinks: archive folders, topics as files, the console sink."""

import os
from wattline.sources.archive_files import read_archive_folder


def test_archive_files_read_in_splits_keep_their_line_numbers(spark, tmp_path):
    want = {}
    for name, n in {"a.csv": 400, "b.csv": 1, "c.csv": 90}.items():
        lines = [f"{name},{i}" + "x" * (i % 37) if i % 11 else "" for i in range(1, n + 1)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        read = read_archive_folder(spark, str(tmp_path))
        rows = read.collect()
        assert read.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(want)
    assert {(r.file_name, r.line_no): r.line for r in rows} == want
