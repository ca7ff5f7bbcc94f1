"""Jobs that keep tables run on empty input and return no rows."""

import pytest

from wattline.plans import queries as Q
from wattline.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("job", ["store_upkeep_job", "archive_to_store_job"])
def test_no_input_gives_no_rows(spark, tmp_path, job):
    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(Q, job)(spark, str(tmp_path)).count() == 0
