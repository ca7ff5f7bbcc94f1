"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.operators.joins import lookup_side
from wattline.session import run_folder

_ROWS_PER_FILE_BITS = 40
_recorded: ContextVar[list[str] | None] = ContextVar("recorded_tables", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows survives the loss of an executor without
    computing ``df`` again, and reads only the columns it needs.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    if (folders := _recorded.get()) is not None:
        folders.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """Collect the folders of all tables that ``stored`` writes within the block, in that order."""
    folders: list[str] = []
    token = _recorded.set(folders)
    try:
        yield folders
    finally:
        _recorded.reset(token)


def drop_tables(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete tables that ``recorded_tables`` has collected, once nothing reads them any more."""
    context = spark.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number for each row in column ``name``, the same however often it is read.

    Rows of a plain table of files are numbered by file and place in the file. Anything
    else is stored first, since its rows may come in another order each time.
    """
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or not df.inputFiles():
        df = stored(df, "numbered")
    files = df.select(F.col("_metadata.file_path").alias("file")).distinct()
    files = files.select("file", F.row_number().over(W.orderBy("file")).cast("long").alias("number"))
    row = F.shiftleft("number", _ROWS_PER_FILE_BITS) + F.col("place")
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return rows.join(lookup_side(files), "file").select(F.col("row.*"), row.alias(name))


def widened(df: DataFrame, more: str) -> StructType:
    """Schema of ``df`` with the columns of the DDL string ``more`` after its own."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)
