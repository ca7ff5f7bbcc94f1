"""Caches of intermediate results that a caller can release.

An operator that reads an intermediate result more than once caches it. Its own
result is evaluated later, so it cannot release the cache itself. A batch job may
leave that to the end of the session; a stream, which calls the operator in every
micro-batch, wraps the call and the write in ``release_caches``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_open: ContextVar[list[DataFrame] | None] = ContextVar("open_caches", default=None)


def cached(df: DataFrame) -> DataFrame:
    """``df``, kept in memory or on disk until the surrounding ``release_caches`` ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    frames = _open.get()
    if frames is not None:
        frames.append(df)
    return df


@contextmanager
def release_caches() -> Iterator[None]:
    """Release, at the end of the block, everything that ``cached`` kept within it."""
    frames: list[DataFrame] = []
    token = _open.set(frames)
    try:
        yield
    finally:
        _open.reset(token)
        for df in frames:
            df.unpersist()
