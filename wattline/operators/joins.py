"""Join helpers that broadcast only a side of proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is shipped to every task. A catalog row is
# well under 200 bytes, so the bound keeps a broadcast under about 400 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stops early on a large
    input instead of scanning all of it.
    """
    return small.limit(max_rows + 1).count() <= max_rows


def lookup_side(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if its size is proven small, else unchanged.

    Beyond the bound Spark plans a shuffle join, and adaptive execution splits
    skewed partitions of the large side (a hot sensor) at run time.
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping the left key columns.

    Group keys such as a sensor tag may be null and still name a group.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])
