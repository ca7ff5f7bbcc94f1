"""Strict number parsing as column expressions.

Spark's casts are more lenient than a meter line allows: they accept ``1d``,
``0x1p3``-like forms in some paths, ``nan`` and ``Infinity``. A regular
expression admits only plain ASCII decimal text first, then the cast does the
conversion, so the whole check stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line end.
# Optionally signed ASCII integer; leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal with optional fraction and exponent: 12, 1.5, .5, 1., 1.2e2.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Surrounding white space (spaces, tabs, line ends).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove surrounding spaces only, as meter fields are padded with blanks."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_long(text: Column) -> Column:
    """Integer fitting 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Finite decimal number, else null (overflow to infinity is rejected)."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
