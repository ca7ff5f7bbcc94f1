"""JSON payloads of the normalized and power topics, as column expressions.

Decoding parses each payload once into Spark's VARIANT type, which keeps the
JSON token types: a quoted number stays a string, ``NaN`` and cut-off text do
not parse, and keys are case-sensitive. That lets a job tell a malformed
payload (``bad_json``) from a well-formed one that lacks data (``missing_field``)
without any Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def parse_closed(text: Column) -> Column:
    """VARIANT ``[payload, hash of the payload]``, for ``only_object``.

    Spark's parser reads one JSON value and ignores what follows it. The hash
    behind the payload shows whether the payload was one value, read to its end.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def only_object(closed: Column, text: Column) -> Column:
    """VARIANT of the payload if it is one JSON object and nothing else, else null."""
    payload = F.try_variant_get(closed, "$[0]", "variant")
    read_whole = F.try_variant_get(closed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(read_whole & text.rlike(r"^\s*\{"), payload)


def extract_keys(v: Column, keys: Sequence[str]) -> list[Column]:
    """Columns ``_x_<key>`` (the key's VARIANT value) and ``_t_<key>`` (its type name).

    Selecting them in their own projection computes each once per row and
    keeps the generated code of the later checks small.
    """
    out = []
    for k in keys:
        x = F.try_variant_get(v, f"$.{k}", "variant")
        out += [x.alias(f"_x_{k}"), F.schema_of_variant(x).alias(f"_t_{k}")]
    return out


def json_type(v: Column, key: str) -> Column:
    """Type name of ``key`` ('BIGINT', 'DOUBLE', 'STRING', 'VOID' for null...), from ``extract_keys``."""
    return F.col(f"_t_{key}")


def is_number(v: Column, key: str) -> Column:
    t = json_type(v, key)
    out = None
    for p in _NUMERIC_PREFIXES:
        term = t.startswith(p)
        out = term if out is None else out | term
    return F.coalesce(out, F.lit(False))


def is_integer(v: Column, key: str) -> Column:
    return F.coalesce(json_type(v, key).isin(*_INTEGRAL), F.lit(False))


def is_string(v: Column, key: str) -> Column:
    return F.coalesce(json_type(v, key) == "STRING", F.lit(False))


def get_long(v: Column, key: str) -> Column:
    return F.when(is_integer(v, key), F.try_variant_get(F.col(f"_x_{key}"), "$", "bigint"))


def get_double(v: Column, key: str) -> Column:
    return F.when(is_number(v, key), F.try_variant_get(F.col(f"_x_{key}"), "$", "double"))


def get_text(v: Column, key: str) -> Column:
    """String value, or the decimal text of a number; null when absent or null."""
    return F.try_variant_get(F.col(f"_x_{key}"), "$", "string")


def encode_object(fields: Sequence[str]) -> Column:
    """JSON object with exactly ``fields`` as keys, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
