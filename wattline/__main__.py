"""Run one named query and write its result.

    python -m wattline QUERY TABLES_DIR OUT_DIR [name=value ...]

TABLES_DIR holds the ``<table>.parquet`` inputs; the result is written to
OUT_DIR as Parquet. Extra ``name=value`` pairs are passed to the query as
keyword parameters. Integers and decimals are converted; a parameter that takes
several texts gets them split at commas, as in ``sensor_ids=17,18``.
"""

from __future__ import annotations

import inspect
import sys

from .plans import queries as batch_queries
from .session import build_session
from .streaming import queries as stream_queries


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parameters(query, pairs: list[str]) -> dict:
    """Keyword arguments of ``query`` from ``name=value`` texts."""
    kinds = inspect.signature(query).parameters
    values = dict(p.split("=", 1) for p in pairs)
    return {k: v.split(",") if k in kinds and "Iterable[str]" in str(kinds[k].annotation) else _value(v)
            for k, v in values.items()}


def available() -> dict:
    found = {}
    for module in (batch_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        print("queries:", ", ".join(sorted(available())))
        return 2
    name, tables, out, *params = argv
    query = available()[name]
    kwargs = parameters(query, params)
    spark = build_session(app_name=f"wattline-{name}")
    df = query(spark, tables, **kwargs)
    df.write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
