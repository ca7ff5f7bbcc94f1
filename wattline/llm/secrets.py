"""Find credentials in texts.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Only where
a keyword stands is the rule's regular expression tried, anchored at that place,
and formats that carry a checksum must also pass it, so look-alikes are dropped.
Long hexadecimal strings have no keyword and are looked for by themselves.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import texts as T
from wattline.llm.storage import widened

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_HEX = re.compile("[0-9a-f]{32,}")
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _crc_suffix(m: re.Match) -> bool:
    """The last six characters are the CRC-32 of those before, in base 62."""
    body, n, digits = m[1], zlib.crc32(m[1].encode()), ""
    while n:
        n, digit = divmod(n, 62)
        digits = _BASE62[digit] + digits
    return bool(body) and m[2] == digits.rjust(6, "0")


def _base58_check(m: re.Match) -> bool:
    """The last four bytes are the start of the doubled SHA-256 of those before."""
    n = 0
    for c in m[0]:
        n = n * 58 + _BASE58.index(c)
    raw = n.to_bytes(82, "big") if n.bit_length() <= 656 else b""
    return bool(raw) and hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Rule:
    """Keywords (lower case) that start a match, its pattern, and what a match must pass."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    passes: Callable[[re.Match], bool]


# ``hex`` comes third among the kinds and has no keyword.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        lambda m: len(m[2]) >= 8,
    ),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_suffix),
    Rule("npm", ("npm_",), re.compile("npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_suffix),
    Rule("wallet", ("xprv",), re.compile(f"xprv[{_BASE58}]{{107}}(?![{_BASE58}])"), _base58_check),
)
KINDS = ("assign", "access", "hex", "github", "npm", "wallet")
_SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for rule in RULES:
        for word in rule.keywords:
            found.add_word(word, (rule, len(word)))
    found.make_automaton()
    return found


def _scan(text: str, keywords: ahocorasick.Automaton) -> list[dict]:
    """Spans of one text by start, then kind; matches of one kind do not overlap."""
    low = text.lower()
    if len(low) != len(text):  # a few letters grow in lower case, which would shift the places
        low = text.translate(_ASCII_LOWER)
    spans, free = [], {}
    for last, (rule, n) in keywords.iter(low):
        at = last - n + 1
        if at >= free.get(rule.kind, 0) and (m := rule.pattern.match(text, at)):
            free[rule.kind] = m.end()
            if rule.passes(m):
                value = m.start(2) if rule.kind == "assign" else at
                spans.append({"kind": rule.kind, "start": at, "end": m.end(), "value_start": value})
    for m in _HEX.finditer(text):
        spans.append({"kind": "hex", "start": m.start(), "end": m.end(), "value_start": m.start()})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def _redact(text: str, spans: list[dict], mark: str) -> str:
    parts, done = [], 0
    for s in spans:
        if s["end"] > done:
            parts += [text[done : max(done, s["value_start"])], mark if s["value_start"] >= done else ""]
            done = s["end"]
    return "".join([*parts, text[done:]])


def _search(mark: str | None, kind: pa.DataType) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _automaton()
        for block in T.blocks(batches):
            names = block.rows.schema.names
            texts = block.rows.column("text").to_pylist()
            spans = [_scan(t or "", keywords) for t in texts]
            columns = dict(zip(names, block.rows.columns, strict=True))
            if mark is None:
                del columns["text"]
            else:
                columns["text"] = pa.array([_redact(t, s, mark) if s else t for t, s in zip(texts, spans, strict=True)], pa.string())
            columns["spans"] = pa.array(spans, kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return search


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of credentials in ``text``.

    Returns one row per input row: ``doc_id`` and ``spans``, by start and then
    kind, each with ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value_start``, where the secret itself begins. Kinds: ``assign`` (a value
    of eight characters or more given to a password, secret, token or API key),
    ``access`` (cloud access keys), ``hex`` (32 or more hexadecimal digits),
    ``github``, ``npm`` and ``wallet`` (tokens with a valid checksum).

    Null and empty texts have no spans. Repeated rows are searched alike, one row
    each; further columns play no part.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_search(None, _SPAN_TYPE), f"doc_id long, spans {_SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; all rows and other columns stay.

    Null texts stay null. Names are kept apart from values: ``password=`` stays.
    """
    names = docs.columns
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in names if c != "text")).alias("others"), "text")
    out = packed.mapInArrow(_search(mark, _SPAN_TYPE), widened(packed, f"spans {_SPANS}"))
    return out.select(*(F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in names))
