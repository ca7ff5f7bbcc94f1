"""Words of many texts at once, as numpy arrays inside Arrow tasks.

Operators that look at every word of a corpus receive Arrow batches of whole
texts. The functions here find the words of a block of texts in a handful of
array operations on its UTF-8 bytes and give each word a 64-bit hash, so no
Python code runs per word. A block holds a few megabytes of text, or one text
if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(keep) -> np.ndarray:
    """Table of 256 booleans: True for the bytes that ``keep`` accepts."""
    return np.array([bool(keep(b)) for b in range(256)])


# Anything but space and the control characters tab to carriage return.
SPACED_WORD = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# ASCII digits and lower-case letters, and every character beyond ASCII.
PLAIN_WORD = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
LINE = byte_table(lambda b: b != 0x0A)
FIRST_OF_CHARACTER = byte_table(lambda b: not 0x80 <= b <= 0xBF)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, and where each text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def lower(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.rows, _LOWER[self.data], self.bounds)

    def count(self, table: np.ndarray, within: np.ndarray | None = None) -> np.ndarray:
        """Bytes of each text that ``table`` holds (and ``within``, a mask over the bytes)."""
        hit = table[self.data] if within is None else table[self.data] & within
        total = np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@dataclass
class Words:
    """Words of a block in text order."""

    doc: np.ndarray  # index of the text in the block
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64
    bounds: np.ndarray  # words of text d are bounds[d]:bounds[d + 1]

    def per_doc(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words of one text."""
        at = np.flatnonzero(self.doc[: max(0, len(self.doc) - n + 1)] == self.doc[n - 1 :])
        return at, sequence_hash(self.hash, n)[at]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut batches into blocks of about ``BLOCK_BYTES`` of text; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
            yield Block(batch.slice(row, stop - row), data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
            row = stop


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    have = kept.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * _CHUNK), base, dtype=np.uint64)
        steps[0] = 1
        have = kept[base] = np.cumprod(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(block: Block, table: np.ndarray = SPACED_WORD) -> Words:
    """Maximal runs of bytes in ``table``; a run never crosses into the next text."""
    data, bounds = block.data, block.bounds
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    found = np.empty(len(start), dtype=np.uint64)
    k = 0
    while k < len(start):  # polynomial hashes, some bytes at a time
        stop = max(k + 1, int(np.searchsorted(end, start[k] + _CHUNK, "right")))
        lo, hi = start[k], end[stop - 1]
        value = (data[lo:hi].astype(np.uint64) + np.uint64(1)) * inside[lo:hi] * _powers(_BASE, hi - lo)
        at = start[k:stop] - lo
        found[k:stop] = np.add.reduceat(value, at) * _powers(_BASE_INVERSE, hi - lo)[at]
        k = stop
    per_text = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(per_text))
    return Words(doc, start, end, mix(found), per_text)


def sequence_hash(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values, whatever text they belong to."""
    out = np.zeros(max(0, len(h) - n + 1), dtype=np.uint64)
    for j in range(n if len(out) else 0):
        out *= np.uint64(_BASE)
        out += h[j : j + len(out)]
    return mix(out)


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask of ``size`` positions: True where a run of ``n`` from one of ``starts`` lies."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(np.minimum(starts + n, size), minlength=size + 1)
    return np.cumsum(change[:-1]) > 0


def joined(block: Block, found: Words, keep: np.ndarray, between: int) -> pa.Array:
    """Each text cut down to the runs that ``keep`` marks, with one byte ``between`` them."""
    doc, start, end = found.doc[keep], found.start[keep], found.end[keep]
    followed = np.append(doc[1:] == doc[:-1], False)[: len(doc)]
    data = block.data.copy()
    data[end[followed]] = between
    size = end - start + followed
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[start] += 1
    edge[end + followed] -= 1
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    ends = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(doc, np.arange(block.rows.num_rows + 1))]
    return pa.StringArray.from_buffers(
        block.rows.num_rows, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out.tobytes())
    )


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of 64-bit values, byte by byte, so that shared high bytes compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int = 8) -> np.ndarray:
    """The values that ``pack`` was given, as uint64."""
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list per text out of ``values``, which lie in text order."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
