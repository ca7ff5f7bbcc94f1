"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by k-means over all parts, made fast by metric trees. Blocks of
vectors are arranged once: about sqrt(n) anchors, each taken far from the ones before,
gather the points nearest to them into balls, and balls are merged in pairs up to one root
(middle-out). Every ball keeps the sum and number of its points.

In each round a ball inherits the entries that can be nearest to a point of its parent and
drops those that cannot be for any of its own. Once a single entry is left the ball is
owned whole, and its cached sum and number count for that entry. Only points of balls at
the bottom that still have several entries are compared one by one. All components are
whole numbers, so the results are exact and do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import stored, widened

_BLOCK = 4096
_COUNT = -1  # stands for the number of parts among the sums of their components
_TREE = "points binary, leaf binary, centre binary, radius binary, total binary, children binary"


@dataclass
class CompressedVectors:
    """``rows`` holds the kept columns, ``codes`` and ``error``; ``codebooks`` is indexed by part, entry and place."""

    rows: DataFrame
    codebooks: np.ndarray


@dataclass
class _Trees:
    """One tree for each part position over the same block of vectors.

    The first balls are those of the anchors, the last is the root. ``total`` ends with the
    number of points; ``children`` are -1 for anchors.
    """

    points: np.ndarray  # part, vector, place
    leaf: np.ndarray  # part, vector: its anchor
    centre: np.ndarray  # part, ball, place
    radius: np.ndarray  # part, ball
    total: np.ndarray  # part, ball, place
    children: np.ndarray  # part, ball, 2

    def packed(self) -> list[bytes]:
        return [self.points.astype("<i8").tobytes(), self.leaf.astype("<i4").tobytes(), self.centre.tobytes(),
                self.radius.tobytes(), self.total.astype("<i8").tobytes(), self.children.astype("<i4").tobytes()]

    @staticmethod
    def unpacked(row: Sequence[bytes], parts: int, width: int) -> _Trees:
        points, leaf, centre, radius, total, children = (
            np.frombuffer(x, kind) for x, kind in zip(row, ("<i8", "<i4", "<f8", "<f8", "<i8", "<i4"), strict=True))
        return _Trees(points.reshape(parts, -1, width), leaf.reshape(parts, -1), centre.reshape(parts, -1, width),
                      radius.reshape(parts, -1), total.reshape(parts, -1, width + 1), children.reshape(parts, -1, 2))


def _plant(points: np.ndarray) -> _Trees:
    """Arrange the parts of one block (part, vector, place) as trees of balls."""
    parts, n, width = points.shape
    anchors, part = int(np.ceil(np.sqrt(n))), np.arange(parts)
    chosen = np.zeros(parts, dtype=np.int64)
    leaf, nearest = np.zeros((parts, n), dtype=np.int64), np.full((parts, n), np.inf)
    for k in range(anchors):
        far = np.sqrt(((points - points[part, chosen][:, None]).astype(float) ** 2).sum(2))
        closer = far < nearest
        leaf[closer], nearest = k, np.where(closer, far, nearest)
        chosen = nearest.argmax(1)

    balls = 2 * anchors - 1
    total = np.zeros((parts, balls, width + 1), dtype=np.int64)
    np.add.at(total, (part[:, None], leaf), np.concatenate((points, np.ones((parts, n, 1), np.int64)), axis=2))
    centre, radius = np.zeros((parts, balls, width)), np.zeros((parts, balls))
    children = np.full((parts, balls, 2), -1)
    centre[:, :anchors] = total[:, :anchors, :-1] / np.maximum(total[:, :anchors, -1:], 1)
    away = np.sqrt(((points - centre[part[:, None], leaf]) ** 2).sum(2))
    np.maximum.at(radius, (part[:, None], leaf), away)

    # Merge the two balls that fit into the smallest one, until a single ball is left.
    reach = np.full((parts, balls, balls), np.inf)
    for k in range(anchors):
        reach[:, k, :k] = np.sqrt(((centre[:, :k] - centre[:, k, None]) ** 2).sum(2)) + radius[:, :k] + radius[:, k, None]
    for k in range(anchors, balls):
        a, b = np.divmod(reach[:, :k, :k].reshape(parts, -1).argmin(1), k)
        children[:, k] = np.stack((a, b), axis=1)
        total[:, k] = total[part, a] + total[part, b]
        centre[:, k] = total[:, k, :-1] / np.maximum(total[:, k, -1:], 1)
        radius[:, k] = np.max([np.sqrt(((centre[:, k] - centre[part, c]) ** 2).sum(1)) + radius[part, c] for c in (a, b)], axis=0)
        for c in (a, b):
            reach[part, c] = np.inf
            reach[part, :, c] = np.inf
        free = np.ones((parts, k), dtype=bool)
        merged = children[:, anchors : k + 1].reshape(parts, -1)
        free[part[:, None], merged] = False
        apart = np.sqrt(((centre[:, :k] - centre[:, k, None]) ** 2).sum(2)) + radius[:, :k] + radius[:, k, None]
        reach[:, k, :k] = np.where(free, apart, np.inf)
    return _Trees(points, leaf, centre, radius, total, children)


def _possible(trees: _Trees, part: np.ndarray, ball: np.ndarray, lists: np.ndarray, books: np.ndarray) -> np.ndarray:
    """``lists`` (ball, entry) without entries that are farther than another one from every point of the ball."""
    book = books[part].astype(float)
    far = np.where(lists, ((trees.centre[part, ball][:, None] - book) ** 2).sum(2), np.inf)
    best = far.argmin(1)
    lead = far - far.min(1)[:, None]
    between = np.sqrt(((book - book[np.arange(len(part)), best][:, None]) ** 2).sum(2))
    # A point moves the lead by at most twice its distance from the centre times that between the entries.
    slack = 1e-9 * (1 + far.min(1)[:, None] + between**2) + 1e-6
    keep = lists & (lead <= 2 * trees.radius[part, ball][:, None] * between * (1 + 1e-9) + slack)
    keep[np.arange(len(part)), best] = True
    return keep


def _walk(trees: _Trees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of owned balls by part and entry, and the entries still possible for each anchor (none if counted)."""
    parts, entries, width = books.shape
    anchors = (trees.radius.shape[1] + 1) // 2
    sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
    open_lists = np.zeros((parts, anchors, entries), dtype=bool)
    part = np.arange(parts)
    ball, lists = np.full(parts, trees.radius.shape[1] - 1), np.ones((parts, entries), dtype=bool)
    while len(part):
        lists = _possible(trees, part, ball, lists, books)
        owned = lists.sum(1) == 1
        np.add.at(sums, (part[owned], lists[owned].argmax(1)), trees.total[part[owned], ball[owned]])
        part, ball, lists = part[~owned], ball[~owned], lists[~owned]
        bottom = ball < anchors
        open_lists[part[bottom], ball[bottom]] = lists[bottom]
        part, ball, lists = part[~bottom], ball[~bottom], lists[~bottom]
        ball = trees.children[part, ball].T.ravel()
        part, lists = np.tile(part, 2), np.tile(lists, (2, 1))
    return sums, open_lists


def _nearest(points: np.ndarray, lists: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of each point and its squared distance; the lower number among equals."""
    at, entry = np.nonzero(lists)
    far = ((points[at] - book[entry]) ** 2).sum(1)
    first = np.searchsorted(at, np.arange(len(points)))
    least = np.minimum.reduceat(far, first) if len(points) else far
    hit = np.flatnonzero(far == least[at])
    return entry[hit[np.searchsorted(at[hit], np.arange(len(points)))]], least


def _assign_sums(books: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and number of the parts nearest to each entry, over all blocks of a task."""
        parts, entries, width = books.shape
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trees = _Trees.unpacked(row, parts, width)
                owned, open_lists = _walk(trees, books)
                sums += owned
                for p in range(parts):
                    lists = open_lists[p, trees.leaf[p]]
                    left = lists.any(1)
                    points = trees.points[p, left]
                    entry, _ = _nearest(points, lists[left], books[p])
                    np.add.at(sums[p], entry, np.concatenate((points, np.ones((len(points), 1), np.int64)), axis=1))
        part, entry, place = (x.ravel() for x in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (part, entry, np.where(place == width, _COUNT, place))] + [pa.array(sums.ravel())],
            names=["part", "entry", "place", "total"])

    return assign


def _codes(books: np.ndarray) -> Callable:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Codes and error of every vector; a ball owned whole passes its entry on to all its points."""
        parts, entries, width = books.shape
        for batch in batches:
            rows = batch.column("rows")
            for k, row in enumerate(zip(*(batch.column(c).to_pylist() for c in batch.schema.names if c != "rows"), strict=True)):
                trees = _Trees.unpacked(row, parts, width)
                lists = np.ones((parts, (trees.radius.shape[1] + 1) // 2, entries), dtype=bool)
                part, ball = (x.ravel() for x in np.indices(lists.shape[:2]))
                lists = _possible(trees, part, ball, lists.reshape(-1, entries), books).reshape(lists.shape)
                found = [_nearest(trees.points[p], lists[p, trees.leaf[p]], books[p]) for p in range(parts)]
                codes = np.stack([f[0] for f in found], axis=1)
                kept = rows.slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [*kept.flatten(), pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts),
                                                               pa.array(codes.ravel().astype(np.int32))),
                     pa.array(np.sum([f[1] for f in found], axis=0))],
                    names=[f.name for f in kept.type] + ["codes", "error"])

    return code


def _forest(parts: int) -> Callable:
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(at, _BLOCK)
                vectors = block.column("vector").flatten().to_numpy().reshape(block.num_rows, parts, -1)
                kept = block.column("kept")
                rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                trees = _plant(np.ascontiguousarray(vectors.transpose(1, 0, 2)))
                yield pa.RecordBatch.from_arrays(
                    [rows, *(pa.array([x], pa.binary()) for x in trees.packed())],
                    names=["rows", *(c.split()[0] for c in _TREE.split(", "))])

    return plant


def compress_vectors(
    vectors: DataFrame, keep: Sequence[str], vector: str = "embedding", key: str = "vec_id",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> CompressedVectors:
    """Learn ``parts`` codebooks of ``entries`` entries and encode every vector with them.

    Components become ``floor(scale * x)``. The codebooks start from the vectors with the
    smallest ``key``. In each of ``rounds`` rounds every part goes to the nearest entry of
    its codebook (squared Euclidean distance, the lower number among equals), and an entry
    moves to ``floor(sum / count)`` of its parts; an unused one stays. The codes are those
    under the final entries; ``error`` is the squared distance summed over the parts.

    Vectors that are null or hold nulls, NaN or infinity are left out, and so are those of
    another length than the first one. Its length must be a multiple of ``parts``.
    Components should stay below 10,000 in size, so that squared distances fit 64 bits.
    Repeated rows are encoded each; with fewer than ``entries`` vectors there are as many
    entries as vectors, and without any, no rows and no codebooks. Columns not in ``keep``
    play no part.
    """
    x = F.col(vector)
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.filter(F.coalesce(sound, F.lit(False))).select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.col(key).alias("key"), whole.alias("vector"))
    kept = rows.select("kept.*")
    schema = widened(kept, "codes array<int>, error long")
    first = rows.select("key", "vector").filter(F.size("vector") > 0).orderBy(F.col("key").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return CompressedVectors(vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == length)
    start = rows.select("key", "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in start], dtype=np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()

    packed = f"rows array<{rows.select('kept').schema['kept'].dataType.simpleString()}>, {_TREE}"
    forest = stored(rows.select("kept", "vector").mapInArrow(_forest(parts), packed), "forest")
    for _ in range(rounds):
        sums = forest.drop("rows").mapInArrow(_assign_sums(books), "part int, entry int, place int, total long")
        total = np.zeros((parts, books.shape[1], books.shape[2] + 1), dtype=np.int64)
        # One row for each component of each entry comes back, however many vectors there are.
        for part, entry, place, value in sums.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
            total[part, entry, place] = value
        used = total[:, :, -1] > 0
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return CompressedVectors(forest.mapInArrow(_codes(books), schema), books)
