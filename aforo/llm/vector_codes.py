"""Compressed codes of vectors: one small codebook per part of the vector, learned exactly.

Vectors become whole numbers and are cut into equal parts. The parts of each position are
sorted along a Hilbert curve and stored in flat blocks of ``BLOCK`` neighbours, each with the
smallest and largest value per component (its box) and the sum of its points. A round moves
every codebook entry to the mean of the parts closest to it:

* The distances from a block's box to the entries leave a shortlist: an entry whose least
  distance exceeds another one's largest distance is closest to no point of the block.
* A block with one entry left adds its stored sum; its points are not read.
* Otherwise the points are compared with the shortlist only, in whole numbers.

All results are exact and do not depend on the sort or on how the rows are dealt out. A round
sends a few hundred sums per task; vectors travel once when blocks are built and their codes
once at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.llm.tables import staged
from aforo.llm.vectors import is_complete, whole_numbers

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK = 128
CURVE_BITS = 62


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each cell (rows of coordinates below 2**bits) on a Hilbert curve through all cells."""
    at = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in at:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (at[0] ^ axis) & below)
            axis ^= swap
            at[0] ^= np.where(turned, below, swap)
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    flips = np.zeros(at.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(at[-1] >> bit & 1, (1 << bit) - 1, 0)
    at ^= flips
    key = np.zeros(at.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in at:
            key = key << 1 | axis >> bit & 1
    return key


def _binaries(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    width = rows.dtype.itemsize * int(np.prod(rows.shape[1:]))
    body = pa.py_buffer(np.ascontiguousarray(rows).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, body]).cast(pa.binary())


def _arrays(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _cut(parts: int, low: int, high: int) -> Callable:
    """Cut vectors into parts, each with its place on the curve through the cells between ``low`` and ``high``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch["numbers"].flatten().to_numpy().reshape(batch.num_rows * parts, -1)
            seen = points[:, :CURVE_BITS]
            bits = min(16, CURVE_BITS // seen.shape[1])
            cells = (seen.astype(np.int64) - low << bits) // (high - low + 1)
            yield pa.record_batch(
                {
                    "part": pa.array(np.tile(np.arange(parts, dtype=np.int32), batch.num_rows)),
                    "curve": pa.array(curve_keys(np.clip(cells, 0, (1 << bits) - 1), bits)),
                    "row": pa.array(np.repeat(batch["row"].to_numpy(), parts)),
                    "point": _binaries(points),
                }
            )

    return cut


def _pack(width: int) -> Callable:
    """Pack sorted parts into blocks of one position each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part, rows = batch["part"].to_numpy(), batch["row"].to_numpy()
            points = _arrays(batch["point"], np.int32, width)
            breaks = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
            starts = np.array([at for a, b in zip(breaks, breaks[1:]) for at in range(a, b, BLOCK)])
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(part)]))
            yield pa.record_batch(
                {
                    "part": pa.array(part[starts]),
                    "low": _binaries(np.minimum.reduceat(points, starts)),
                    "high": _binaries(np.maximum.reduceat(points, starts)),
                    "total": _binaries(np.add.reduceat(points, starts, dtype=np.int64)),
                    "rows": pa.array([rows[a:b].tobytes() for a, b in spans], pa.binary()),
                    "points": pa.array([points[a:b].tobytes() for a, b in spans], pa.binary()),
                }
            )

    return pack


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the closest one (ties included) of a point inside."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def _blocks(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Number, position and shortlist (entry indexes) of each block in a batch."""
    width = codebooks.shape[2]
    part = batch["part"].to_numpy()
    low, high = (_arrays(batch[c], np.int32, width).astype(np.int64) for c in ("low", "high"))
    for p in np.unique(part).tolist():
        own = np.flatnonzero(part == p)
        for i, near in zip(own.tolist(), shortlists(low[own], high[own], codebooks[p])):
            yield i, p, np.flatnonzero(near)


def _closest(batch: pa.RecordBatch, i: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points of a block, the index of the entry closest to each (the first of equals), and its squared distance."""
    points = np.frombuffer(batch["points"][i].as_buffer(), np.int32).reshape(-1, entries.shape[1]).astype(np.int64)
    distance = np.square(points[:, None] - entries).sum(axis=2)
    best = distance.argmin(axis=1)
    return points, best, distance[np.arange(len(points)), best]


def _sum_by_entry(codebooks: np.ndarray) -> Callable:
    """Count and sum of the points closest to each entry, as (cell, total) over a flat table of these numbers."""
    parts, count, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            for i, part, near in _blocks(batch, codebooks):
                if len(near) == 1:
                    totals[part, near[0], 0] += len(batch["rows"][i].as_buffer()) // 8
                    totals[part, near[0], 1:] += np.frombuffer(batch["total"][i].as_buffer(), np.int64)
                else:
                    points, best, _ = _closest(batch, i, codebooks[part, near])
                    chosen = (best == np.arange(len(near))[:, None]).astype(np.int64)
                    totals[part, near, 0] += chosen.sum(axis=1)
                    totals[part, near, 1:] += chosen @ points
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": pa.array(cells), "total": pa.array(totals.ravel()[cells])})

    return add


def _assign(codebooks: np.ndarray) -> Callable:
    """Entry and squared distance of every part of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, part, near in _blocks(batch, codebooks):
                _, best, distance = _closest(batch, i, codebooks[part, near])
                rows.append(np.frombuffer(batch["rows"][i].as_buffer(), np.int64))
                found.append(np.stack((np.full(len(best), part), near[best], distance)))
            if rows:
                part, entry, distance = np.concatenate(found, axis=1)
                columns = np.concatenate(rows), part.astype(np.int32), entry.astype(np.int32), distance
                yield pa.record_batch([pa.array(c) for c in columns], ["row", "part", "entry", "distance"])

    return assign


def encode(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the closest codebook entry of each of its parts.

    Returns the rows with ``code`` (an array of entry indexes) and ``error`` (squared distances
    of all parts, on components times ``SCALE``) in place of the vector, and the codebooks as an
    array of parts x entries x components. Input columns with these two names are replaced.

    Left out are vectors that are null or empty, hold a null or non-finite component, or differ
    in length from the one with the smallest key; that length must be a multiple of ``parts``.
    Codebooks start from the vectors with the smallest keys (null keys last, then by the vector
    itself) and have fewer entries if there are fewer vectors. Repeated rows are all coded.
    An entry that no part is closest to stays as it is.
    """
    rest = F.struct(*[F.col(c) for c in vectors.columns if c not in (vector, "code", "error")] or [F.lit(0).alias("_")])
    whole = vectors.filter(is_complete(F.col(vector))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        rest.alias("rest"),
        whole_numbers(F.col(vector), SCALE).alias("numbers"),
    )
    whole = staged(whole, "whole-vectors")
    order = [F.col("key").asc_nulls_last(), "numbers"]
    first = whole.orderBy(*order).select("numbers").first()
    size = len(first.numbers) if first else parts
    if size % parts:
        raise ValueError(f"{size} components do not divide into {parts} parts")
    whole = whole.filter(F.size("numbers") == size)
    start = whole.orderBy(*order).select("numbers").limit(entries).collect()
    codebooks = np.array([r.numbers for r in start], np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2).copy()

    if start:
        width = size // parts
        cut = whole.select("row", "numbers").mapInArrow(
            _cut(parts, int(codebooks.min()), int(codebooks.max())), "part int, curve bigint, row bigint, point binary"
        )
        sorted_parts = cut.repartitionByRange("part", "curve", "row").sortWithinPartitions("part", "curve", "row")
        schema = "part int, low binary, high binary, total binary, rows binary, points binary"
        blocks = staged(sorted_parts.mapInArrow(_pack(width), schema), "blocks")
        for _ in range(rounds):
            sums = blocks.mapInArrow(_sum_by_entry(codebooks), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total"))
            totals = np.zeros((parts, len(start), width + 1), np.int64)
            for cell, total in sums.collect():
                totals.flat[cell] = total
            used = totals[:, :, 0] > 0
            codebooks[used] = totals[used][:, 1:] // totals[used][:, :1]
        assigned = blocks.select("part", "low", "high", "rows", "points").mapInArrow(
            _assign(codebooks), "row bigint, part int, entry int, distance bigint"
        )
    else:
        assigned = vectors.sparkSession.createDataFrame([], "row bigint, part int, entry int, distance bigint")
    codes = assigned.groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("part", "entry"))), lambda x: x.entry).alias("code"),
        F.sum("distance").alias("error"),
    )
    found = whole.select("row", "rest").join(codes, "row").select("rest.*", "code", "error")
    return found.drop("_"), codebooks
