"""Packed token matrices for training, written as a table of binary blocks.

Each task packs its own documents while it reads them, so nothing is shuffled: it
holds pieces until ``HELD_TOKENS`` are there, packs them best-fit decreasing, and
carries pieces of sequences that are not full yet over to the next round. A segment
tree over the rooms left finds the fullest sequence that still has place.

A row of the table is a matrix of ``ROWS`` sequences of ``SEQUENCE`` ids, little-endian
and unsigned 16-bit, padded with the end mark. ``cu_seqlens`` are the cumulative lengths
of its segments (documents, pieces of documents and padding) over the flattened matrix,
and position ids start again from 0 at each of ``position_resets``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.llm.packing import END_MARK, FILE, SEQUENCE, cut_pieces
from aforo.llm.tokens import byte_level

ROWS = 64
HELD_TOKENS = 1 << 21

Piece = tuple[int, int, int, np.ndarray]  # row of its document's key, piece, start, ids


class Rooms:
    """Sequences by the room they have left, with a segment tree over the rooms from 0 to ``SEQUENCE``."""

    def __init__(self):
        self.width = 1 << SEQUENCE.bit_length()
        self.tree = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(SEQUENCE + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and that room."""
        node = size + self.width
        while not self.tree[node]:
            while node & 1:  # a right child: whatever is to the right hangs further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.rows[room].pop(), room


def pack_best_fit(sizes: list[int]) -> list[list[int]]:
    """Put items into as few rows of ``SEQUENCE`` as best-fit decreasing finds; returns the items of each row."""
    rooms, rows = Rooms(), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take(sizes[item])
        if found is None:
            found = len(rows), SEQUENCE
            rows.append([])
        row, room = found
        rows[row].append(item)
        rooms.add(row, room - sizes[item])
    return rows


def _matrices(rows: list[list[tuple]]) -> Iterator[dict]:
    for at in range(0, len(rows), ROWS):
        part = rows[at : at + ROWS]
        ids = np.full((len(part), SEQUENCE), END_MARK, "<u2")
        lengths, keys, pieces, starts, places = [], [], [], [], []
        for r, row in enumerate(part):
            filled = 0
            for key, piece, start, own in row:
                ids[r, filled : filled + len(own)] = own
                for values, value in zip((keys, pieces, starts, places), (key, piece, start, r * SEQUENCE + filled)):
                    values.append(value)
                lengths.append(len(own))
                filled += len(own)
            if filled < SEQUENCE:
                lengths.append(SEQUENCE - filled)
        ends = [0, *np.cumsum(lengths).tolist()]
        yield {
            "ids": ids.tobytes(), "n_rows": len(part), "cu_seqlens": ends, "position_resets": ends[:-1],
            "segments": [dict(zip(("key", "piece", "start", "place"), x)) for x in zip(keys, pieces, starts, places)],
        }


def pack_matrices(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Matrices of all documents' ids, each document ending with the end mark; nothing is lost or cut off.

    ``key`` is a whole number. Null texts count as empty, repeated rows are packed one by one, and an empty
    table gives no matrices. ``segments`` names each piece: key, piece, start in its document, place in the matrix.
    """
    segment = "array<struct<key:bigint,piece:int,start:int,place:int>>"
    schema = f"ids binary, n_rows int, cu_seqlens array<int>, position_resets array<int>, segments {segment}"
    kind = pa.struct([("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int32()), ("place", pa.int32())])
    arrow = pa.schema(
        [
            ("ids", pa.binary()),
            ("n_rows", pa.int32()),
            ("cu_seqlens", pa.list_(pa.int32())),
            ("position_resets", pa.list_(pa.int32())),
            ("segments", pa.list_(kind)),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_level(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))
        held: list[tuple] = []
        full: list[list[tuple]] = []
        tokens = 0

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, full, tokens
            short = [piece for piece in held if len(piece[3]) < SEQUENCE]
            rows = [[short[i] for i in row] for row in pack_best_fit([len(piece[3]) for piece in short])]
            full += [[piece] for piece in held if len(piece[3]) == SEQUENCE]
            done = [row for row in rows if last or sum(len(piece[3]) for piece in row) == SEQUENCE]
            held = [] if last else [p for row in rows if sum(len(p[3]) for p in row) < SEQUENCE for p in row]
            if not last and sum(len(piece[3]) for piece in held) > HELD_TOKENS // 2:
                done, held = rows, []
            full += done
            tokens = sum(len(piece[3]) for piece in held)
            whole = len(full) if last else len(full) // ROWS * ROWS
            for matrix in _matrices(full[:whole]):
                yield pa.RecordBatch.from_pylist([matrix], arrow)
            full = full[whole:]

        for batch in batches:
            keys, row = batch.column(0).to_pylist(), 0
            for ids, offsets in model.encode(batch.column(1)):
                ids, at = ids.astype("<u2"), offsets.tolist()
                for a, b in zip(at[:-1], at[1:]):
                    own = np.append(ids[a:b], np.uint16(END_MARK))
                    for piece, (start, length) in enumerate(cut_pieces(len(own))):
                        held.append((keys[row], piece, start, own[start : start + length]))
                    tokens += len(own)
                    row += 1
                if tokens > HELD_TOKENS:
                    yield from settle(last=False)
        yield from settle(last=True)

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(pack, schema)


def segments(matrices: DataFrame) -> DataFrame:
    """One row per piece in written ``matrices``: key, piece, start, length, place, and the matrix's columns n_rows and ids."""
    ends = F.col("cu_seqlens")
    length = lambda s: F.get(ends, F.array_position(ends, s["place"]).cast("int")) - s["place"]
    found = F.transform("segments", lambda s: F.struct(s["key"].alias("key"), s["piece"].alias("piece"), s["start"].alias("start"), length(s).alias("length"), s["place"].alias("place")))
    return matrices.select(F.explode(found).alias("s"), "matrix").select("s.*", "matrix")
