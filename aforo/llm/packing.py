"""Packing token sequences with a grouping genetic algorithm.

A document's ids end with an end mark. Documents longer than a sequence are cut
into full sequences, of which only the first may be shorter. All shorter pieces
are packed so that as few sequences as possible are needed:

* Pieces are dealt by hash into blocks of about ``BLOCK_PIECES``, so tasks stay
  equal in size whatever the corpus holds.
* Each block evolves on several islands. An individual is a set of filled bins.
  A child takes whole well-filled bins from one parent, keeps the other parent's
  bins that share no piece with them, and best-fits the displaced pieces.
* Between epochs every island gets the best individuals of the others.
* Bins that keep some room are emptied and their pieces dealt into fewer blocks,
  until one block holds them all.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aforo.llm.tables import staged
from aforo.llm.tokens import byte_level

FILE = "byte_bpe_50k.json"
END_MARK = 2
SEQUENCE = 1024
BLOCK_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 6
WELL_FILLED = 2  # tokens of room at most

Bins = list[list[int]]


def cut_pieces(length: int, most: int = SEQUENCE) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``most`` if there are several."""
    first = length % most or most
    return [(0, first), *((start, most) for start in range(first, length, most))]


def pieces(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and cut every document: key, piece, start, length, ids_crc32."""
    end = np.array([END_MARK], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_level(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))
        for batch in batches:
            row, rows = 0, []
            for ids, offsets in model.encode(batch.column(1)):
                raw, at = memoryview(ids.tobytes()), offsets.tolist()
                for a, b in zip(at[:-1], at[1:]):
                    for number, (start, length) in enumerate(cut_pieces(b - a + 1)):
                        stop = a + start + length
                        crc = zlib.crc32(raw[4 * (a + start) : 4 * min(stop, b)])
                        rows.append((row, number, start, length, zlib.crc32(end, crc) if stop > b else crc))
                    row += 1
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(columns[0])),
                    pa.array(columns[1].astype(np.int32)),
                    *(pa.array(c) for c in columns[2:]),
                ],
                names=["key", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(key, text).mapInArrow(cut, schema)


def best_fit(lengths: list[int], items: list[int], bins: Bins, rooms: list[int]) -> None:
    """Put each item into the bin with the least room that holds it; ``rooms`` has the room of each bin.

    Items that fit nowhere open bins, which are filled exactly where one or two of the items left can do so.
    """
    with_room: dict[int, list[int]] = {}
    open_rooms = 0
    for b, room in enumerate(rooms):
        with_room.setdefault(room, []).append(b)
        open_rooms |= 1 << room
    left: dict[int, list[int]] = {}
    for i in items:
        size = lengths[i]
        fits = open_rooms >> size
        if not fits:
            left.setdefault(size, []).append(i)
            continue
        room = size + (fits & -fits).bit_length() - 1
        b = with_room[room].pop()
        if not with_room[room]:
            open_rooms ^= 1 << room
        bins[b].append(i)
        rooms[b] = room - size
        with_room.setdefault(room - size, []).append(b)
        open_rooms |= 1 << (room - size)

    sizes = mirrored = 0
    for size in left:
        sizes |= 1 << size
        mirrored |= 1 << (SEQUENCE - size)

    def take(size: int) -> int:
        nonlocal sizes, mirrored
        item = left[size].pop()
        if not left[size]:
            sizes ^= 1 << size
            mirrored ^= 1 << (SEQUENCE - size)
        return item

    while sizes:
        size = sizes.bit_length() - 1
        own, room = [take(size)], SEQUENCE - size
        while room and (fitting := sizes & ((2 << room) - 1)):
            pair = fitting & (mirrored >> (SEQUENCE - room))
            if not fitting >> room & 1 and pair:
                size = pair.bit_length() - 1
                if 2 * size != room or len(left[size]) > 1:
                    own += [take(size), take(room - size)]
                    room = 0
                    break
            size = fitting.bit_length() - 1
            own.append(take(size))
            room -= size
        bins.append(own)
        rooms.append(room)


def _rooms(lengths: list[int], bins: Bins) -> list[int]:
    return [SEQUENCE - sum(map(lengths.__getitem__, own)) for own in bins]


def cross(lengths: list[int], giver: Bins, taker: Bins, draw: random.Random) -> Bins:
    """A child of two packings: whole well-filled bins of ``giver``, then what ``taker`` has beside them."""
    given = [b for b, room in zip(giver, _rooms(lengths, giver)) if room <= WELL_FILLED and draw.random() < 0.5]
    taken = {i for b in given for i in b}
    kept = [list(b) for b in taker if taken.isdisjoint(b)]
    rooms = _rooms(lengths, kept)
    loose = {k for k, room in enumerate(rooms) if room > WELL_FILLED}
    displaced = [i for b in taker if not taken.isdisjoint(b) for i in b if i not in taken]
    displaced += [i for k in loose for i in kept[k]]
    child = given + [b for k, b in enumerate(kept) if k not in loose]
    child = [list(b) for b in child]
    displaced.sort(key=lambda i: -lengths[i])
    best_fit(lengths, displaced, child, _rooms(lengths, child))
    return child


def evolve(lengths: list[int], elites: list[Bins], seed: int) -> Bins:
    """The best packing of ``lengths`` that one epoch finds from ``elites`` and new individuals."""
    draw = random.Random(seed)
    least = -(-sum(lengths) // SEQUENCE)
    cost = lambda bins: (len(bins), -sum(r * r for r in _rooms(lengths, bins)))
    people = [*elites]
    while len(people) < POPULATION:
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
        head = [] if not people else draw.sample(order, len(order) // 8)
        bins: Bins = []
        best_fit(lengths, head, bins, [])
        chosen = set(head)
        best_fit(lengths, [i for i in order if i not in chosen], bins, _rooms(lengths, bins))
        people.append(bins)
        if len(bins) == least:
            return bins
    people.sort(key=cost)
    for _ in range(CHILDREN):
        if len(people[0]) == least:
            break
        a, b = draw.sample(people, 2)
        people = sorted([*people, cross(lengths, a, b, draw)], key=cost)[:POPULATION]
    return people[0]


def _epoch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One epoch on each island: from block, island, lengths and elites (bin of each piece) to the best one."""
    for batch in batches:
        best = []
        for row in batch.itertuples():
            people = []
            for places in row.elites:
                bins: Bins = [[] for _ in range(int(max(places)) + 1)]
                for i, b in enumerate(places.tolist()):
                    bins[b].append(i)
                people.append(bins)
            places = np.empty(len(row.lengths), np.int32)
            found = evolve(row.lengths.tolist(), people, row.island + 1000 * len(people))
            for b, own in enumerate(found):
                places[own] = b
            best.append((len(found), places))
        yield pd.DataFrame(
            {"block": batch["block"], "bins": [n for n, _ in best], "places": [places for _, places in best]}
        )


def _pack_blocks(items: DataFrame, blocks: int) -> DataFrame:
    """Pack items (item, length) within blocks: adds sequence_id (its smallest item), offset, and room left there."""
    held = items.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("length", "item"))).alias("items")
    )
    held = staged(held, "blocks")
    elites = held.select("block", F.array().cast("array<array<int>>").alias("elites"))
    for _ in range(EPOCHS):
        islands = held.select("block", F.col("items.length").alias("lengths")).join(elites, "block")
        islands = islands.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        islands = islands.repartition(blocks * ISLANDS, "block", "island")  # a number keeps small tasks apart
        best = staged(islands.mapInPandas(_epoch, "block bigint, bins int, places array<int>"), "epoch")
        elites = best.groupBy("block").agg(F.collect_list("places").alias("elites"))
    winner = best.groupBy("block").agg(F.min_by("places", F.struct("bins", "places")).alias("places"))
    placed = (
        held.join(winner, "block")
        .select("block", F.explode(F.arrays_zip("items", "places")).alias("x"))
        .select("block", F.col("x.items.item").alias("item"), F.col("x.items.length").alias("length"), F.col("x.places").alias("bin"))
    )
    inside = Window.partitionBy("block", "bin")
    return placed.select(
        "item",
        "length",
        F.min("item").over(inside).alias("sequence_id"),
        (F.sum("length").over(inside.orderBy("item")) - F.col("length")).alias("offset"),
        (SEQUENCE - F.sum("length").over(inside)).alias("room"),
    )


def pack(found: DataFrame) -> DataFrame:
    """Assign each piece a ``sequence_id`` and its ``offset`` there.

    ``found`` has a row per piece with its ``length``, at most ``SEQUENCE``; columns named like the two
    new ones are replaced. Sequences hold at most ``SEQUENCE`` tokens without gaps. Equal rows are packed
    one by one; an empty table gives an empty one.
    """
    found = staged(found.drop("sequence_id", "offset").withColumn("item", F.monotonically_increasing_id()), "pieces")
    full = found.filter(F.col("length") == SEQUENCE)
    places = full.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    items = found.filter(F.col("length") < SEQUENCE).select("item", "length")
    count = items.count()
    while count:
        blocks = -(-count // BLOCK_PIECES)
        placed = staged(_pack_blocks(items, blocks), "packed")
        items = placed.filter(F.col("room") > WELL_FILLED).select("item", "length")
        left = items.count() if blocks > 1 else 0
        if left > 0.9 * count:  # emptying that many bins again would gain nothing
            left = 0
        settled = placed.filter(F.col("room") <= WELL_FILLED) if left else placed
        places = places.unionByName(settled.select("item", "sequence_id", "offset"))
        count = left
    return found.join(places, "item").drop("item")
