"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits: each is the majority vote of the hashes of its runs
of four words. Documents whose fingerprints differ in few bits are linked, directly or in a
chain.

Equal fingerprints are one class from the start, so exact copies never meet each other. The
classes are dealt at random into groups, and each task compares two whole groups: with n
groups, every fingerprint travels n times as eight bytes, and each pair of fingerprints meets
once. Inside a task both groups are sorted by the population counts of the fingerprints'
quarters and cut into tiles. Two fingerprints differ in at least as many bits as their
population counts do, so tile pairs whose counts are further apart than the radius are
skipped; all others are compared with exclusive-or and bit counts. A task returns a star for
each group of linked fingerprints, never all pairs.

All pairs of different fingerprints are compared, so the work of the comparison grows with
the square of their number, while its constant stays at a few nanoseconds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.llm.tables import staged
from aforo.llm.words import find_words, fold_case, slices
from aforo.operators.graph import star_components

WHITE_SPACE = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], np.uint8)
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 256
LEAST_GROUPS = 8
GROUP_SIZE = 1 << 18  # fingerprints; two groups and their tiles take some 20 MB in a task
VOTES_AT_ONCE = 1 << 16


def _joined_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words in lower case with one space after each, where each one starts, and each text's first word."""
    start, end = find_words(data, offsets)
    size = end - start
    at = np.concatenate(([0], np.cumsum(size + 1)))
    spaced = np.full(at[-1], 0x20, np.uint8)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    spaced[inside] = fold_case(data[~np.isin(data, WHITE_SPACE)])
    return spaced.tobytes(), at, np.searchsorted(start, offsets)


def _fingerprints(text: pa.Array) -> pa.Array:
    out = []
    for data, offsets in slices(text):
        joined, at, first = _joined_words(data, offsets)
        count = np.diff(first)
        shingles = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
        owner = np.repeat(np.arange(len(count)), shingles)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
        stop = np.minimum(begin + SHINGLE_WORDS, first[owner + 1])
        votes = np.zeros((len(count), 64), np.int64)
        for a in range(0, len(owner), VOTES_AT_ONCE):
            part = slice(a, a + VOTES_AT_ONCE)
            spans = zip(at[begin[part]].tolist(), (at[stop[part]] - 1).tolist())
            hashes = np.array([xxhash.xxh64_intdigest(joined[x:y], SEED) for x, y in spans], dtype=">u8")
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            texts, edges = np.unique(owner[part], return_index=True)
            votes[texts] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
        out.append(np.packbits(2 * votes > shingles[:, None], axis=1).view(">u8").ravel())
    return pa.array(np.concatenate(out).astype(np.uint64).view(np.int64) if out else [], pa.int64())


def fingerprint(text: Column) -> Column:
    """64-bit SimHash of a text as a bigint: a bit is 1 where over half of the shingles' hashes have it.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z as a-z. Shingles are
    four words joined by spaces, repeats included; a shorter text is one shingle. The
    fingerprint of a null text or one without words is zero.
    """
    return F.arrow_udf(_fingerprints, "bigint")(text)


def _tiles(prints: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Positions of the fingerprints tile by tile, and each tile's smallest and largest counts per quarter."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4))
    order = np.lexsort(counts.T)
    edges = np.arange(0, len(order), TILE)
    counts = counts[order].astype(np.int16)
    tiles = [order[a : a + TILE] for a in edges.tolist()]
    return tiles, np.minimum.reduceat(counts, edges), np.maximum.reduceat(counts, edges)


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = parent[at]
        if (up == at).all():
            return at
        at = parent[up]


def _link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair (a, b); a tree's root is its smallest position."""
    while True:
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def link_groups(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS) -> np.ndarray:
    """Links (high, low) that join all fingerprints within ``radius`` bits across two groups, or within one.

    They are stars around one fingerprint per set of linked ones, not all pairs.
    """
    prints = left if right is None else np.concatenate((left, right))
    parent = np.arange(len(prints))
    rows, low, high = _tiles(left)
    columns, other_low, other_high = (rows, low, high) if right is None else _tiles(right)
    shift = 0 if right is None else len(left)
    for i, own in enumerate(rows):
        apart = np.maximum(np.maximum(low[i] - other_high, other_low - high[i]), 0).sum(axis=1)
        for j in np.flatnonzero(apart <= radius).tolist():
            if right is None and j < i:
                continue
            theirs = columns[j] + shift
            near = np.bitwise_count(prints[own][:, None] ^ prints[theirs]) <= radius
            a, b = np.nonzero(near)
            if len(a):
                _link(parent, own[a], theirs[b])
    root = _roots(parent, np.arange(len(prints)))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack((prints[linked], prints[root[linked]]))


def _links_of_cell(cell: pa.Table) -> pa.Table:
    prints = cell["print"].to_numpy().view(np.uint64)
    second = cell["second"].to_numpy()
    one_group = cell["left"][0].as_py() == cell["right"][0].as_py()
    left, right = prints[~second], prints[second]
    if one_group:
        found = link_groups(left, None)
    elif len(left) and len(right):
        found = link_groups(left, right)
    else:
        found = np.empty((2, 0), np.uint64)
    return pa.table({"high": found[0].view(np.int64), "low": found[1].view(np.int64)})


def near_links(prints: DataFrame) -> DataFrame:
    """Links (high, low) between the different fingerprints of one bigint column, enough to connect all
    that differ in at most ``RADIUS`` bits."""
    prints = prints.toDF("print")
    groups = max(LEAST_GROUPS, -(-prints.count() // GROUP_SIZE))
    own = F.pmod(F.xxhash64("print"), F.lit(groups)).cast("int")
    dealt = prints.select("print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
    cells = dealt.select(
        F.least("own", "other").alias("left"),
        F.greatest("own", "other").alias("right"),
        (F.col("own") > F.col("other")).alias("second"),
        "print",
    )
    spread = cells.repartition(groups * (groups + 1) // 2, "left", "right")
    return spread.groupBy("left", "right").applyInArrow(_links_of_cell, "high bigint, low bigint")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``RADIUS`` bits, directly or in a chain.

    Returns one row per row of ``docs``: the key, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group. Texts without words have fingerprint zero
    and are grouped like any other. Repeated keys keep their rows. A row with a null key belongs
    to its group but never names it; a group of such rows only has a null component.
    """
    prints = staged(docs.select(F.col(key).alias("id"), fingerprint(F.col(text)).alias("print")), "simhashes")
    classes = staged(prints.groupBy("print").agg(F.min("id").alias("id")), "classes")
    groups = star_components(staged(near_links(classes.select("print")), "links"))
    placed = classes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "id", F.coalesce("group_id", "print").alias("group_id")
    )
    named = placed.groupBy("group_id").agg(F.min("id").alias("component_id"))
    labels = placed.join(named, "group_id").select("print", "component_id")
    return prints.join(labels, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
