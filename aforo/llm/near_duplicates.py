"""Near-duplicate documents by MinHash.

A document's set holds its distinct runs of five words (lower-cased A-Z). Many
universal hash functions each keep their minimum over the set; two sets agree on
a minimum with a probability equal to their similarity. Minima are grouped in
bands, and documents that share a band's bucket are candidates. Candidates are
checked on their signatures, then on their full sets, and confirmed links become
groups by alternating large-star and small-star steps.

How large groups stay cheap, with no link between different texts lost:

* Equal sets are one class from the start; only its smallest document goes on.
* In each bucket everyone is first compared with the smallest document alone.
* Only buckets that still hold several groups are compared further, and only
  pairs from different groups. Such a bucket is dealt out in blocks of
  ``BUCKET_BLOCK`` documents, compared within tasks on one-byte signatures, in large
  buckets on full sets too; just the pairs that reach the threshold leave the task.

With 32 bands of 4, a pair at the threshold of 0.75 misses every bucket once in
200,000 times, and its signatures agree too little once in 32,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.llm.tables import staged
from aforo.llm.words import mix, shingle_sets, slices
from aforo.operators.graph import star_components

MINIMA = 128
BAND_ROWS = 4
BANDS = MINIMA // BAND_ROWS
PERCENT = 75
LEAST_AGREEING = 76  # minima of 128: four standard deviations below a similarity of 0.75
BUCKET_BLOCK = 1000
LARGE_BUCKET = 32

_DRAW = np.random.default_rng(20240701)
_FACTORS = _DRAW.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _DRAW.integers(0, 2**63, MINIMA, dtype=np.uint64)


def _sketch_texts(text: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in slices(text):
        sets, at = shingle_sets(data, offsets)
        size = np.diff(at)
        full = np.flatnonzero(size)
        minima = np.zeros((len(size), MINIMA), np.uint32)
        sums = np.zeros((2, len(size)), np.uint64)
        if len(full):
            for k in range(MINIMA):
                least = np.minimum.reduceat(sets * _FACTORS[k] + _OFFSETS[k], at[full])
                minima[full, k] = least >> np.uint64(32)
            sums[0, full] = np.add.reduceat(sets, at[full])
            sums[1, full] = np.add.reduceat(mix(sets + _OFFSETS[0]), at[full])
        bands = minima.reshape(len(size), -1, BAND_ROWS).astype(np.uint64)
        key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
        for j in range(BAND_ROWS):
            key = mix(key * _FACTORS[0] + bands[:, :, j])
        key = (key & ~np.uint64(BANDS - 1)) | np.arange(BANDS, dtype=np.uint64)  # the lowest bits name the band
        parts.append((size, sums, minima.astype(np.uint8), key))
    n = len(text)
    size = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, np.int64)
    sums = np.concatenate([p[1] for p in parts], axis=1) if parts else np.empty((2, 0), np.uint64)
    signature = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(MINIMA), n, [None, pa.py_buffer(b"".join(p[2].tobytes() for p in parts))]
    )
    keys = np.concatenate([p[3].ravel() for p in parts]) if parts else np.empty(0, np.uint64)
    return pa.StructArray.from_arrays(
        [
            pa.array(size),
            pa.array(sums[0].view(np.int64)),
            pa.array(sums[1].view(np.int64)),
            signature.cast(pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64))),
        ],
        ["n", "set_a", "set_b", "signature", "buckets"],
    )


def _sets_of_texts(text: pa.Array) -> pa.Array:
    out = []
    for data, offsets in slices(text):
        sets, at = shingle_sets(data, offsets)
        out += [sets[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return pa.array(out, pa.binary())


def _compare_signatures(a: pa.Array, b: pa.Array) -> pa.Array:
    rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, MINIMA) for x in (a, b)]
    return pa.array((rows[0] == rows[1]).sum(axis=1) >= LEAST_AGREEING)


def _compare_sets(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        both = np.sort(np.concatenate((x, y)))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= PERCENT * (len(both) - shared))
    return pa.array(out, pa.bool_())


def _sketch(text: Column) -> Column:
    kind = "struct<n:bigint,set_a:bigint,set_b:bigint,signature:binary,buckets:array<bigint>>"
    return F.arrow_udf(_sketch_texts, kind)(text)


def _full_set(text: Column) -> Column:
    return F.arrow_udf(_sets_of_texts, "binary")(text)


def _signatures_agree(a: str, b: str) -> Column:
    return F.arrow_udf(_compare_signatures, "boolean")(a, b)


def _sets_agree(a: str, b: str) -> Column:
    return F.arrow_udf(_compare_sets, "boolean")(a, b)


def _joined(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (low, high) with ``value`` of both documents as columns a and b."""
    for end, name in (("high", "b"), ("low", "a")):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(value).alias(name)), end)
    return pairs


def _linked(sets: list[bytes], i: int, others: np.ndarray) -> np.ndarray:
    """Those of ``others`` whose full sets reach the threshold with that of ``i``."""
    own = np.frombuffer(sets[i], np.uint64)
    theirs = [np.frombuffer(sets[j], np.uint64) for j in others.tolist()]
    size = np.array([len(x) for x in theirs])
    every = np.concatenate(theirs)
    there = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    shared = np.add.reduceat(there, np.cumsum(size) - size, dtype=np.int64)
    return others[100 * shared >= PERCENT * (len(own) + size - shared)]


def _pairs_across_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs (low, high) of different groups that may be links, from rows sorted by part of a bucket.

    A pair is compared in the first bucket that it shares; ``earlier`` holds a document's buckets of the bands
    before. In large buckets full sets are compared too, and one link from a document to another group is enough.
    """
    part = ["bucket", "outer_block", "inner_block"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        edges = np.flatnonzero((rows[part].to_numpy()[1:] != rows[part].to_numpy()[:-1]).any(axis=1)) + 1
        ids, groups, outer = rows["id"].to_numpy(), rows["group_id"].to_numpy(), rows["outer"].to_numpy()
        sets = rows["full_set"].tolist()
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, MINIMA)
        earlier = rows["earlier"].tolist()
        found = [np.empty((2, 0), np.int64)]
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
            inner = a + np.flatnonzero(~outer[a:b])
            before = np.stack(earlier[a:b])
            for i in a + np.flatnonzero(outer[a:b]):
                others = inner[groups[inner] != groups[i]]
                alike = others[(signatures[others] == signatures[i]).sum(axis=1) >= LEAST_AGREEING]
                alike = alike[~(before[alike - a] == before[i - a]).any(axis=1)]
                if len(alike) and sets[i] is not None:
                    alike = _linked(sets, i, alike)
                    alike = alike[np.unique(groups[alike], return_index=True)[1]]
                found.append(np.stack((np.minimum(ids[i], ids[alike]), np.maximum(ids[i], ids[alike]))))
        low, high = np.unique(np.concatenate(found, axis=1), axis=1)
        return pd.DataFrame({"low": low, "high": high})

    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat((held, batch), ignore_index=True)
        last = (held[part] == held[part].iloc[-1]).all(axis=1).to_numpy()
        if not last.all():
            yield compare(held[~last].reset_index(drop=True))
            held = held[last].reset_index(drop=True)
    if held is not None:
        yield compare(held)


def _left_to_compare(shared: DataFrame, sketches: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidate pairs (low, high) across the groups found so far, from buckets of three or more documents."""
    placed = shared.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "group_id", F.coalesce("group_id", "id")
    )
    held = placed.groupBy("bucket", "group_id").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = (
        held.groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("group_id", F.struct("n", "group_id")).alias("main"))
        .filter((F.col("n") > 2) & (F.col("n") > F.col("most")))
        .select(
            "bucket",
            "main",
            (F.col("n") > LARGE_BUCKET).alias("large"),
            F.ceil(F.col("n") / BUCKET_BLOCK).cast("int").alias("inner_blocks"),
            F.ceil((F.col("n") - F.col("most")) / BUCKET_BLOCK).cast("int").alias("outer_blocks"),
        )
    )
    rows = placed.join(open_buckets, "bucket").join(sketches.select("id", "signature", "buckets"), "id")
    rows = rows.withColumn("earlier", F.slice("buckets", F.lit(1), F.col("bucket").bitwiseAND(BANDS - 1).cast("int")))
    rows = rows.filter("large").join(sets, "id").unionByName(
        rows.filter("NOT large").withColumn("full_set", F.lit(None).cast("binary"))
    )
    block = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inner = rows.withColumn("outer", F.lit(False)).withColumn("inner_block", F.pmod(block, "inner_blocks").cast("int"))
    outer = rows.filter(F.col("group_id") != F.col("main")).withColumn("outer", F.lit(True))
    outer = outer.withColumn("outer_block", F.pmod(block, "outer_blocks").cast("int"))
    columns = ["bucket", "outer_block", "inner_block", "outer", "id", "group_id", "signature", "earlier", "full_set"]
    dealt = inner.withColumn("outer_block", every("outer_blocks")).select(columns).unionByName(
        outer.withColumn("inner_block", every("inner_blocks")).select(columns)
    )
    part = columns[:3]
    return dealt.repartition(*part).sortWithinPartitions(*part).mapInPandas(
        _pairs_across_groups, "low bigint, high bigint"
    ).distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word sets have a similarity of 0.75 or more, directly or in a chain.

    ``key`` is a whole number. Returns one row per row of ``docs``: the key, ``n_shingles`` (size of
    its set), ``component_id`` (smallest key of its group) and ``kept`` (it is that document). A null
    or blank text has an empty set and is a group of its own. Repeated keys keep their rows.
    """
    found = docs.select(F.col(key).alias("id"), _sketch(F.col(text)).alias("s"))
    sketches = staged(found.select("id", "s.*"), "sketches")
    same = ["n", "set_a", "set_b"]
    classes = staged(sketches.filter("n > 0").groupBy(*same).agg(F.min("id").alias("id")), "classes")
    firsts = sketches.join(classes, ["id", *same], "left_semi")

    banded = firsts.select("id", F.explode("buckets").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("top"))
    shared = staged(banded.join(leaders.filter("leader < top").drop("top"), "bucket"), "buckets")

    near_leader = shared.filter("leader < id").select(F.col("leader").alias("low"), F.col("id").alias("high")).distinct()
    alike = staged(
        _joined(near_leader, firsts, "signature").filter(_signatures_agree("a", "b")).select("low", "high"), "pairs"
    )
    larger = shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 2")
    needed = (
        alike.select(F.explode(F.array("low", "high")).alias("id"))
        .unionByName(shared.join(larger, "bucket").select("id"))
        .distinct()
    )
    chosen = docs.select(F.col(key).alias("id"), text).join(needed, "id", "left_semi")
    sets = staged(chosen.select("id", _full_set(F.col(text)).alias("full_set")), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _joined(pairs, sets, "full_set").filter(_sets_agree("a", "b")).select("low", "high")

    links = staged(confirmed(alike), "links")
    groups = star_components(links)
    rest = _left_to_compare(shared, firsts, sets, groups).join(alike, ["low", "high"], "left_anti")
    groups = star_components(links.unionByName(confirmed(staged(rest, "pairs"))))

    labels = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("group_id", "id").alias("group_id")
    )
    component = F.coalesce("group_id", "id")
    return sketches.select("id", *same).join(labels, same, "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
