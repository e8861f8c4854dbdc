"""Hard negatives for contrastive training, by the threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it; a hard
negative is a row of another label that scores a little below a positive. Scores are inner
products of whole numbers, so ties and thresholds are exact.

Candidates are searched in blocks. A block keeps one list of its rows per dimension, sorted by
that component. For an anchor, the lists are read from the end that its component's sign
favours, and every row met is scored in full. The products of the anchor with the values
reached in the lists add up to a threshold that no row still unseen can exceed. The search of
a block stops once the threshold lies strictly below what each of the anchor's windows still
takes: its k-th best score so far, or its lower bound while it holds fewer.

Every anchor is compared with all rows. Anchors are taken ``ANCHORS_AT_ONCE`` at a time, a few
megabytes that travel to all tasks; each task reads its candidates in place and returns at most
k rows per anchor and window. Where no dimension stands out, as in evenly spread vectors, most
rows of a block are scored, so the work grows with anchors times rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.llm.tables import staged
from aforo.llm.vectors import is_complete, whole_numbers
from aforo.session import scratch_path

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
ANCHORS_AT_ONCE = 1 << 15
BLOCK = 4096
DEPTHS = (0, 16, 128)  # rows read from each list between two looks at the threshold


@dataclass
class Anchors:
    """Anchors of one pass, and per anchor the score windows (lowest, highest) that take rows."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The best rows of every window so far: higher scores first, ties by smaller id."""

    def __init__(self, anchors: Anchors, k: int):
        self.anchors = anchors
        self.scores = np.repeat((anchors.low - 1)[:, :, None], k, axis=2)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def needed(self, a: int) -> int:
        """The lowest score that a row needs to enter any window of anchor ``a``."""
        open_windows = self.anchors.low[a] <= self.anchors.high[a]
        return np.maximum(self.scores[a, :, -1], self.anchors.low[a])[open_windows].min(initial=np.iinfo(np.int64).max)

    def add(self, a: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.anchors.low[a], self.anchors.high[a])):
            inside = (scores >= max(low, self.scores[a, w, -1])) & (scores <= high)
            if inside.any():
                every = np.concatenate((self.scores[a, w], scores[inside]))
                names = np.concatenate((self.ids[a, w], ids[inside]))
                first = np.lexsort((names, -every))[: self.scores.shape[2]]
                self.scores[a, w], self.ids[a, w] = every[first], names[first]


def _search_block(ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, best: Best, same_label: bool) -> None:
    anchors = best.anchors
    order = np.argsort(numbers, axis=0, kind="stable").T
    lists = np.stack((order, order[:, ::-1]))  # per dimension: ascending, descending
    depths = [d for d in DEPTHS if d < len(ids)]
    reached = np.stack([np.take_along_axis(numbers.T, side[:, depths], axis=1) for side in lists])
    rising = anchors.numbers > 0
    thresholds = np.where(rising, anchors.numbers, 0) @ reached[1] + np.where(rising, 0, anchors.numbers) @ reached[0]
    dimensions = np.arange(numbers.shape[1])
    for a in range(len(anchors.ids)):
        seen = np.zeros(len(ids), bool)
        for step, depth in enumerate(depths):
            if thresholds[a, step] < best.needed(a):
                break
            met = ~seen
            if step + 1 < len(depths):
                met[:] = False
                met[lists[rising[a].astype(int), dimensions, depth : depths[step + 1]]] = True
                met &= ~seen
            seen |= met
            wanted = np.flatnonzero(met & ((labels == anchors.labels[a]) == same_label) & (ids != anchors.ids[a]))
            best.add(a, numbers[wanted] @ anchors.numbers[a], ids[wanted])


def _search(anchors: Anchors, k: int, same_label: bool) -> Callable:
    """Search a task's rows: (anchor, window, id, score) of the best k per anchor and window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                numbers = block["numbers"].flatten().to_numpy().reshape(block.num_rows, -1).astype(np.int64)
                _search_block(block["id"].to_numpy(), block["label"].to_numpy(), numbers, best, same_label)
        a, w, place = np.nonzero(best.scores >= anchors.low[:, :, None])
        yield pa.record_batch(
            {
                "anchor_id": pa.array(anchors.ids[a]),
                "window": pa.array(w.astype(np.int32)),
                "id": pa.array(best.ids[a, w, place]),
                "score": pa.array(best.scores[a, w, place]),
            }
        )

    return search


def _best_rows(rows: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """The best k rows of every window, over all tasks, with their ``rank``."""
    found = rows.mapInArrow(_search(anchors, k, same_label), "anchor_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _with_windows(chosen: pd.DataFrame, positives: pd.DataFrame, least_percent: int) -> Anchors:
    """Anchors with a window below each positive's score; places without a positive get an empty window."""
    ids = chosen["id"].to_numpy()
    score = np.full((len(ids), max(1, positives["rank"].max() if len(positives) else 1)), np.iinfo(np.int32).min, np.int64)
    place = np.searchsorted(ids, positives["anchor_id"]), positives["rank"].to_numpy() - 1
    score[place] = positives["score"]
    there = np.zeros(score.shape, bool)
    there[place] = True
    low = np.where(there, -(-least_percent * score // 100), 1)
    return Anchors(ids, chosen["label"].to_numpy(), np.array(chosen["numbers"].tolist(), np.int64), low, np.where(there, score, 0))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``key`` and ``label`` are whole numbers; ``is_anchor`` is a condition on the key. An anchor's
    positives are the ``positives`` best other rows of its label. Its negatives for one of them
    are the ``negatives`` best rows of other labels that score from ``least_percent`` per cent of
    the positive's score up to all of it. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Rows with a null key or label, or a vector that is null, empty or holds a null or non-finite
    component, take no part, nor do vectors that differ in length from the smallest key's. A key
    that comes more than once counts once, with its smallest label and vector.
    """
    whole = vectors.filter(is_complete(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"),
        is_anchor.alias("is_anchor"),
        F.struct(F.col(label).cast("bigint").alias("label"), whole_numbers(F.col(vector), SCALE).alias("numbers")).alias("row"),
    )
    rows = staged(whole.groupBy("id", "is_anchor").agg(F.min("row").alias("row")).select("id", "is_anchor", "row.*"), "candidates")
    size = rows.groupBy(F.size("numbers").alias("size")).agg(F.min("id").alias("id")).orderBy("id").first()
    rows = rows.filter(F.size("numbers") == (size.size if size else 0))
    folder = scratch_path(vectors.sparkSession, "negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    vectors.sparkSession.createDataFrame([], schema).write.parquet(folder)
    last = None
    while True:
        left = rows.filter("is_anchor") if last is None else rows.filter("is_anchor").filter(F.col("id") > last)
        chosen = left.select("id", "label", "numbers").orderBy("id").limit(ANCHORS_AT_ONCE).toPandas()
        if not len(chosen):
            return vectors.sparkSession.read.schema(schema).parquet(folder)
        last = int(chosen["id"].iloc[-1])
        every = np.full((len(chosen), 1), np.iinfo(np.int64).max)
        numbers = np.array(chosen["numbers"].tolist(), np.int64)
        wanted = Anchors(chosen["id"].to_numpy(), chosen["label"].to_numpy(), numbers, 2 - every, every)
        near = _best_rows(rows, wanted, positives, True).select("anchor_id", "rank", "id", "score").toPandas()
        found = _best_rows(rows, _with_windows(chosen, near, least_percent), negatives, False)
        pairs = vectors.sparkSession.createDataFrame(near, "anchor_id bigint, place int, positive_id bigint, positive_score bigint")
        found.join(pairs.withColumn("window", F.col("place") - 1), ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
