"""Hard negatives against scoring every pair of rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aforo.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def every_pair(rows):
    """All hard negatives by sorting all rows for every anchor; rows are (key, label, vector)."""
    rows = [(k, label, [math.floor(256 * x) for x in v]) for k, label, v in rows]
    found = set()
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, label) for k, label, v in rows if k != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and 80 * -minus <= -100 * s[0] <= 100 * -minus][:5]
            found |= {(anchor, positive, i + 1, k, -minus, -score) for i, (score, k, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS_AT_ONCE, 7])
def test_negatives_equal_every_pair(spark, monkeypatch, at_once):
    """Made up for the test: clustered and coarse vectors with ties, a label of its own, rows that take no part."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    draw = random.Random(6)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    rows = [(i, draw.randint(0, 3), [x + draw.gauss(0, 0.1) for x in draw.choice(centres)]) for i in range(500)]
    rows += [(i, draw.randint(0, 2), [draw.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)]) for i in range(500, 700)]
    rows.append((700, 99, [0.3] * 6))
    odd = [(710, None, [0.1] * 6), (720, 1, None), (730, 1, [None] * 6), (None, 1, [0.1] * 6), (740, 2, [math.inf] * 6), (750, 2, [0.4])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:40]], SCHEMA).repartition(4)
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == every_pair(rows)


def test_search_stops_early_in_far_blocks():
    """Rows that point away from an anchor are left unread once its windows are full."""
    import numpy as np

    anchors = hard_negatives.Anchors(np.array([0]), np.array([1]), np.array([[9, 9]]), np.array([[-(10**6)]]), np.array([[10**6]]))
    best = hard_negatives.Best(anchors, 2)
    hard_negatives._search_block(np.arange(1, 9), np.ones(8), np.full((8, 2), 50), best, True)
    assert best.ids[0, 0].tolist() == [1, 2] and best.needed(0) == 900

    class Unread(np.ndarray):
        def __matmul__(self, other):
            raise AssertionError("scored a row")

    hard_negatives._search_block(np.arange(9, 17), np.ones(8), np.full((8, 2), 49).view(Unread), best, True)


def test_no_rows_and_no_anchor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(10, 1, [0.5, 0.5], "x"), (11, 2, [0.5, 0.5], "x")], SCHEMA)
    assert hard_negatives.mine(one, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(one, F.lit(False)).count() == 0
