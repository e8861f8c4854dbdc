"""Vector codes against plain rounds over all vectors and entries."""

import math
import random

import numpy as np

from aforo.llm import vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Nearest entries and means worked out with Python's whole numbers; rows are (key, vector)."""
    kept = [(k, [math.floor(4096 * x) for x in v]) for k, v in sorted(rows, key=lambda r: r[0])]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in cut:
                held[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else entry for h, entry in zip(held, book)]
    found = {}
    for (k, _), v in zip(kept, cut):
        best = [nearest(v[p], books[p]) for p in range(parts)]
        found[k] = ([i for _, i in best], sum(d for d, _ in best))
    return found, books


def test_codes_equal_plain_rounds(spark):
    """Made up for the test: clusters, many equal vectors, ties, and vectors that cannot be coded."""
    draw = random.Random(4)
    centres = [[draw.uniform(-1, 1) for _ in range(16)] for _ in range(6)]
    rows = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(500)] + [centres[0]] * 250
    rows += [[float(draw.randint(-1, 1)) for _ in range(16)] for _ in range(60)]
    draw.shuffle(rows)
    keyed = [(3 * i + 1, v, "x") for i, v in enumerate(rows)]
    bad = [None, [], [0.5] * 15 + [None], [0.5] * 15 + [float("nan")], [float("inf")] + [0.5] * 15, [0.5] * 8]
    table = spark.createDataFrame(keyed + [(3 * i + 2, v, "y") for i, v in enumerate(bad)], "vec_id long, embedding array<double>, code string")
    found, books = vector_codes.encode(table.repartition(5))
    expected, expected_books = plain_codes([r[:2] for r in keyed])
    assert found.columns == ["vec_id", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == expected
    assert books.tolist() == expected_books


def test_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, books = vector_codes.encode(spark.createDataFrame([(1, [1.0] * 8), (1, [1.0] * 8), (None, [0.0] * 8)], schema))
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found.collect()) == [(0, [2] * 8, 0), (1, [0] * 8, 0), (1, [0] * 8, 0)]
    found, books = vector_codes.encode(spark.createDataFrame([(1, None)], schema))
    assert found.count() == 0 and books.size == 0


def test_curve_visits_neighbours():
    """Consecutive places on the curve differ by one step along one axis, and every cell is visited."""
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.indices((1 << bits,) * axes).reshape(axes, -1).T
        keys = vector_codes.curve_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0))
        assert (steps.sum(axis=1) == 1).all()
