"""SimHash groups against fingerprints and links worked out one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from aforo.llm import simhash

WORD = r"[^\x20\x09-\x0D]+"


def expected_print(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [words[k : k + 4] for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints, radius):
    """Smallest position in each one's component, by walking all links."""
    near = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius] for a in prints]
    group = [None] * len(prints)
    for i in range(len(prints)):
        todo = [i] if group[i] is None else []
        while todo:
            at = todo.pop()
            if group[at] is None:
                group[at] = i
                todo += near[at]
    return group


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: nulls, blanks, short texts, exact and near copies, unusual white space."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeÉé", k=draw.randint(1, 9))) for _ in range(200)]
    base = [draw.choice(words) for _ in range(400)]
    rows = [None, "", " \t\n", "One", "ONE", "one two\vthree", "a\x00b c\x85d e f", "x" * 5000]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append(draw.choice([" ", "\n", "  "]).join(copy))
    rows += [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    return rows + rows[:12]


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    found = {r.doc_id: r for r in simhash.group_similar(docs.repartition(5)).collect()}
    prints = [expected_print(t) for t in texts]
    groups = expected_groups(prints, 4)
    assert len(set(groups)) < len(set(prints))  # some different fingerprints are linked
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == groups


def test_tiles_lose_no_link():
    draw = np.random.default_rng(2)
    seeds = draw.integers(0, 2**63, 300, dtype=np.uint64)
    copies = np.concatenate([seeds ^ np.uint64((1 << a) | (1 << b)) for a, b in ((0, 0), (3, 17), (40, 63), (5, 5))])
    prints = np.unique(np.concatenate((copies, draw.integers(0, 2**63, 900, dtype=np.uint64))))
    links = [simhash.link_groups(prints[:700], None), simhash.link_groups(prints[700:], None)]
    links.append(simhash.link_groups(prints[:700], prints[700:]))
    position = {p: i for i, p in enumerate(prints.tolist())}
    parent = np.arange(len(prints))
    for high, low in np.concatenate(links, axis=1).T.tolist():
        a, b = parent[position[high]], parent[position[low]]
        parent[parent == max(a, b)] = min(a, b)
    assert parent.tolist() == expected_groups(prints.tolist(), 4)
    assert max(x.shape[1] for x in links) < len(prints)


def test_null_keys_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (3, "A b c d e"), (None, "f g h i j"), (9, None)]
    found = simhash.group_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect() if r.component_id) == [(0, 3), (3, 3), (7, 3), (9, 9)]
    assert found.filter("component_id IS NULL").count() == 1
    assert simhash.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
