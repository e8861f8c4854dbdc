"""Toxic spans by a linear-chain conditional random field.

Each word is tagged toxic or not, given its own features (the word and two of its
prefixes) and its neighbours' tags along the line it stands in. Only documents
carry labels, so words of toxic documents are labelled from a sample: a word is
toxic where one of its features stands in toxic documents far more often than in
others. The field learns feature and transition weights from these words by
forward-backward. A document's score comes from the marginals of all its words:
their sum, the expected number of toxic words, weighed against the text's length as labelled documents teach.

Training is bounded: ``SAMPLE_TEXTS`` texts per label of up to ``SAMPLE_CHARS``
characters, ``FIELD_TEXTS`` of them for the field. Of a longer text, ``SNIPPET_CHARS``
characters from any part of it are read. Scoring reads whole texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.llm.words import find_words, hash_spans, mix, slices

SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 20_000
SNIPPET_CHARS = 5_000
FIELD_TEXTS = 700
PREFIX_BYTES = (5, 7)
MARKER_EVIDENCE = 14.0  # log-likelihood ratio of a feature that marks toxic documents
CHAIN_WORDS = 256
STEPS = 60
JOINED = (1, 10, 100)
KIND = "struct<score:double,spans:array<struct<start:int,end:int>>>"

_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[65:91] = _LETTERS[128:] = True


class Field(NamedTuple):
    """Hashes of features in order and their weights; bias; weights of the tag pairs (other, toxic), (toxic, other),
    (toxic, toxic); and the calibration's weights of the evidence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: np.ndarray


def _read(data: np.ndarray, offsets: np.ndarray):
    """Words (start, end), their features (a row for each kind), and the chains: first word and length."""
    start, end = find_words(data, offsets, _LETTERS)
    rows = [hash_spans(data, start, end)]
    for size in PREFIX_BYTES:
        rows.append(hash_spans(data, start, np.minimum(end, start + size)) ^ np.uint64(size))
    breaks = np.union1d(np.flatnonzero(data == 10), offsets)
    line = np.searchsorted(breaks, start, "right")
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else line
    size = np.diff(np.append(first, len(line)))
    parts = -(-size // CHAIN_WORDS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + part * CHAIN_WORDS
    return start, end, np.stack(rows), begin, np.minimum(np.repeat(first + size, parts) - begin, CHAIN_WORDS)


def marginals(energy: np.ndarray, begin: np.ndarray, size: np.ndarray, moves: np.ndarray):
    """Chance of each word to be toxic, from forward and backward messages as ratios toxic : other.

    ``energy`` is each word's log ratio by its features. Also returns the forward ratio before each
    word (0 at a chain's first) and the backward one.
    """
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    steps = int(size[0]) if len(size) else 0
    alive = np.searchsorted(-size, -np.arange(1, steps + 1), "right")
    own = np.exp(np.clip(energy, -30, 30))
    enter, leave, stay = np.exp(moves)
    before, forward, backward = (np.ones(len(energy)) for _ in range(3))
    ratio = np.zeros(len(size))
    for t in range(steps):
        at = begin[: alive[t]] + t
        last = ratio[: alive[t]]
        before[at] = last
        ratio[: alive[t]] = forward[at] = own[at] * (enter + last * stay) / (1 + last * leave)
    ratio = np.ones(len(size))
    for t in range(steps - 1, 0, -1):
        at = begin[: alive[t]] + t
        ahead = own[at] * ratio[: alive[t]]
        ratio[: alive[t]] = backward[at - 1] = (leave + ahead * stay) / (1 + ahead * enter)
        if t > 1 and alive[t - 1] > alive[t]:
            ratio[alive[t] : alive[t - 1]] = 1.0
    odds = forward * backward
    return odds / (1 + odds), before, backward


def _weights(field: Field, features: np.ndarray) -> np.ndarray:
    """Sum of each word's feature weights."""
    total = np.full(features.shape[1], field.bias)
    if len(field.features):
        for row in features:
            at = np.minimum(np.searchsorted(field.features, row), len(field.features) - 1)
            total += np.where(field.features[at] == row, field.weights[at], 0.0)
    return total


def _markers(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that stand in toxic documents far more often than others do.

    An occurrence counts once for each word before it, so a passage that many documents copy counts once.
    """
    before = mix(np.concatenate((features[0][:1], features[0][:-1])))
    firsts = np.zeros(features.shape, bool)
    for row, first in zip(features, firsts):
        first[np.unique(mix(row ^ before), return_index=True)[1]] = True
    base = (firsts & toxic).sum() / firsts.sum()
    markers = []
    for row, first in zip(features, firsts):
        names, where, seen = np.unique(row[first], return_inverse=True, return_counts=True)
        bad = np.bincount(where, toxic[first], len(names))
        share = np.clip(bad / seen, 1e-9, 1 - 1e-9)
        evidence = 2 * (bad * np.log(share / base) + (seen - bad) * np.log((1 - share) / (1 - base)))
        markers.append(names[(evidence > MARKER_EVIDENCE) & (share > (1 + base) / 2)])
    return np.concatenate(markers)


def _fit_field(features, begin, size, labels) -> Field:
    names, where, seen = np.unique(features, return_inverse=True, return_counts=True)
    where = where.reshape(features.shape)
    kept = seen >= 3
    parameters = np.zeros(len(names) + 4)
    parameters[-4] = -4.0
    speed, moment = np.zeros_like(parameters), np.zeros_like(parameters)
    follows = np.ones(labels.shape, bool)
    follows[begin] = False
    prior = np.concatenate(([0], labels[:-1])) * follows
    pairs = np.array([((1 - prior) * labels)[follows].sum(), (prior * (1 - labels))[follows].sum(), (prior * labels).sum()])
    for step in range(1, STEPS + 1):
        weights, bias, moves = parameters[:-4], parameters[-4], parameters[-3:]
        energy = weights[where].sum(axis=0) + bias
        chance, before, backward = marginals(energy, begin, size, moves)
        error = labels - chance
        enter, leave, stay = np.exp(moves)
        ahead = np.exp(np.clip(energy, -30, 30)) * backward
        joint = np.stack((enter * ahead, before * leave, before * stay * ahead))[:, follows]
        expected = (joint / (1 + joint.sum(axis=0))).sum(axis=1)
        slope = np.zeros_like(parameters)
        for row in where:
            slope[:-4] += np.bincount(row, error, len(names))
        slope[:-4] = slope[:-4] * kept - 0.05 * weights
        slope[-4] = error.sum()
        slope[-3:] = pairs - expected - 0.05 * moves
        speed = 0.9 * speed + 0.1 * slope
        moment = 0.99 * moment + 0.01 * slope**2
        parameters += 0.3 * speed / (1 - 0.9**step) / (np.sqrt(moment / (1 - 0.99**step)) + 1e-6)
    weights = parameters[:-4]
    used = np.abs(weights) > 0.05
    return Field(names[used], weights[used], float(parameters[-4]), parameters[-3:].copy(), np.zeros(3))


def _evidence(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a score weighs, a row for each: a constant, the expected number of toxic words, and the text's length.

    A toxic word or two, or some hundred words more or less, change little.
    """
    return np.stack((np.ones(len(words)), np.log(toxic_words + 2.0), np.log(words + 1000.0)))


def _calibrate(toxic_words: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the evidence, for texts of all lengths.

    Long texts are rare, so ones as long as ``JOINED`` sampled texts are made up from sums: clean texts joined stay
    clean, and one toxic text makes the whole toxic. Each length counts alike.
    """
    counts = np.stack((toxic_words, words))
    clean, marked = counts[:, toxic == 0], counts[:, toxic == 1]
    parts, labels, weights = [], [], []
    for size in JOINED:
        groups = clean.shape[1] // size
        if groups:
            joined = clean[:, : groups * size].reshape(2, groups, size)
            parts += [joined.sum(axis=2), marked + joined[:, np.arange(marked.shape[1]) % groups, 1:].sum(axis=2)]
            labels += [np.zeros(groups), np.ones(marked.shape[1])]
            weights += [np.full(groups, float(size)), np.ones(marked.shape[1])]
    x, y, weight = _evidence(*np.concatenate(parts, axis=1)), np.concatenate(labels), np.concatenate(weights)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        hessian = (x * (weight * p * (1 - p))) @ x.T + 1e-2 * np.eye(3)
        w += np.linalg.solve(hessian, x @ (weight * (y - p)) - 1e-2 * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Field:
    """Fit on a sample of the ``docs`` that ``labels`` names. Documents without text or label are ignored, and without
    both labels there is nothing to learn. Keys and labels choose the sample, so only its texts leave their tasks."""
    readable = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("toxic"))
    usable = readable.select("key").join(marked, "key")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Field(np.empty(0, np.uint64), np.empty(0), -10.0, np.zeros(3), np.array([0.0, 1.0, 0.0]))
    # Hashes thin out each label to a few times the sample, so no task ranks a whole label.
    share = F.when(F.col("toxic") == 1, counts[1]).otherwise(counts[0])
    near = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) * share < F.lit(2 * SAMPLE_TEXTS << 30)
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("key"), "key")
    chosen = usable.filter(near).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE_TEXTS)
    start = F.pmod(F.xxhash64("key"), F.char_length("text") - SNIPPET_CHARS + 1).cast("int") + 1
    snippet = F.when(F.char_length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.substring(F.col("text"), start, F.lit(SNIPPET_CHARS)))
    texts = readable.select("key", F.lower(snippet).alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").orderBy("n", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy().astype(float)

    parts, ends, docs_read = [], [0], 0
    for data, offsets in slices(pa.array(rows.pop("text"), pa.large_string())):
        start, _, features, begin, size = _read(data, offsets)
        doc = (np.searchsorted(offsets, start, "right") - 1 + docs_read).astype(np.int32)
        parts.append((features, doc, begin + ends[-1], size))
        docs_read += len(offsets) - 1
        ends.append(ends[-1] + len(start))
    features, doc, begin, size = (np.concatenate(column, axis=-1) for column in zip(*parts))
    del parts
    markers = _markers(features, toxic[doc] == 1)
    few = int(np.searchsorted(doc, 2 * FIELD_TEXTS))
    labelled = (np.isin(features[:, :few], markers).any(axis=0) & (toxic[doc[:few]] == 1)).astype(float)
    chains = begin < few
    field = _fit_field(features[:, :few], begin[chains], size[chains], labelled)

    toxic_words = np.zeros(len(toxic))
    for a, b in zip(ends, ends[1:]):
        own = slice(*np.searchsorted(begin, (a, b)))
        chance, _, _ = marginals(_weights(field, features[:, a:b]), begin[own] - a, size[own], field.moves)
        toxic_words += np.bincount(doc[a:b], chance, len(toxic))
    scale = _calibrate(toxic_words, np.bincount(doc, minlength=len(toxic)), toxic)
    scale[0] += np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return field._replace(scale=scale)


def score(text: Column, field: Field) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``: first and past-the-last character of each run of toxic words.

    Null and empty texts score like any text without toxic words. Offsets count characters of the text in lower case.
    """

    def judge(column: pa.Array) -> pa.Array:
        scores, spans = [], []
        for data, offsets in slices(column):
            start, end, features, begin, size = _read(data, offsets)
            chance, _, _ = marginals(_weights(field, features), begin, size, field.moves)
            doc = np.searchsorted(offsets, start, "right") - 1
            evidence = _evidence(np.bincount(doc, chance, len(offsets) - 1), np.bincount(doc, minlength=len(offsets) - 1))
            scores.append(1 / (1 + np.exp(-np.clip(field.scale @ evidence, -500, 500))))
            found: list[list[dict[str, int]]] = [[] for _ in scores[-1]]
            last = -2
            for i in np.flatnonzero(chance >= 0.5).tolist():
                own, at = found[doc[i]], offsets[doc[i]]
                if own and last == i - 1:
                    own[-1]["end"] += len(data[end[i - 1] : end[i]].tobytes().decode())
                else:
                    a = len(data[at : start[i]].tobytes().decode())
                    own.append({"start": a, "end": a + len(data[start[i] : end[i]].tobytes().decode())})
                last = i
            spans += found
        place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        values = pa.array(np.concatenate(scores) if scores else [], pa.float64())
        return pa.StructArray.from_arrays([values, pa.array(spans, pa.list_(place))], ["score", "spans"])

    return F.arrow_udf(judge, KIND)(F.lower(text))
