"""Language identification by cross-parsing.

A suffix automaton of labelled text per language recognises every string that
occurs in that text. A new text is parsed against each language's automaton into
the longest phrases that occur there: text in the same language needs few, long
phrases. Phrases per letter, times the bits it takes to point into the labelled
text, estimate the cross entropy; the language with the lowest one wins.

Labelled text is a bounded sample: ``SAMPLE_TEXTS`` snippets of ``SNIPPET_CHARS``
characters per language, so a model is some 100 KB of text and its automaton 2 to 3 MB,
however large the corpus is. Automata are built in one task per language and travel with
the scoring function; a Python worker keeps nothing of them between tasks. Texts are
scored whole: their bytes run through the automata in blocks of ``BLOCK`` symbols,
thousands of blocks at a time, and a phrase ends where a block does.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.llm.words import slices

SAMPLE_TEXTS = 240
SNIPPET_CHARS = 400
MOST_LANGUAGES = 1000  # the most common labels
LEAST_TEXTS = 20  # a label with fewer texts counts only if the most common one has at most RARE times as many
RARE = 1000
BUILDERS = 32
BLOCK = 256
SCORE_LETTERS = 60  # letters that count as evidence in a score, however long the text is
UNKNOWN = "und"

#: Symbol of each byte: 0 for whatever is not a letter, then a-z (A-Z alike), then bytes of other letters.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155
_PADDING = 155


class Automaton(NamedTuple):
    """The suffix automaton of one language's sample, with its real moves only.

    A state is a place in the table: its move by symbol c stands at place + c, if that place's ``owner`` is the
    state. ``target`` holds the next state shifted by two bits, and in these bits the phrases that the move ends.
    A symbol without a move starts a new phrase, as ``restart`` says.
    """

    lang: str
    owner: np.ndarray
    target: np.ndarray
    restart: np.ndarray
    bits: float


Model = tuple[Automaton, ...]


def learn(texts: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Model:
    """Sample labelled text of every language in ``texts`` and build its automaton.

    Rows without text or language are ignored, and so are labels beyond the ``MOST_LANGUAGES`` most common ones, and
    stray ones: those with fewer than ``LEAST_TEXTS`` rows where another has over ``RARE`` times as many. A snippet
    starts at a position that the row's key fixes, so it can come from any part of a text; the same table gives the
    same model. Hashes of the keys thin out common languages before any are ranked, so no task ranks a whole language.
    """
    named = texts.filter(F.col(lang).isNotNull())
    sizes = named.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.orderBy(F.desc("rows"), "lang").limit(MOST_LANGUAGES)
    most = sizes.agg(F.max("rows")).scalar()
    wanted = sizes.filter((F.col("rows") >= LEAST_TEXTS) | (F.col("rows") * RARE >= most))
    order = F.xxhash64(key)
    room = F.greatest(F.char_length(text) - SNIPPET_CHARS, F.lit(1))
    near = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 30)) * F.col("rows") < F.lit(8 * SAMPLE_TEXTS << 30)
    picked = (
        named.withColumnsRenamed({lang: "lang"})
        .join(F.broadcast(wanted), "lang")
        .filter(near & F.col(text).rlike(r"\p{L}"))
        .select(
            "lang",
            order.alias("at"),
            F.lower(F.substring(F.col(text), F.pmod(order, room).cast("int") + 1, F.lit(SNIPPET_CHARS))).alias("snippet"),
        )
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at", "snippet")))
        .filter(F.col("n") <= SAMPLE_TEXTS)
    )
    schema = "lang string, owner binary, target binary, restart binary, bits double"
    built = picked.repartition(BUILDERS, "lang").groupBy("lang").applyInPandas(_build, schema).orderBy("lang").collect()
    return tuple(Automaton(r.lang, *(np.frombuffer(x, np.int32) for x in r[1:4]), r.bits) for r in built)


def _normalise(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with runs of non-letters cut to one, and which bytes were kept."""
    out = _SYMBOL[data]
    keep = out > 0
    keep[1:] |= out[:-1] > 0
    return out[keep], keep


def suffix_moves(symbols: list[int]) -> list[dict[int, int]]:
    """Moves of each state of the suffix automaton of ``symbols``; state 0 is the start."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return moves


def _place_states(moves: list[dict[int, int]]) -> list[int]:
    """A place for each state, all different, such that no two moves meet in one slot; the start's is 0."""
    places = [0] * len(moves)
    slots = 2 * sum(map(len, moves)) + 64 * _SYMBOLS
    taken, named = bytearray(slots), bytearray(slots)
    taken[:_SYMBOLS] = b"\1" * _SYMBOLS
    named[0] = 1
    begin, before = 0, 0
    for state in sorted(range(1, len(moves)), key=lambda s: -len(moves[s])):
        own = list(moves[state]) or [0]
        if len(own) == 1 < before:
            begin = 0  # single moves fill the gaps that the others left
        before = len(own)
        at, tries = taken.find(0, begin), 0
        while at < own[0] or named[at - own[0]] or any(taken[at - own[0] + c] for c in own):
            at = taken.find(0, at + 1)
            tries += 1
        if tries > 4:  # what is free before this place fits little
            begin = at
        places[state] = at - own[0]
        named[at - own[0]] = 1
        for c in own:
            taken[at - own[0] + c] = 1
    return places


def _build(sample: pd.DataFrame) -> pd.DataFrame:
    text = "\n".join(sample.sort_values("n")["snippet"])
    symbols, _ = _normalise(np.frombuffer(text.encode(), np.uint8))
    moves = suffix_moves(symbols.tolist())
    places = _place_states(moves)
    owner = np.full(max(places) + _PADDING + 1, -1, np.int32)
    target = np.zeros(len(owner), np.int32)
    restart = np.full(_PADDING + 1, 2, np.int32)  # a symbol that the language lacks: ends a phrase and is one
    owner[:_SYMBOLS], target[:_SYMBOLS] = 0, 1
    for state, own in enumerate(moves):
        for c, to in own.items():
            owner[places[state] + c], target[places[state] + c] = places[state], places[to] << 2
    for c, to in moves[0].items():
        restart[c] = places[to] << 2 | 1
    restart[_PADDING] = 0
    arrays = {name: [x.tobytes()] for name, x in (("owner", owner), ("target", target), ("restart", restart))}
    return pd.DataFrame({"lang": sample["lang"].iloc[:1].tolist(), **arrays, "bits": [math.log2(len(symbols) + 2)]})


def _entropies(data: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Bits per letter of each text under each language, and the texts' lengths in symbols."""
    symbols, keep = _normalise(data) if len(data) else (data, np.empty(0, bool))
    at = np.concatenate(([0], np.cumsum(keep)))[offsets]
    size = np.diff(at)
    blocks = -(-size // BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    padded = np.full(first[-1] * BLOCK, _PADDING, np.uint8)
    for to, a, b in zip((first[:-1] * BLOCK).tolist(), at[:-1].tolist(), at[1:].tolist()):
        padded[to : to + b - a] = symbols[a:b]
    steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    out = np.zeros((len(model), len(size)))
    owner = np.repeat(np.arange(len(size)), blocks)
    for k, known in enumerate(model):
        state, phrases = np.zeros(first[-1], np.int32), np.zeros(first[-1], np.int32)
        for row in steps:
            slot = state + row
            move = np.where(known.owner.take(slot) == state, known.target.take(slot), known.restart.take(row))
            phrases += move & 3
            state = move >> 2
        out[k] = np.bincount(owner, phrases + 1, len(size)) * known.bits / np.maximum(size, 1)
    return out, size


def predict(text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` and ``certainty`` for a text column.

    ``lang`` is a language of the model, or ``und`` with score 0 where the text is null or
    has no letter. ``certainty`` is the winner's share among all languages, from 0 to 1, on the
    evidence of the whole text; ``score`` is the same as if the text had at most ``SCORE_LETTERS`` letters.
    """
    names = np.array([known.lang for known in model] or [UNKNOWN], dtype=object)

    def judge(column: pa.Array) -> pa.Array:
        langs, scores = [np.empty(0, object)], [np.empty((2, 0))]
        for data, offsets in slices(column):
            bits, size = _entropies(data, offsets, model)
            behind = bits.min(axis=0) - bits
            langs.append(names[bits.argmin(axis=0)])
            scores.append(np.stack([1 / np.exp2(behind * n).sum(axis=0) for n in (np.minimum(size, SCORE_LETTERS), size)]))
        score, certainty = np.concatenate(scores, axis=1)
        columns = [pa.array(np.concatenate(langs), pa.string()), pa.array(score), pa.array(certainty)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "certainty"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
    if not model:
        return unknown
    guess = F.arrow_udf(judge, "struct<lang:string,score:double,certainty:double>")(F.lower(text))
    return F.when(text.isNotNull() & text.rlike(r"\p{L}"), guess).otherwise(unknown)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row (columns of these names are replaced)."""
    guess = predict(F.col(text), model)
    return (
        docs.withColumn("lang_pred", guess)
        .withColumns({"lang_score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
    )
