"""Token ids of whole texts, and back.

Texts up to ``LONG_TEXT`` characters are encoded where they are. A longer one may
have no white space to cut at, so it is halved until its parts are short enough,
whatever stands at the cuts. The parts are encoded in parallel tasks and joined
pairwise up the tree: around each join a window is encoded again, and grows until
it holds tokens that the left side and the right side also have at the same place.
Up to the first such token the left side's ids are right, from the last one on the
right side's are, and between them the window's are.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from aforo.llm.tokens import WordLevel, word_level

LONG_TEXT = 1 << 16
FIRST_REACH = 32
FILE = "word_bpe_49k.json"
_SPECIAL = re.compile(r"(<\|(?:start|end)oftext\|>)")


def _tokenizer(folder: str | None) -> WordLevel:
    return word_level(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))


class Tokens(NamedTuple):
    """Ids with the first and last character of each in the text."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def part(self, a: int, b: int) -> Tokens:
        return Tokens(*(x[a:b] for x in self))


def encode_part(model: WordLevel, text: str, at: int = 0) -> Tokens:
    """Tokens of ``text``, which begins at character ``at`` of a longer one."""
    found = model.tokenizer.encode(text, add_special_tokens=False)
    places = np.array(found.offsets, np.int64).reshape(-1, 2) + at
    return Tokens(np.array(found.ids, np.int64), places[:, 0], places[:, 1])


def _common(a: Tokens, b: Tokens) -> list[tuple[int, int]]:
    """Indices of the tokens that two encodings share with the token after them, at the same place.

    The last token of either may carry a word end that the whole text lacks, so it does not count.
    """
    where = {t: i for i, t in enumerate(zip(*(x[:-1].tolist() for x in a)))}
    both = [(where[t], j) for j, t in enumerate(zip(*(x[:-1].tolist() for x in b))) if t in where]
    pairs = set(both)
    return [(i, j) for i, j in both if (i + 1, j + 1) in pairs]


def join(model: WordLevel, text: str, left: Tokens, right: Tokens, begin: int, cut: int, end: int) -> Tokens:
    """Tokens of text[begin:end] from those of text[begin:cut] and text[cut:end]."""
    reach = FIRST_REACH
    while True:
        i = int(np.searchsorted(left.start, cut - reach))
        a = int(left.start[i]) if cut - reach > begin and i < len(left.ids) else begin
        j = int(np.searchsorted(right.end, cut + reach))
        b = int(right.end[j]) if cut + reach < end and j < len(right.ids) else end
        window = encode_part(model, text[a:b], a)
        first = [(0, 0)] if a == begin else _common(left, window)[:1]
        last = [(len(right.ids), len(window.ids))] if b == end else _common(right, window)[-1:]
        if first and last and first[0][1] <= last[0][1]:
            (i, p), (j, q) = first[0], last[0]
            parts = left.part(0, i), window.part(p, q), right.part(j, len(right.ids))
            return Tokens(*map(np.concatenate, zip(*parts)))
        reach *= 2


def halves(text: str) -> list[str]:
    """``text`` in composed form, halved until no part is longer than ``LONG_TEXT``.

    An accent after a special token does not join it, so what stands between such tokens is composed by itself.
    """
    text = "".join(NFC().normalize_str(part) for part in _SPECIAL.split(text))
    parts = 1
    while len(text) > parts * LONG_TEXT:
        parts *= 2
    return [text[len(text) * k // parts : len(text) * (k + 1) // parts] for k in range(parts)]


def join_all(model: WordLevel, parts: list[tuple[str, Tokens]]) -> np.ndarray:
    """Ids of a text from its parts and their tokens, each counted from its part's beginning."""
    text = "".join(part for part, _ in parts)
    row, at = [], 0
    for part, tokens in parts:
        row.append((at, at + len(part), Tokens(tokens.ids, tokens.start + at, tokens.end + at)))
        at += len(part)
    while len(row) > 1:
        pairs = zip(row[::2], row[1::2])
        row = [(a, c, join(model, text, x, y, a, b, c)) for (a, b, x), (_, c, y) in pairs] + row[len(row) & ~1 :]
    return row[0][2].ids


def _encode_here(text: Column, folder: str | None) -> Column:
    def encode(column: pa.Array) -> pa.Array:
        parts = list(_tokenizer(folder).encode(column))
        ids = np.concatenate([p[0] for p in parts] or [np.empty(0, np.uint32)]).astype(np.int32)
        sizes = np.concatenate([np.diff(p[1]) for p in parts] or [np.empty(0, np.int64)])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(ids))

    return F.arrow_udf(encode, "array<int>")(text)


def _encode_long(texts: DataFrame, folder: str | None) -> DataFrame:
    """Ids of long texts (columns digest, text), each part encoded by a task of its own."""

    def cut(column: pa.Array) -> pa.Array:
        return pa.array([halves(text) for text in column.to_pylist()], pa.list_(pa.string()))

    def encode(column: pa.Array) -> pa.Array:
        return pa.array(
            [np.stack(encode_part(_tokenizer(folder), text)).tobytes() for text in column.to_pylist()], pa.binary()
        )

    def tree(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("pos")
        tokens = [Tokens(*np.frombuffer(x, np.int64).reshape(3, -1)) for x in parts["tokens"]]
        ids = join_all(_tokenizer(folder), list(zip(parts["part"], tokens)))
        return pd.DataFrame({"digest": parts["digest"].iloc[:1], "ids": [ids.astype(np.int32)]})

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number keeps small tasks apart
    return (
        texts.select("digest", F.posexplode(F.arrow_udf(cut, "array<string>")("text")).alias("pos", "part"))
        .repartition(tasks, "digest", "pos")
        .withColumn("tokens", F.arrow_udf(encode, "binary")("part"))
        .groupBy("digest")
        .applyInPandas(tree, "digest string, ids array<int>")
    )


def encode(docs: DataFrame, folder: str | None = None, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids without added special tokens; null or blank text has none.

    ``folder`` holds the tokenizer's file; by default the environment variable TOKENIZER_DIR names it
    in every Python process. A column named ``ids`` is replaced. Rows may repeat.
    """
    rest = [c for c in docs.columns if c not in (text, "ids")]
    is_long = F.coalesce(F.char_length(text) > LONG_TEXT, F.lit(False))
    short = docs.filter(~is_long).select(*rest, _encode_here(F.col(text), folder).alias("ids"))
    own = F.struct(*rest) if rest else F.lit(None)  # so that no column's name meets those used here
    long = docs.filter(is_long).select(own.alias("own"), F.sha2(text, 256).alias("digest"), F.col(text).alias("text"))
    found = _encode_long(long.select("digest", "text").dropDuplicates(["digest"]), folder)
    back = [F.col("own").getField(name).alias(name) for name in rest]
    return short.unionByName(long.drop("text").join(found, "digest").select(*back, "ids"))


def decode(ids: Column, folder: str | None = None) -> Column:
    """Text of token ids, special tokens included: tokens joined by one space, as this tokenizer has no decoder of its own."""
    names = F.split(F.lit("\n".join(_tokenizer(folder).names)), "\n")  # no token holds white space
    return F.array_join(F.transform(ids, lambda i: F.get(names, i)), " ")
