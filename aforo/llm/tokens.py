"""Fast exact encoding with public byte-pair tokenizers.

Both tokenizers split text before they merge, and no token holds the end of one
word and the white space after it. So a text is cut at the end of each word, every
distinct piece is encoded once per Python worker and kept, and a text's ids are
its pieces' ids in a row. Pieces are found, hashed and looked up for a whole batch
of texts at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from aforo.llm.words import find_words, fold_case, hash_spans, slices

KEPT_PIECES = 1 << 19
_FIRST_BITS = 16
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII.
_WIDE_SPACES = tuple(
    c.encode() for c in map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


class _Pieces:
    """Ids of pieces by their hash, in arrays with open addressing; emptied when ``KEPT_PIECES`` are held."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.bits = _FIRST_BITS
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.entry = np.zeros(1 << self.bits, np.int32)
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # entry i is ids[ends[i]:ends[i + 1]]
        self.held = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free slot where it belongs."""
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        look = np.flatnonzero((self.keys[slot] != hashes) & (self.keys[slot] != 0))
        while len(look):
            slot[look] = (slot[look] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[look]]
            look = look[(there != hashes[look]) & (there != 0)]
        return slot

    def _add(self, hashes: np.ndarray, texts: Iterator[str]) -> None:
        encoded = [self.encode(text) for text in texts]
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        ends = self.ends[self.held] + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty(max(len(self.ids), int(ends[-1])), np.uint32)))
        if self.held + len(sizes) >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros(len(self.ends) + len(sizes), np.int64)))
        self.ids[self.ends[self.held] : ends[-1]] = [i for ids in encoded for i in ids]
        self.ends[self.held + 1 : self.held + 1 + len(sizes)] = ends
        number = np.arange(self.held, self.held + len(sizes), dtype=np.int32)
        self.held += len(sizes)
        if 2 * self.held > len(self.keys):
            hashes, number = self._grown(hashes, number)
        self._place(hashes, number)

    def _grown(self, hashes: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Make room so that at most half the slots are used; returns all that has to be placed again."""
        full = self.keys != 0
        hashes, number = np.concatenate((self.keys[full], hashes)), np.concatenate((self.entry[full], number))
        self.bits = max(self.bits, (2 * self.held - 1).bit_length())
        self.keys, self.entry = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        return hashes, number

    def _place(self, hashes: np.ndarray, number: np.ndarray) -> None:
        while len(hashes):
            slot = self._find(hashes)
            _, winner = np.unique(slot, return_index=True)
            self.keys[slot[winner]], self.entry[slot[winner]] = hashes[winner], number[winner]
            left = np.ones(len(hashes), bool)
            left[winner] = False
            hashes, number = hashes[left], number[left]

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray):
        """Ids of all pieces in a row, and how many each has."""
        if self.held > KEPT_PIECES:
            self._clear()
        hashes = np.maximum(hashes, np.uint64(1))
        slot = self._find(hashes)
        new = np.flatnonzero(self.keys[slot] == 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            spans = zip(start[new[at]].tolist(), end[new[at]].tolist())
            self._add(distinct, (raw[a:b].decode() for a, b in spans))
            slot = self._find(hashes)  # known pieces too: the table may have grown
        entry = self.entry[slot]
        first = self.ends[entry]
        sizes = self.ends[entry + 1] - first
        before = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        return self.ids[np.repeat(first - before, sizes) + np.arange(total)], sizes


class WordLevel:
    """The tokenizer of ``word_bpe_49k.json``: lower case, tokens that end a word marked, white space dropped."""

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.pieces = _Pieces(lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids)
        size = self.tokenizer.get_vocab_size()
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a column's texts in a row and the texts' n + 1 offsets, some megabytes of text at a time."""
        for data, offsets in slices(column):
            start, end = find_words(data, offsets)
            hashes = hash_spans(fold_case(data), start, end)
            special = (data[:-1] == ord("<")) & (data[1:] == ord("|"))
            marks = 1 + np.flatnonzero(special | (data[1:] & 0xFE == 0xCC))
            if len(marks):  # special tokens match in their own case only, and accents join "j" but not "J"
                own = np.unique(np.searchsorted(start, marks, "right") - 1)
                hashes[own] = hash_spans(data, start[own], end[own])
            yield _encoded(self.pieces, data, start, end, hashes, offsets)


class ByteLevel:
    """The tokenizer of ``byte_bpe_50k.json``; the same ranks in ``byte_bpe_50k.tiktoken`` encode single words faster."""

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        plain = tiktoken.Encoding("byte_bpe", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

        def encode(text: str) -> list[int]:
            if any(token in text for token in special):
                return self.tokenizer.encode(text, add_special_tokens=False).ids
            return plain.encode_ordinary(text)

        self.pieces = _Pieces(encode)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As in ``WordLevel``; a piece is a word with the white space before it, or a text's last white space."""
        for data, offsets in slices(column):
            start, end = find_words(data, offsets)
            cut = np.zeros(len(data) + 1, bool)
            cut[end] = True
            wide = end[data[end - 1] >= 0x80]
            if len(wide):  # a wider space belongs with the white space after it
                last = np.stack([data[np.maximum(wide - k, 0)] for k in (3, 2, 1)], axis=1).tobytes()
                cut[wide[[last[i : i + 3].endswith(_WIDE_SPACES) for i in range(0, len(last), 3)]]] = False
            cut[offsets] = True
            cut = np.flatnonzero(cut)
            start, end = cut[:-1], cut[1:]
            yield _encoded(self.pieces, data, start, end, hash_spans(data, start, end), offsets)


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(pieces: _Pieces, data, start, end, hashes, offsets) -> tuple[np.ndarray, np.ndarray]:
    if not len(start):
        return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
    ids, sizes = pieces.look_up(data, start, end, hashes)
    return ids, np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(start, offsets)]


@lru_cache(maxsize=1)
def _only(kind: type, path: str) -> WordLevel | ByteLevel:
    """A Python worker holds one tokenizer, the last that it used."""
    return kind(path)


def word_level(path: str) -> WordLevel:
    return _only(WordLevel, path)


def byte_level(path: str) -> ByteLevel:
    return _only(ByteLevel, path)
