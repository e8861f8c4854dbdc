"""Phrase counts of the language automata against parsing step by step."""

import random

import numpy as np
import pandas as pd

from aforo.llm import language


def longest_phrases(text, sample):
    """Phrases of ``text`` when each is the longest one that occurs in ``sample``, or a single unknown letter."""
    count, phrase = 1, ""
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            count += 1 if letter in sample or not phrase else 2
            phrase = letter if letter in sample else ""
    return count


def test_phrases_equal_a_plain_parse():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 5))) for _ in range(40)]
    snippets = [" ".join(draw.choices(words, k=30)) for _ in range(5)]
    built = language._build(pd.DataFrame({"lang": ["xx"] * 5, "n": range(5), "snippet": snippets})).iloc[0]
    model = language.Automaton("xx", *(np.frombuffer(built[c], np.int32) for c in ("owner", "target", "restart")), built["bits"])
    sample = " ".join(snippets)
    texts = [" ".join(draw.choices([*words, "zab", "q"], k=draw.randint(1, 25))) for _ in range(60)]
    texts = [t for t in texts if len(t.encode()) <= language.BLOCK]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    bits, size = language._entropies(data, offsets, (model,))
    phrases = np.rint(bits[0] * size / model.bits).astype(int).tolist()
    as_bytes = lambda t: t.encode().decode("latin-1")
    assert phrases == [longest_phrases(as_bytes(t), as_bytes(sample)) for t in texts]


def test_a_model_of_a_full_sample_is_small():
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvyéäß", k=draw.randint(2, 9))) for _ in range(3000)]
    snippets = [" ".join(draw.choices(words, k=90))[: language.SNIPPET_CHARS] for _ in range(language.SAMPLE_TEXTS)]
    built = language._build(pd.DataFrame({"lang": "xx", "n": range(len(snippets)), "snippet": snippets})).iloc[0]
    assert len(built["owner"]) + len(built["target"]) < 3_000_000
