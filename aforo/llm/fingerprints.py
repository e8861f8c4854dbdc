"""Homomorphic document fingerprints, in built-in functions only.

A fingerprint is a sum of wide vectors hashed from a text's paragraphs, each
coordinate modulo a power of two. It does not depend on the order of paragraphs,
and adding or removing one adds or subtracts its vector.

A paragraph's vector has two parts. ``EXACT`` coordinates modulo 2^62 are hashes of
the whole paragraph: texts with equal sums have the same paragraphs. ``SKETCH``
coordinates modulo 2^32 are sums of random signs of its word pairs (a paragraph's
ends count as words), so the inner product of two fingerprints estimates how many
word pairs the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 4
SKETCH = 64
PARAGRAPH = "\u2029"
WORD_BREAK = r"[\x20\x09\x0B-\x0D]+"
_MODULUS = 1 << 32
_EXACT_MODULUS = 1 << 62
_BOTH = _MODULUS + 1  # the lowest bit of both halves of a 64-bit number


def _exact(text: Column, k: int) -> Column:
    """Sum of one hash of every paragraph."""
    top = F.lit(_EXACT_MODULUS)
    hashed = lambda total, p: F.pmod(total + F.pmod(F.xxhash64(p, F.lit(k)), top), top)
    return F.aggregate(F.split(text, "\n"), F.lit(0).cast("bigint"), hashed)


def _pairs(text: Column) -> Column:
    """Hashes of all neighbouring words, with a mark for each paragraph's end."""
    marked = F.concat(F.lit(PARAGRAPH + " "), F.replace(text, F.lit("\n"), F.lit(f" {PARAGRAPH} ")), F.lit(" " + PARAGRAPH))
    paired = lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    return F.transform(F.array(F.split(marked, WORD_BREAK)), paired)[0]


def fingerprint(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint of each row: its ``keys``, which name one row together, and ``vector``, ``EXACT`` + ``SKETCH`` numbers.

    A null text counts as empty, which has one empty paragraph. Rows that repeat all keys and the text are added up.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    exact = [f"e{k}" for k in range(EXACT)]
    rows = docs.select(*keys, *(_exact(whole, k).alias(name) for k, name in enumerate(exact)), whole.alias("whole"))
    rows = rows.select(*keys, *exact, F.explode(_pairs(F.col("whole"))).alias("pair"))
    bit = lambda k: F.shiftrightunsigned("pair", k).bitwiseAND(F.lit(_BOTH))
    sums = rows.groupBy(*keys, *exact).agg(
        F.count("pair").alias("n"), *(F.sum(bit(k)).alias(f"s{k}") for k in range(SKETCH // 2))
    )
    signs = []
    for k in range(SKETCH // 2):
        signs += [F.pmod(F.col(f"s{k}"), F.lit(_MODULUS)), F.shiftrightunsigned(f"s{k}", 32)]
    vector = F.array(*exact, *(F.pmod(2 * ones - F.col("n"), F.lit(_MODULUS)) for ones in signs))
    return sums.select(*keys, vector.alias("vector"))


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint of the paragraphs of both texts, or of those of ``a`` without those of ``b``."""
    moduli = F.array(*[F.lit(_EXACT_MODULUS)] * EXACT, *[F.lit(_MODULUS)] * SKETCH)
    both = F.zip_with(a, b, lambda x, y: x - y if remove else x + y)
    return F.zip_with(both, moduli, F.pmod)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    centred = lambda v: F.transform(
        F.slice(v, EXACT + 1, SKETCH), lambda x: F.when(x >= _MODULUS // 2, x - _MODULUS).otherwise(x).cast("double")
    )
    dot = lambda pairs, left, right: F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p[left] * p[right])

    def share(pairs: Column) -> Column:
        norms = dot(pairs, "x", "x") + dot(pairs, "y", "y")
        return F.when(norms > 0, F.greatest(2 * dot(pairs, "x", "y") / norms, F.lit(0.0))).otherwise(0.0)

    zipped = F.zip_with(centred(a), centred(b), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    return F.when(a == b, 1.0).otherwise(F.least(F.transform(F.array(zipped), share)[0], F.lit(1.0)))


def as_text(vector: Column) -> Column:
    """The fingerprint as a hexadecimal string, sixteen digits a coordinate."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")
