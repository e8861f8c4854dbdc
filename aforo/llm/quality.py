"""Line-first quality rules, in built-in functions only.

Every line is judged on its own: whether it is mostly marks, a row of links or
table cells, shouting, one word over and over, or a known boilerplate phrase. Lines
that fail are removed, then menus: runs of short lines without punctuation at their end; a document that loses too much of its text this way is
rejected, as is one that has too few words or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
NOT_MARKS = r"[^#*$%&|<>~^=_{}]+"
LEAST_WORDS = 50
FEW_RUNS = 40
MOST_REPEATED = 50  # percent of words
MOST_LOST = 30  # percent of characters
BOILERPLATE_CHARS = 160
MENU_LINES = 5
MENU_WORDS = 5  # most words of a menu's line
BEFORE_WORDED_LINE = r"\n(?=[^\n]*[^\x20\x09-\x0D])"
ENDED = r"""[\p{Po}\p{Pe}\p{Pf}"'][\x20\x09-\x0D]*$"""
BOILERPLATE = (
    "(?i)all rights reserved|privacy policy|terms of (use|service)|cookie policy|accept cookies|enable javascript"
    "|lorem ipsum|subscribe to our|sign up for|licensed under|click here"
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def count_repeated(found: Column) -> Column:
    """Words of ``found`` that stand in a run of three words which the text has twice or more."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def placed(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        same = lambda run, other: F.coalesce(other["run"] == run["run"], F.lit(False))
        twice = lambda runs: F.filter(
            runs, lambda run, i: same(run, F.get(runs, i + 1)) | same(run, F.get(runs, i - 1))
        )
        return F.array_sort(F.transform(_with(runs, twice), lambda run: run["at"]))

    def repeated(hashes: Column) -> Column:
        """Hashes are sorted alone to find those that come twice; where they are few, looking them up places them."""
        again = _with(F.sort_array(hashes), lambda order: F.filter(order, lambda h, i: h == F.get(order, i + 1)))
        look_up = lambda some: F.filter(
            F.transform(hashes, lambda h, i: F.when(F.array_contains(some, h), i)), lambda at: at.isNotNull()
        )
        places = lambda some: F.when(F.size(some) == 0, F.array().cast("array<int>")).when(
            F.size(some) <= FEW_RUNS, look_up(some)
        ).otherwise(placed(hashes))
        return _with(_with(again, places), covered)

    runs = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)),
    )
    return _with(runs, repeated)


def line_fails(line: Column) -> Column:
    """Whether a line is not running text."""
    length = F.char_length(line)
    size = length - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marked = line
    for mark in ("!!", " / ", " · ", " • "):
        marked = F.replace(marked, F.lit(mark), F.lit("#"))
    marks = F.char_length(F.regexp_replace(marked, NOT_MARKS, ""))
    one_word_over_and_over = (size >= 8) & (F.size(F.array_distinct(F.split(line, " "))) * 2 < size)
    boilerplate = (length <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
    return ((marks >= 3) & (marks * 3 >= size)) | one_word_over_and_over | boilerplate


def without_menus(text: Column) -> Column:
    """``text`` without runs of ``MENU_LINES`` or more short lines that no punctuation ends; blank lines do not end a run."""

    def short(line: Column) -> Column:
        return (F.size(words(line)) <= MENU_WORDS) & ~line.rlike(ENDED)

    def all_short_from(flags: Column) -> Column:
        later = lambda i: [F.coalesce(F.get(flags, i + k), F.lit(False)) for k in range(1, MENU_LINES)]
        return F.transform(flags, lambda flag, i: reduce(and_, later(i), flag))

    def others(lines: Column, starts: Column) -> Column:
        inside = lambda i: reduce(or_, [F.coalesce(F.get(starts, i - k), F.lit(False)) for k in range(MENU_LINES)])
        return F.array_join(F.filter(lines, lambda line, i: ~inside(i)), "\n")

    def cut(lines: Column) -> Column:
        starts = _with(F.transform(lines, short), all_short_from)
        return _with(starts, lambda found: F.when(F.array_contains(found, True), others(lines, found)).otherwise(text))

    return _with(F.split(text, BEFORE_WORDED_LINE), cut)


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``quality`` to every row, a struct of

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts over the whole text;
    ``base_failed``: fewer than 50 words, or over half of them repeated; ``cleaned``: the text without the lines
    that fail and without menus; ``kept``: not ``base_failed`` and at most 30 % of the characters lost. A null text counts as empty
    and is not kept. Repeated rows are judged alike; a column named ``quality`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def counted(found: Column) -> Column:
        size = F.size(found).cast("bigint")
        chars = F.aggregate(found, F.lit(0).cast("bigint"), lambda total, w: total + F.char_length(w))
        return F.struct(size.alias("n_words"), chars.alias("word_chars"), count_repeated(found).cast("bigint").alias("n_repeat_words"))

    def by_line(lines: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        repeats = _with(worded, lambda some: F.size(some) - F.size(F.array_distinct(some)))
        cleaned = F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n")
        return F.struct(repeats.cast("bigint").alias("n_dup_lines"), _with(cleaned, without_menus).alias("cleaned"))

    symbols = F.char_length(F.regexp_replace(whole, NOT_SYMBOLS, ""))

    def verdict(base: Column) -> Column:
        failed = (base["count"]["n_words"] < LEAST_WORDS) | (
            100 * base["count"]["n_repeat_words"] > MOST_REPEATED * base["count"]["n_words"]
        )
        lost = base["chars"] - F.char_length(base["line"]["cleaned"])
        return F.struct(
            base["count"]["n_words"].alias("n_words"),
            base["count"]["word_chars"].alias("word_chars"),
            base["symbols"].cast("bigint").alias("n_symbols"),
            base["line"]["n_dup_lines"].alias("n_dup_lines"),
            base["count"]["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (100 * lost <= MOST_LOST * base["chars"])).alias("kept"),
            base["line"]["cleaned"].alias("cleaned"),
        )

    base = F.struct(
        _with(words(whole), counted).alias("count"),
        _with(F.split(whole, "\n"), by_line).alias("line"),
        symbols.alias("symbols"),
        F.char_length(whole).alias("chars"),
    )
    return docs.withColumn("quality", _with(base, verdict))
