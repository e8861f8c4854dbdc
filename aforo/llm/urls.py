"""URL filter: listed rules first, then character language models, in built-in functions only.

A rule names a host with all its subdomains and the beginning of a path; the longest
rule that fits decides. URLs without one are judged by two smoothed Markov models, one
of the URLs that rules accept and one of those they reject. A model uses the longest
context of up to three characters that it has seen, mixing in the shorter ones. The
models read a host without its last two names, and a path without as many leading
folders as rules name: rules decide on those. The mean log ratio per character is
compared with a threshold that all but one percent of the accepted URLs pass. It is set
on a quarter of the sites, from which the models have not learned: they know the names of
the others by heart.

Characters are folded into 33 symbols, so a model has at most 33^4 entries however
many URLs there are: that bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.llm.tables import staged

ORDER = 4  # characters: three of context and the one judged
SYMBOLS = 33
SMOOTHING = 4.0
ACCEPTED_PASS = 0.99
CALIBRATION = 4  # one accepted site in so many sets the threshold

Rule = tuple[str, str]  # verdict, "host/path"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, with A-Z lower-cased, and the path; empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for outcome, name in sorted(rules, key=lambda r: len(r[1])):
        of, _, start = name.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def ruled_folders(rules: Sequence[Rule]) -> int:
    """Most folders that a rule's path names."""
    return max((sum(map(bool, name.split("/")[1:])) for _, name in rules), default=0)


def _grams(host: Column, path: Column, folders: int) -> Column:
    """Every character behind its three predecessors, in what rules leave of a URL."""
    own = F.regexp_replace(host, r"(^|\.)[^.]+\.[^.]+$", "")
    rest = F.regexp_replace(path, rf"^(?:/[^/]*){{0,{folders}}}(?=/)", "")
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.concat(own, rest)), "[0-9]", "0"), r"[^a-z0./_-]", "~")
    padded = F.concat(F.lit("^" * (ORDER - 1)), plain)
    places = F.when(F.char_length(plain) > 0, F.sequence(F.lit(1), F.char_length(plain)))
    return F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))


def _ratios(counts: DataFrame) -> DataFrame:
    """Log ratio rejected : accepted of each gram's last character (counts: gram, block, allow)."""
    chance = {side: F.lit(1.0 / SYMBOLS) for side in ("block", "allow")}
    for size in range(1, ORDER + 1):
        same = Window.partitionBy(F.substring("gram", -size, size))
        context = Window.partitionBy(F.substring(F.col("gram"), F.lit(ORDER - size + 1), F.lit(size - 1)))
        counts = counts.withColumns(
            {f"{side}_{size}": (F.sum(side).over(same) + SMOOTHING * p) / (F.sum(side).over(context) + SMOOTHING) for side, p in chance.items()}
        )
        chance = {side: F.col(f"{side}_{size}") for side in chance}
    return counts.select("gram", (F.log(chance["block"]) - F.log(chance["allow"])).alias("ratio"))


def judge(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: the key, ``host``, ``path``, ``rule`` (or null), ``verdict`` (allow or block) and ``score``.

    Null URLs and those without ``://`` have an empty host and path, no rule and no score, and are allowed. Without URLs
    that rules accept and that are kept for it there is no threshold, and whatever has no rule is allowed. Rows and keys
    may repeat or be null: the score is the URL's own.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    site = F.regexp_extract("host", r"(?:[^.]+\.){0,2}[^.]*$", 0)
    kept = F.pmod(F.xxhash64(site), F.lit(CALIBRATION)) == 0
    known = parts.withColumns({"rule": rule, "ruled": verdict, "calibrates": kept & (verdict == "allow")})
    gram = F.explode(_grams(F.col("host"), F.col("path"), ruled_folders(rules))).alias("gram")
    grams = known.select("host", "path", "ruled", "calibrates", gram)
    learned = lambda side: F.count_if((F.col("ruled") == side) & ~F.col("calibrates")).alias(side)
    counts = grams.groupBy("gram").agg(learned("block"), learned("allow"))
    scores = grams.join(F.broadcast(_ratios(counts)), "gram").groupBy("host", "path").agg(F.avg("ratio").alias("score"))
    scored = staged(known.join(scores, ["host", "path"], "left"), "urls")
    limit = scored.filter("calibrates").agg(F.percentile_approx("score", ACCEPTED_PASS, 10_000)).first()[0]
    blocked = F.col("score") > F.lit(limit if limit is not None else float("inf"))
    own = F.when(F.coalesce(blocked, F.lit(False)), "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "score"
    )
