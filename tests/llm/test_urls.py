"""URL verdicts: scores equal a plain count of characters, and follow what rules leave of a URL."""

import math
import re
from collections import Counter

from aforo.llm import urls

RULES = [("block", "net/"), ("allow", "org/fr/"), ("allow", "example.net/en/")]
#: Made up for the test: accepted sites write of music, rejected ones of prizes; one folder in each language.
ACCEPTED = [f"http://{place}.hall{i}.org/fr/{what}-{i}" for i, place in enumerate(["www", "tickets", "archive"] * 20) for what in ("concert", "recital")]
REJECTED = [f"http://win{i}.site.net/{lang}/free-prizes-{i}" for i in range(40) for lang in ("es", "de", "en")]
OTHERS = [f"http://www.city.com/{lang}/concert-{i}" for i in range(5) for lang in ("fr", "es", "de", "en")]
SPAM = ["http://win7.city.com/fr/free-prizes-9", "http://win8.city.com/es/free-prizes-1"]


def judged(spark, rows):
    return urls.judge(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()


def characters(host, path):
    own = re.sub(r"(^|\.)[^.]+\.[^.]+$", "", host) + re.sub(r"^/[^/]*(?=/)", "", path)
    plain = "^^^" + re.sub(r"[^a-z0./_-]", "~", re.sub("[0-9]", "0", own.lower()))
    return [plain[i : i + 4] for i in range(len(plain) - 3)]


def chance(gram, counts):
    p = 1 / urls.SYMBOLS
    for size in range(1, 5):
        same = sum(n for g, n in counts.items() if g[4 - size :] == gram[4 - size :])
        context = sum(n for g, n in counts.items() if g[4 - size : 3] == gram[4 - size : 3])
        p = (same + urls.SMOOTHING * p) / (context + urls.SMOOTHING)
    return p


def test_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(urls, "CALIBRATION", 2**62)  # practically all accepted URLs are learned from
    got = judged(spark, list(enumerate([*ACCEPTED[:12], *REJECTED[:12], *OTHERS[:4], *SPAM])))
    learned = {side: Counter(g for r in got if r.rule and r.verdict == side for g in characters(r.host, r.path)) for side in ("block", "allow")}
    for r in got:
        ratios = [math.log(chance(g, learned["block"]) / chance(g, learned["allow"])) for g in characters(r.host, r.path)]
        assert math.isclose(r.score, sum(ratios) / len(ratios), rel_tol=1e-9, abs_tol=1e-9)


def test_verdicts_do_not_follow_the_folder_that_rules_decide_on(spark):
    got = {(r.host, r.path): r for r in judged(spark, list(enumerate([*ACCEPTED, *REJECTED, *OTHERS, *SPAM])))}
    others = [r for r in got.values() if r.host == "www.city.com"]
    assert len(others) == 20 and all(r.verdict == "allow" and r.rule is None for r in others)
    assert all(r.verdict == "block" and r.rule is None for r in got.values() if r.host in ("win7.city.com", "win8.city.com"))


def test_scores_belong_to_urls_not_to_keys(spark):
    rows = [*enumerate([*ACCEPTED, *REJECTED]), (None, OTHERS[0]), (0, OTHERS[0]), (0, SPAM[0]), (0, SPAM[0]), (None, None)]
    got = Counter((r.page_id, r.host, r.verdict) for r in judged(spark, rows) if r.rule is None)
    assert got == Counter({(None, "www.city.com", "allow"): 1, (0, "www.city.com", "allow"): 1, (0, "win7.city.com", "block"): 2, (None, "", "allow"): 1})
