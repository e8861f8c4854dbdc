"""Work on large groups and many rows is spread over tasks, with the results of plain windows and counts."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from aforo.operators import admission
from aforo.operators.ordering import large_groups, max_before_seq, rank_by_seq
from aforo.plans import reports


def test_large_and_small_groups_are_ranked_alike(spark):
    rows = spark.range(200).select((F.col("id") * 3).alias("seq"), F.when(F.col("id") % 5 == 0, F.col("id") % 7).otherwise(99).alias("g"))
    got = sorted((r.g, r.seq, r.r) for r in rank_by_seq(rows, ["g"], "r", bits=2).collect())
    seen: dict[int, int] = {}
    for g, _, rank in got:
        seen[g] = seen.get(g, 0) + 1
        assert rank == seen[g]
    assert len(got) == 200 and seen[99] == 160


def test_running_max_drops_copies_in_the_same_pass(spark):
    rows = [(1, 5), (1, 5), (2, 3), (2, 3), (2, 3), (3, 9), (8, 7), (8, 7)]
    found = max_before_seq(spark.createDataFrame(rows, "seq long, v int"), "v", "m", bits=1)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 5, None), (2, 3, 5), (3, 9, 5), (8, 7, 9)]


def test_loyal_attendees_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(reports, "TASK_ROWS", 2)
    visits = [(i, i % 3, i // 3, 4) for i in range(60)]
    ds = {
        "attendance": spark.createDataFrame(visits, "seq long, person_id long, show_id long, rating int"),
        "people": spark.createDataFrame([(0,), (1,)], "person_id long"),
        "shows": spark.createDataFrame([(i, i % 4, date(2026, 1, 1)) for i in range(20)], "show_id long, venue_id long, show_date date"),
    }
    found = reports.loyal_attendees(ds)
    assert sorted((r.person_id, r.shows, r.venues, r.ratings) for r in found.collect()) == [(0, 20, 4, 20), (1, 20, 4, 20)]
    assert found.rdd.getNumPartitions() == 30


def admit_one_by_one(feed, people, shows, seen, taken):
    """The rule of each row when rows are inserted one at a time; ``shows``: id to (date, capacity)."""
    seen, taken, rules = set(seen), dict(taken), {}
    for seq, person, show, rating in sorted(set(feed), key=lambda row: row[0]):
        day, capacity = shows.get(show, (None, None))
        if rating is not None and not 0 <= rating <= 5:
            rules[seq] = "rating_range"
        elif person not in people or show not in shows:
            rules[seq] = "foreign_key"
        elif rating is not None and day > date(2026, 6, 30):
            rules[seq] = "future_rating"
        elif (person, show) in seen:
            rules[seq] = "primary_key"
        else:
            seen.add((person, show))
            free = capacity is None or taken.get(show, 0) < capacity
            rules[seq] = None if free else "capacity"
            taken[show] = taken.get(show, 0) + free
    return rules


@pytest.mark.parametrize("bits", [16, 0])  # with 0, a show of more than 16 rows is large
@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_feed_is_moved_once_and_admitted_as_one_by_one(spark, monkeypatch, bits, stored, broadcast):
    shows = {0: (date(2026, 1, 1), 30), 1: (date(2026, 1, 1), 3), 2: (date(2026, 9, 1), 4), 3: (date(2026, 1, 1), None), 4: (date(2026, 1, 1), 0)}
    feed = [(i * 3, i * 7 % 41, 0 if i % 3 else i % 7, (None, 4, 9, 0, None)[i % 5]) for i in range(240)]
    feed += feed[::9]
    people = set(range(2, 41))
    seen, taken = ([(5, 0), (6, 0), (7, 1)], {0: 2, 1: 1}) if stored else ([], {})
    written = []
    monkeypatch.setattr(admission, "large_groups", partial(large_groups, bits=bits))
    materialize = admission.materialize
    monkeypatch.setattr(admission, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = admission.admit_attendance(
            spark.createDataFrame(feed, "seq long, person_id long, show_id long, rating int"),
            spark.createDataFrame([(p,) for p in people], "person_id long"),
            spark.createDataFrame([(s, day, s) for s, (day, _) in shows.items()], "show_id long, show_date date, venue_id long"),
            spark.createDataFrame([(s, capacity) for s, (_, capacity) in shows.items()], "venue_id long, capacity int"),
            seen_pairs=spark.createDataFrame(seen, "person_id long, show_id long") if stored else None,
            admitted_per_show=spark.createDataFrame([*taken.items()], "show_id long, admitted long") if stored else None,
        ).collect()
        assert len(found) == 240
        assert {r.seq: r.rule for r in found} == admit_one_by_one(feed, people, shows, seen, taken)
        if bits == 16:  # no copy of the feed is kept on the way
            assert sum(df.count() for df in written) < 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
