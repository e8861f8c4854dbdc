"""Small invented tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from aforo.operators.checks import duplicate_names
from aforo.operators.graph import connected_components
from aforo.plans import jobs, reports
from aforo.session import scratch_path

DAY = dt.date(2026, 8, 1)
SHOWS = "show_id long, activity_id long, venue_id long, show_date date, start_time string"


def test_every_activity_has_a_count(spark):
    ds = {
        "activities": spark.createDataFrame([(1, "Play"), (2, "Concert"), (3, None)], "activity_id long, activity_name string"),
        "shows": spark.createDataFrame([(10, 1, 1, DAY, "19:00"), (11, 1, 1, DAY, "21:00"), (12, None, 1, DAY, None), (13, 3, 1, DAY, "")], SHOWS),
    }
    assert {tuple(r) for r in reports.shows_per_activity(ds).collect()} == {(1, "Play", 2), (2, "Concert", 0), (3, None, 1)}


def test_artists_in_the_audience_come_once(spark):
    ds = {
        "people": spark.createDataFrame([(1, "Ana", "Gil"), (2, "Leo", "Paz"), (3, "Eva", "Sanz")], "person_id long, first_name string, surname1 string"),
        "artists": spark.createDataFrame([(1,), (2,), (9,)], "person_id long"),
        "attendance": spark.createDataFrame([(1,), (1,), (3,), (9,)], "person_id long"),
    }
    assert [tuple(r) for r in reports.artists_who_attend(ds).collect()] == [(1, "Ana", "Gil")]


def test_names_repeat_whatever_their_accents(spark):
    names = ["Dvo\u0159\u00e1k", "DVORAK", "sofia", "Sofi\u0301a", "So fia", None, None]
    table = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    assert {r.id for r in duplicate_names(table, "id", "name").collect()} == {1, 3}


def test_long_chains_are_one_group(spark):
    nodes = list(range(300, 0, -1))
    links = [(n, hub) for hub, pair in enumerate(zip(nodes, nodes[1:])) for n in pair]
    groups = connected_components(spark.createDataFrame([*links, (999, -1)], "node long, hub long")).collect()
    assert {r.node: r.group_id for r in groups} == {**dict.fromkeys(nodes, 1), 999: 999}


@pytest.mark.parametrize("artists", [64, 65, 70])
@pytest.mark.parametrize("shared", [1, 2, 3])
def test_pairs_of_large_line_ups(spark, artists, shared):
    booked = [(p, show, Decimal(1)) for show in (1, 2) for p in range(artists)] + [(0, 3, None), (1, 3, None)]
    rows = [(i, p, show, fee) for i, (p, show, fee) in enumerate(booked)]
    ds = {
        "bookings": spark.createDataFrame(rows, "seq long, person_id long, show_id long, fee decimal(12,2)"),
        "artists": spark.createDataFrame([(p,) for p in range(artists)], "person_id long"),
        "people": spark.createDataFrame([(p,) for p in range(artists)], "person_id long"),
        "shows": spark.createDataFrame([(s, 1, 1, DAY, "19:00") for s in (1, 2, 3)], SHOWS),
    }
    found = reports.artist_pair_coappearances(ds, min_shared=shared).count()
    assert found == (1 if shared == 3 else artists * (artists - 1) // 2)


def test_admission_after_stored_rows(spark):
    people = [(i,) for i in range(1, 7)]
    ds = {
        "people": spark.createDataFrame(people, "person_id long"),
        "artists": spark.createDataFrame(people, "person_id long"),
        "venues": spark.createDataFrame([(1, 3)], "venue_id long, capacity int"),
        "shows": spark.createDataFrame([(10, 1, 1, DAY, "19:00"), (11, 1, 1, DAY, "19:00:00"), (12, 1, 1, DAY, "20:00")], SHOWS),
        "attendance": spark.createDataFrame([(1, 1, 10, None), (2, 2, 10, None), (3, 3, 10, None), (4, 4, 10, None)], "seq long, person_id long, show_id long, rating int"),
        "bookings": spark.createDataFrame([(1, 1, 11, None), (2, 1, 12, None), (3, 1, 10, None)], "seq long, person_id long, show_id long, fee decimal(12,2)"),
    }
    stored = spark.createDataFrame([(1, 10, None), (1, 10, None)], "person_id long, show_id long, rating int")
    out = scratch_path(spark, "test")
    got = jobs.admit_attendance_into_stored(ds, stored, out, "2026-06-30")
    assert {r.seq: r.rule for r in got.collect()} == {1: "primary_key", 2: None, 3: None, 4: "capacity"}
    assert spark.read.parquet(f"{out}/attendance").count() == 4
    held = spark.createDataFrame([(1, 10, None)], "person_id long, show_id long, fee decimal(8,2)")
    got = jobs.admit_bookings_into_stored(ds, held, scratch_path(spark, "test"))
    assert {r.seq: r.rule for r in got.collect()} == {1: "artist_clash", 2: None, 3: "primary_key"}
