"""Small hand-built inputs for the rules' edge cases; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from aforo.functions.columns import fold_name, is_valid_email, is_valid_phone, round_ratio_half_up, start_seconds
from aforo.operators import admission, checks, inserts
from aforo.operators.ordering import max_before_seq, rank_by_seq
from aforo.plans import reports


def test_start_times(spark):
    texts = ["19:00", "19:00:00", " 17:00:00", "7:05", "9:00 PM", "25:00:00", "", "19:00\n", "23:59:59", "24:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(start_seconds(F.col("t"))).collect()]
    assert got == [68400, 68400, 61200, 25500, None, None, None, None, 86399, None, None]


def test_copies_of_one_row_are_expanded_by_many_tasks(spark):
    n = 50 * checks.CHUNK_COPIES + 3
    rows = checks.repeat_rows(spark.createDataFrame([("a", None, n), ("b", 1, 1)], "phone string, person_id long, copies long"))
    assert rows.columns == ["phone", "person_id"]
    parts = rows.groupBy("phone", F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts if r.phone == "a") == n and sum(r["count"] for r in parts if r.phone == "b") == 1
    assert max(r["count"] for r in parts) < n / 2


def test_email_and_phone_forms(spark):
    emails = ["a@b.co", "a@b.c", "USER@EXAMPLE.COM", "ana@x.es\n", "josé@x.es", "a b@x.es", "a@b.c0m"]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    assert [r[0] for r in df.select(is_valid_email(F.col("e"))).collect()] == [True, False, True, False, False, False, False]
    phones = ["612345678", "61234567", "+34612345678", "612345678 ", "612 345 678"]
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    assert [r[0] for r in df.select(is_valid_phone(F.col("p"))).collect()] == [True, False, False, False, False]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(2300, 160), (2, 3), (1, 3), (-1, 3), (5, 2), (1, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_up(F.col("n"), F.col("d"), 2, 10)).collect()]
    assert got == [Decimal("14.38"), Decimal("0.67"), Decimal("0.33"), Decimal("-0.33"), Decimal("2.50"), None, None]


def test_names_fold_case_and_accents(spark):
    df = spark.createDataFrame([(1, "Sofía"), (2, "SOFIA"), (3, None), (4, None), (5, "Ñandú"), (6, "nandu ")], "id long, name string")
    assert [r.id for r in checks.duplicate_names(df, "id", "name").collect()] == [2]
    assert df.filter(fold_name(F.col("name")) == "sofia").count() == 2


def test_names_differ_in_more_than_accents(spark):
    """Accents may stand in a letter or after it; letters that only resemble others stay apart."""
    pairs = [("Dvořák", "DVORAK", True), ("Cafe\u0301", "CAFÉ", True), ("Ǖ", "u", True), ("İzmir", "izmir", True)]
    pairs += [("Straße", "Strasse", False), ("Æther", "aether", False), ("H²", "h2", False), ("Łódź", "lodz", False), ("a b", "ab", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert df.filter((fold_name(F.col("a")) == fold_name(F.col("b"))) != F.col("same")).collect() == []


def _ds(spark, venues, shows, attendance=(), bookings=(), people=(), artists=()):
    return {
        "venues": spark.createDataFrame(list(venues), "venue_id long, capacity int"),
        "shows": spark.createDataFrame(list(shows), "show_id long, venue_id long, show_date date, start_time string"),
        "attendance": spark.createDataFrame(list(attendance), "seq long, person_id long, show_id long, rating int"),
        "bookings": spark.createDataFrame(list(bookings), "seq long, person_id long, show_id long, fee decimal(12,2)"),
        "people": spark.createDataFrame(list(people), "person_id long"),
        "artists": spark.createDataFrame(list(artists), "person_id long"),
    }


D = dt.date(2026, 5, 1)


def test_capacity_admits_earliest_rows(spark):
    ds = _ds(
        spark,
        venues=[(1, 3), (2, 0), (3, None)],
        shows=[(10, 1, D, "19:00"), (11, 2, D, "19:00"), (12, 3, D, "19:00"), (13, None, D, "19:00")],
        attendance=[(s, 100 + s, show, None) for s, show in
                    [(5, 10), (1, 10), (9, 10), (7, 10), (2, 11), (3, 12), (4, 13), (6, 99)]] + [(8, 101, 10, None)],
    )
    got = {r.seq: r.admitted for r in admission.admit_within_capacity(ds).collect()}
    assert got == {1: True, 5: True, 7: True, 8: False, 9: False, 2: False, 3: True, 4: True, 6: True}


def test_feed_admission_rules_in_order(spark):
    ds = _ds(
        spark,
        venues=[(1, 2)],
        shows=[(10, 1, D, "19:00"), (20, 1, dt.date(2026, 12, 1), "19:00")],
        people=[(1,), (2,), (3,), (4,)],
        attendance=[(1, 1, 10, 9), (2, 1, 10, 4), (3, 1, 10, None), (4, 2, 10, 5), (5, 3, 10, None),
                    (6, 4, 20, 5), (7, 4, 20, None), (8, 9, 10, None)],
    )
    got = {r.seq: r.rule for r in admission.admit_attendance_feed(ds, as_of="2026-06-30").collect()}
    assert got == {1: "rating_range", 2: None, 3: "primary_key", 4: None, 5: "capacity",
                   6: "future_rating", 7: None, 8: "foreign_key"}


def test_artist_clash_only_on_identical_start(spark):
    ds = _ds(
        spark,
        venues=[(1, 10)],
        shows=[(10, 1, D, "19:00"), (11, 1, D, "19:00:00"), (12, 1, D, "19:01"), (13, 1, D, None)],
        bookings=[(1, 7, 10, Decimal("100")), (2, 7, 11, Decimal("50")), (3, 7, 12, None), (4, 7, 13, None), (5, 7, 10, None)],
        artists=[(7,)],
    )
    got = {r.seq: r.rule for r in admission.admit_booking_feed(ds).collect()}
    assert got == {1: None, 2: "artist_clash", 3: None, 4: None, 5: "primary_key"}


def test_top_paid_keeps_ties_and_all_null_fees(spark):
    ds = _ds(
        spark,
        venues=[(1, 10)],
        shows=[(10, 1, D, "19:00"), (11, 1, D, "20:00")],
        bookings=[(1, 7, 10, Decimal("100")), (2, 8, 10, Decimal("100")), (3, 9, 10, Decimal("50")),
                  (4, 7, 11, None), (5, 8, 11, Decimal("0"))],
        artists=[(7,), (8,), (9,)],
    )
    ds["artists"] = ds["artists"].withColumn("stage_name", F.concat(F.lit("A"), F.col("person_id")))
    ds["shows"] = ds["shows"].withColumn("show_name", F.lit("S"))
    got = sorted((r.show_id, r.person_id) for r in reports.top_paid_artists(ds).collect())
    assert got == [(10, 7), (10, 8), (11, 7), (11, 8)]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2000)), min_size=1, max_size=60, unique_by=lambda t: t[1]),
    st.integers(1, 4),
)
def test_block_rank_and_running_max_equal_plain_windows(spark, rows, bits):
    df = spark.createDataFrame([(g, s, (s * 7919) % 1000) for g, s in rows], "g long, seq long, v long")
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("seq")))
    plain = plain.withColumn("m", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    want = {(r.g, r.seq): (r.r, r.m) for r in plain.collect()}
    ranked = max_before_seq(rank_by_seq(df, ["g"], "r", bits=bits), "v", "m", bits=bits)
    got = {(r.g, r.seq): (r.r, r.m) for r in ranked.collect()}
    assert got == want


def test_key_change_reaches_every_reference(spark):
    from aforo.operators.cascade import update_key_cascade

    ds = {
        "venues": spark.createDataFrame([(1, 10), (2, 20)], "venue_id long, capacity int"),
        "shows": spark.createDataFrame([(10, 1), (11, 2), (12, None)], "show_id long, venue_id long"),
        "people": spark.createDataFrame([(1,), (2,)], "person_id long"),
        "artists": spark.createDataFrame([(1, "A")], "person_id long, stage_name string"),
        "bookings": spark.createDataFrame([(10, 1), (11, 1), (11, 2)], "show_id long, person_id long"),
        "phones": spark.createDataFrame([("600000001", 1), ("600000002", None)], "phone string, person_id long"),
        "attendance": spark.createDataFrame([(1, 10), (2, 11)], "person_id long, show_id long"),
    }
    venue_map = spark.createDataFrame([(1, 7)], "old_key long, new_key long")
    out = update_key_cascade(ds, "venues", venue_map, ("venues", "shows"))
    assert sorted(r.venue_id for r in out["venues"].collect()) == [2, 7]
    assert sorted((r.show_id, r.venue_id) for r in out["shows"].collect()) == [(10, 7), (11, 2), (12, None)]
    person_map = spark.createDataFrame([(1, 9)], "old_key long, new_key long")
    tables = ("people", "artists", "bookings", "phones", "attendance")
    out = update_key_cascade(ds, "people", person_map, tables)
    assert sorted(r.person_id for r in out["people"].collect()) == [2, 9]
    assert [r.person_id for r in out["artists"].collect()] == [9]
    assert sorted(r.person_id for r in out["bookings"].collect()) == [2, 9, 9]
    assert sorted((r.phone, r.person_id) for r in out["phones"].collect()) == [("600000001", 9), ("600000002", None)]


def test_insert_after_stored_rows_respects_seats_taken(spark):
    ds = _ds(
        spark,
        venues=[(1, 3)],
        shows=[(10, 1, D, "19:00")],
        people=[(1,), (2,), (3,), (4,), (5,)],
        attendance=[(1, 1, 10, None)],
    )
    batch = spark.createDataFrame([(5, 2, 10, None), (6, 3, 10, None), (7, 4, 10, None), (8, 1, 10, 4)],
                                  "seq long, person_id long, show_id long, rating int")
    new, rejected = inserts.insert_rows(ds, "attendance", batch, mode="quarantine")
    assert sorted(r.person_id for r in new["attendance"].collect()) == [1, 2, 3]
    assert {r.seq: r.rule for r in rejected.collect()} == {7: "capacity", 8: "primary_key"}


def test_strict_insert_rejects_the_whole_batch(spark):
    ds = _ds(spark, venues=[(1, 2)], shows=[(10, 1, D, "19:00")], people=[(1,), (2,), (3,)],
             attendance=[(1, 1, 10, None)])
    batch = spark.createDataFrame([(5, 2, 10, 9), (6, 3, 10, None)], "seq long, person_id long, show_id long, rating int")
    new, rejected = inserts.insert_rows(ds, "attendance", batch, mode="quarantine")
    assert [r.person_id for r in new["attendance"].filter("person_id = 3").collect()] == [3]
    assert [r.rule for r in rejected.collect()] == ["rating_range"]
    try:
        inserts.insert_rows(ds, "attendance", batch)
    except inserts.InsertRejected as failure:
        assert failure.count == 1
    else:
        raise AssertionError("strict insert accepted a bad row")


def test_catalog_rows_are_inserted_under_their_rules(spark):
    ds = _ds(spark, venues=[(1, 2)], shows=[(10, 1, D, "19:00")], people=[(1,), (2,)], artists=[(1,)])
    ds["phones"] = spark.createDataFrame([("600000001", 1)], "phone string, person_id long")
    batch = [(1, "600000001", 2), (2, "600000002", 2), (3, "600000002", 1), (4, "6", 1), (5, "600000003", 9), (6, "600000004", None)]
    rows = spark.createDataFrame(batch, "seq long, phone string, person_id long")
    new, rejected = inserts.insert_rows(ds, "phones", rows, mode="quarantine")
    assert sorted(r.phone for r in new["phones"].collect()) == ["600000001", "600000002", "600000004"]
    assert {r.seq: r.rule for r in rejected.collect()} == {1: "primary_key", 3: "primary_key", 4: "phone", 5: "foreign_key"}
    new, rejected = inserts.insert_rows(ds, "phones", rows.filter("seq IN (2, 6)"))
    assert new["phones"].count() == 3 and rejected.count() == 0


def test_insert_booking_clashes_with_a_held_slot(spark):
    ds = _ds(
        spark,
        venues=[(1, 10)],
        shows=[(10, 1, D, "19:00"), (11, 1, D, "19:00:00"), (12, 1, D, "19:01")],
        bookings=[(1, 7, 10, Decimal("100"))],
        artists=[(7,)],
    )
    batch = spark.createDataFrame([(5, 7, 11, Decimal("50")), (6, 7, 12, None)], "seq long, person_id long, show_id long, fee decimal(12,2)")
    new, rejected = inserts.insert_rows(ds, "bookings", batch, mode="quarantine")
    assert {r.seq: r.rule for r in rejected.collect()} == {5: "artist_clash"}
    assert sorted(r.show_id for r in new["bookings"].collect()) == [10, 12]


def test_typed_load_narrows_declared_decimals(spark):
    from aforo.sources.tables import load_typed

    venues = spark.createDataFrame(
        [(1, Decimal("99.50")), (2, Decimal("1234567.89")), (3, None)], "venue_id long, rent decimal(12,2)"
    )
    typed = load_typed(venues, "venues")
    assert typed.schema["rent"].dataType.simpleString() == "decimal(8,2)"
    assert [r.rent for r in typed.orderBy("venue_id").collect()] == [Decimal("99.50"), None, None]
    shows = spark.createDataFrame([(1, "19:00", Decimal("20.00"))], "show_id long, start_time string, ticket_price decimal(10,2)")
    row = load_typed(shows, "shows").first()
    assert row.start_sec == 68400 and "start_time" not in row.asDict()


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from aforo.sources.tables import load_dataset

    ds = load_dataset(spark, f"{data_dir}/odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            admitted = admission.admit_attendance_feed(ds).collect()
            summary = reports.show_summary(ds).collect()
            results.append((sorted(admitted, key=lambda r: r.seq), sorted(summary, key=lambda r: r.show_id)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
