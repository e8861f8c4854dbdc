"""Text deliveries, inserts into the stored catalog, and rebuilding all tables, on small invented rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aforo.plans import jobs, runs
from aforo.session import scratch_path
from aforo.sources.tables import load_dataset, load_text_shows, read_table

NEW_SHOWS = (
    "show_id long, show_name string, venue_id long, show_date string, start_time string, ticket_price string, "
    "activity_id long, description string"
)


def test_text_shows_are_typed_or_named_unreadable(spark):
    texts = [
        (" 2026-07-18 ", "19:00", " 18.5 "),
        ("18/07/2026", "7 PM", "18,00"),
        ("2026-02-30", "", "10000.00"),
        ("0999-01-01", None, "-3"),
        (None, " 9:05:10", "9999.99"),
        ("2024-02-29\n", "19:00", "18."),
    ]
    rows = [(i, "show", 1, *text, 1, None) for i, text in enumerate(texts)]
    got = {r.show_id: (r.show_date, r.start_sec, r.ticket_price, r.unreadable) for r in load_text_shows(spark.createDataFrame(rows, NEW_SHOWS)).collect()}
    assert got == {
        0: (dt.date(2026, 7, 18), 68400, Decimal("18.50"), []),
        1: (None, None, None, ["show_date", "start_time", "ticket_price"]),
        2: (None, None, None, ["show_date", "start_time", "ticket_price"]),
        3: (None, None, Decimal("-3.00"), ["show_date"]),
        4: (None, 32710, Decimal("9999.99"), []),
        5: (None, 68400, None, ["show_date", "ticket_price"]),
    }


def test_delivered_rows_respect_the_stored_catalog(spark, data_dir):
    ds = {name: df.limit(0) for name, df in load_dataset(spark, f"{data_dir}/odd").items()}
    like = lambda table, rows: spark.createDataFrame(rows, ds[table].schema)
    ds["people"] = like("people", [(1, "Ana", "Gil", None, None)])
    ds["venues"] = like("venues", [(1, "Sala Sofía", None, None, 10, Decimal(5), None)])
    ds["activities"] = like("activities", [(1, "Play", None)])
    ds["shows"] = like("shows", [(1, "A", 1, dt.date(2026, 8, 1), "19:00", Decimal(5), 1, None)])
    schema = read_table(spark, f"{data_dir}/odd", "new_catalog_rows").schema
    given = [
        {"table_name": "people", "person_id": 1},
        {"table_name": "people", "person_id": 2},
        {"table_name": "people", "person_id": 2},
        {"table_name": "people", "person_id": 3, "email": "none"},
        {"table_name": "phones", "person_id": 2, "phone": "600000001"},
        {"table_name": "phones", "person_id": 3, "phone": "600000002"},
        {"table_name": "phones", "phone": None},
        {"table_name": "venues", "venue_id": 2, "venue_name": "SALA SOFIA", "capacity": 5, "rent": Decimal(1)},
        {"table_name": "venues", "venue_id": 3, "venue_name": "Patio", "capacity": 0, "rent": Decimal(1)},
        {"table_name": "activities", "activity_name": "Opera"},
        {"table_name": "shows"},
        {"table_name": "artists", "person_id": 2, "stage_name": "Dúo"},
        {"table_name": "artists", "person_id": 1, "stage_name": "DUO"},
    ]
    rows = [tuple({**g, "row_id": i}.get(name) for name in schema.fieldNames()) for i, g in enumerate(given)]
    shows = [
        (1, "B", 1, "2026-08-02", "19:00", "5", 1, None),
        (2, "B", 1, "2026-08-01", "19:00:00", "5", 1, None),
        (3, "B", 1, "2026-08-03", "19:00", "5", 1, None),
        (4, "B", 1, "2026-08-03", "19:00", "5", 1, None),
        (5, "B", 2, "2026-08-04", "19:00", "5", 1, None),
        (6, "B", None, "2026-08-04", None, "5", None, None),
        (7, "B", None, "2026-08-04", None, "5 €", None, None),
    ]
    out = scratch_path(spark, "test")
    got = jobs.insert_catalog_delivery(ds, spark.createDataFrame(shows, NEW_SHOWS), spark.createDataFrame(rows, schema), out)
    found = {(r.from_table, r.row_id): r.rule for r in got.collect()}
    assert [found["new_catalog_rows", i] for i in range(len(given))] == [
        "primary_key", None, "primary_key", "email", None, "foreign_key", "not_null",
        "unique", "positive", "primary_key", "type", None, "unique",
    ]
    assert [found["new_shows", i] for i in range(1, 8)] == ["primary_key", "venue_slot", None, "venue_slot", "foreign_key", "not_null", "type"]
    assert {r.show_id for r in spark.read.parquet(f"{out}/shows").collect()} == {1, 3}


def test_inserted_catalog_keeps_its_constraints(spark, data_dir):
    root = f"{data_dir}/odd"
    out = scratch_path(spark, "test")
    new_shows, new_rows = read_table(spark, root, "new_shows"), read_table(spark, root, "new_catalog_rows")
    got = jobs.insert_catalog_delivery(load_dataset(spark, root), new_shows, new_rows, out)
    assert got.count() == new_shows.count() + new_rows.count()
    table = {name: spark.read.parquet(f"{out}/{name}") for name in ("people", "phones", "artists", "activities", "venues", "shows")}
    for name, key in (("people", "person_id"), ("phones", "phone"), ("artists", "person_id"), ("activities", "activity_id"), ("shows", "show_id")):
        assert table[name].groupBy(key).count().filter("count > 1").count() == 0
    slot = table["shows"].filter("venue_id is not null and start_sec is not null").groupBy("venue_id", "show_date", "start_sec")
    assert slot.count().filter("count > 1").count() == 0
    assert table["shows"].filter("venue_id is not null").join(table["venues"], "venue_id", "left_anti").count() == 0
    assert table["artists"].join(table["people"], "person_id", "left_anti").count() == 0


def test_rebuilt_tables_add_up(spark, data_dir):
    root = f"{data_dir}/odd"
    report = {r.table_name: r for r in runs.rebuild_database(spark, root).collect()}
    ds = load_dataset(spark, root)
    assert len(report) == 8
    for name, r in report.items():
        given = ds[name].agg(F.count_distinct("seq")).first()[0] if name in ("attendance", "bookings") else ds[name].count()
        assert (r.input_rows, r.written_rows) == (given, spark.table(name).count())
        assert r.input_rows == r.written_rows + r.rejected_rows
    assert spark.table("show_summary").count() > 0
    assert spark.table("bookings").join(spark.table("artists"), "person_id", "left_anti").count() == 0


def test_slots_still_shared_after_moves(spark, data_dir):
    root = f"{data_dir}/odd"
    got = runs.venue_double_booking_audit(spark, root).collect()
    moved = {r.show_id for r in runs.apply_show_moves(spark, root).collect() if r.rule is None}
    before = {(r.venue_id, r.show_date, r.start_sec) for r in runs.check_venue_slot(spark, root).collect()}
    for r in got:
        assert r.show_count == len(r.show_ids) >= 2 and r.show_ids == sorted(r.show_ids)
        assert not moved & set(r.show_ids)
        assert (r.venue_id, r.show_date, r.start_sec) in before
