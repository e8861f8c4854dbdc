"""Laws of the jobs that write tables: what they write is consistent with what they report."""

from pyspark.sql import functions as F

from aforo.functions.columns import fold_name, is_valid_phone
from aforo.operators import admission
from aforo.operators.cascade import CASCADE_LINKS
from aforo.plans import jobs, reports
from aforo.schema import CATALOG_TABLES, DATASET_TABLES, FEED_TABLES, ROW_KEY
from aforo.sources.store import Store
from aforo.sources.tables import load_dataset


def _read(spark, out, name):
    return spark.read.parquet(f"{out}/{name}")


def test_ingest_writes_exactly_the_rows_without_rules(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    out = str(tmp_path / "catalog")
    quarantine = jobs.ingest_catalog(ds, out)
    keys = {"people": "person_id", "activities": "activity_id", "venues": "venue_id", "shows": "show_id", "artists": "person_id"}
    for table, key in keys.items():
        written = _read(spark, out, table)
        flagged = quarantine.filter(F.col("table_name") == table).select("row_key").distinct().count()
        assert written.count() + flagged == ds[table].count(), table
        assert written.join(
            quarantine.filter(F.col("table_name") == table).select(F.col("row_key").cast("long").alias(key)), key, "left_semi"
        ).count() == 0
    phones = _read(spark, out, "phones")
    assert phones.filter(~is_valid_phone(F.col("phone"))).count() == 0
    assert phones.groupBy("phone").count().filter("count > 1").count() == 0
    people = _read(spark, out, "people")
    assert phones.join(people, "person_id", "left_anti").filter(F.col("person_id").isNotNull()).count() == 0
    shows = _read(spark, out, "shows")
    assert "start_sec" in shows.columns and "start_time" not in shows.columns
    assert shows.join(_read(spark, out, "venues"), "venue_id", "left_anti").filter(F.col("venue_id").isNotNull()).count() == 0
    assert shows.groupBy("venue_id", "show_date", "start_sec").count().filter("count > 1 AND venue_id IS NOT NULL").count() == 0
    names = _read(spark, out, "venues").select(fold_name(F.col("venue_name")).alias("n")).filter("n IS NOT NULL")
    assert names.count() == names.distinct().count()


def test_nightly_summary_is_the_summary_of_what_was_written(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    out = str(tmp_path / "nightly")
    summary = jobs.nightly_show_summary(ds, out)
    written = {n: _read(spark, out, f"catalog/{n}") for n in ("venues", "activities", "shows")}
    again = reports.show_summary({**written, "attendance": _read(spark, out, "attendance")})
    assert summary.exceptAll(again).count() == 0 and again.exceptAll(summary).count() == 0
    assert _read(spark, out, "attendance").groupBy("person_id", "show_id").count().filter("count > 1").count() == 0


def test_cascades_leave_no_orphans(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    store = Store(spark, str(tmp_path / "all tables"))
    store.adopt({name: f"{data_dir}/odd/{name}.parquet" for name in DATASET_TABLES})
    jobs.delete_venue_cascade(store)
    after = store.tables()
    shows, venues = after["shows"], after["venues"]
    assert venues.filter(F.col("capacity").isNull() | (F.col("capacity") <= 0)).count() == 0
    removed_venues = ds["venues"].join(venues, "venue_id", "left_anti")
    assert shows.join(removed_venues, "venue_id", "left_semi").count() == 0
    removed_shows = ds["shows"].join(shows, "show_id", "left_anti")
    for feed in ("attendance", "bookings"):
        assert after[feed].join(removed_shows, "show_id", "left_semi").count() == 0
    jobs.erase_people(store, ds["erasures"])
    after = store.tables()
    erased = ds["erasures"].select("person_id").distinct()
    for table in ("people", "phones", "artists", "attendance"):
        assert after[table].join(erased, "person_id", "left_semi").count() == 0


def test_rekey_keeps_people_and_retires_old_ids(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    store = Store(spark, str(tmp_path / "rekey"))
    store.adopt({name: f"{data_dir}/odd/{name}.parquet" for name in DATASET_TABLES})
    statuses = jobs.rekey_people_job(store, ds["person_rekeys"])
    applied = statuses.filter(F.col("status") == "applied")
    after = store.tables()
    people = after["people"]
    assert people.select("person_id").distinct().count() == ds["people"].select("person_id").distinct().count()
    for table in ("people", "phones", "artists", "attendance", "bookings"):
        written = after[table]
        assert written.count() == ds[table].count()
        assert written.join(applied.select(F.col("old_person_id").alias("person_id")), "person_id", "left_semi").count() == 0
    assert statuses.count() == ds["person_rekeys"].count()


def test_strict_admission_writes_nothing_on_rejection(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    target = tmp_path / "attendance"
    try:
        jobs.admit_attendance_strict(ds, str(target))
    except jobs.StrictAdmissionError as failure:
        row = failure.summary.first()
        assert row.rejected_rows == failure.rejected_rows > 0 and row.admitted_rows == 0
    else:
        raise AssertionError("strict admission did not signal failure")
    assert not target.exists()


def test_strict_admission_writes_a_clean_feed(spark, data_dir, tmp_path):
    ds = load_dataset(spark, f"{data_dir}/odd")
    clean = admission.admit_attendance_feed(ds).filter(F.col("rule").isNull()).select("seq")
    ds = {**ds, "attendance": ds["attendance"].join(clean, "seq", "left_semi")}
    target = tmp_path / "attendance"
    row = jobs.admit_attendance_strict(ds, str(target)).first()
    assert row.rejected_rows == 0 and row.admitted_rows == row.feed_rows
    assert spark.read.parquet(str(target)).count() == row.feed_rows


def test_publish_round_trip_keeps_rows_and_types(spark, data_dir, tmp_path):
    from aforo.functions.columns import start_seconds

    ds = load_dataset(spark, f"{data_dir}/odd")
    store = Store(spark, str(tmp_path / "published"))
    counts = {r.table_name: r.row_count for r in jobs.publish_dataset(ds, store).collect()}
    for name in DATASET_TABLES:
        given = ds[name]
        if name == "shows":
            given = given.withColumn("start_sec", start_seconds(F.col("start_time"))).drop("start_time")
        back = store.tables()[name]
        assert back.schema.simpleString() == given.schema.simpleString(), name
        assert back.exceptAll(given).count() == 0 and given.exceptAll(back).count() == 0, name
        assert counts[name] == given.count()


def test_an_update_leaves_a_consistent_database(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    given = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    store = Store(spark, str(tmp_path / "database"))
    stored = {name: given(f"stored_{name}") for name in ("attendance", "bookings")}
    requests = [given(name) for name in ("new_shows", "new_catalog_rows", "erasures", "person_rekeys")]
    report = {r.table_name: r for r in jobs.update_database(load_dataset(spark, root), stored, *requests, store).collect()}
    final = store.tables()
    assert set(report) == set(final) == set(DATASET_TABLES)
    for name, r in report.items():
        assert r.final_rows == r.stored_rows + r.inserted_rows - r.removed_rows == final[name].count(), name
        assert r.inserted_rows >= 0 and r.removed_rows >= 0 and r.changed_rows <= r.final_rows, name
    assert sum(r.inserted_rows for r in report.values()) and report["people"].removed_rows and report["people"].changed_rows
    keys = {name: [ROW_KEY[name]] for name in CATALOG_TABLES} | {name: ["person_id", "show_id"] for name in FEED_TABLES}
    for name, key in keys.items():
        assert final[name].groupBy(*key).count().filter("count > 1").count() == 0, name
    for link in CASCADE_LINKS:
        orphans = final[link.child].filter(F.col(link.column).isNotNull()).join(
            final[link.parent].select(F.col(link.parent_column).alias(link.column)), link.column, "left_anti"
        )
        assert orphans.count() == 0, link
    held = final["shows"].filter("venue_id IS NOT NULL AND show_date IS NOT NULL AND start_sec IS NOT NULL")
    assert held.groupBy("venue_id", "show_date", "start_sec").count().filter("count > 1").count() == 0
    assert final["people"].join(requests[2], "person_id", "left_semi").join(
        requests[3].select(F.col("new_person_id").alias("person_id")), "person_id", "left_anti"
    ).count() == 0
