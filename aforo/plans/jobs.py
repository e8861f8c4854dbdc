"""End-to-end jobs: validate, admit, change and publish the dataset, writing results.

Every job reads its inputs lazily, writes its outputs to a folder it is given
(never over the tables it reads), and returns the re-read report. Writing a
stage and reading it back also cuts the plan's lineage, so a lost executor
recomputes from the written stage rather than from the raw feeds.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import start_seconds
from aforo.functions.frames import union_all
from aforo.operators import admission
from aforo.operators.cascade import delete_stored, rekey_statuses, rekey_stored
from aforo.operators.checks import audience_of, duplicate_names, repeat_rows, repeated_keys, taken_slots
from aforo.operators.feeds import distinct_seq
from aforo.operators.inserts import judge_catalog_rows, local_flags
from aforo.plans import reports
from aforo.schema import CATALOG_TABLES, DATASET_TABLES, FEED_TABLES, ROW_KEY
from aforo.session import materialize
from aforo.sources.store import Store
from aforo.sources.tables import Dataset, load_typed, read_text_shows, register_views

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it re-read."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _count_report(before: Dataset, after: Dataset, tables: tuple[str, ...]) -> DataFrame:
    """table_name, removed_rows, remaining_rows for each table."""
    parts = []
    for name in tables:
        b = before[name].select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
        a = after[name].select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
        parts.append(
            b.unionByName(a)
            .agg(F.sum("_b").alias("_before"), F.sum("_a").alias("_after"))
            .select(
                F.lit(name).alias("table_name"),
                (F.coalesce(F.col("_before"), F.lit(0)) - F.coalesce(F.col("_after"), F.lit(0))).cast("long").alias("removed_rows"),
                F.coalesce(F.col("_after"), F.lit(0)).cast("long").alias("remaining_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _delete_job(store: Store, table: str, doomed: DataFrame) -> DataFrame:
    before = store.tables()
    delete_stored(store, table, doomed)
    return _count_report(before, store.tables(), tuple(before))


def delete_venue_cascade(store: Store) -> DataFrame:
    """Remove venues with a missing or non-positive capacity, their shows, and those
    shows' attendance and bookings, from the tables of ``store``."""
    doomed = store.tables()["venues"].filter(F.col("capacity").isNull() | (F.col("capacity") <= 0)).select("venue_id")
    return _delete_job(store, "venues", doomed)


def delete_activity_cascade(store: Store) -> DataFrame:
    """Remove activities with no usable name and everything staged for them."""
    name = F.regexp_replace(F.col("activity_name"), r"^\s+|\s+\z", "")
    unnamed = F.col("activity_name").isNull() | (name == "")
    return _delete_job(store, "activities", store.tables()["activities"].filter(unnamed).select("activity_id"))


def erase_people(store: Store, requests: DataFrame) -> DataFrame:
    """Remove every person named in the erasure ``requests`` and all rows that depend on them."""
    known = store.tables()["people"].select("person_id")
    return _delete_job(store, "people", requests.select("person_id").join(known, "person_id", "left_semi"))


def rekey_people_job(store: Store, requests: DataFrame) -> DataFrame:
    """Apply the ``requests`` to change person ids that break no key, in every table; returns each with its status."""
    statuses = materialize(rekey_statuses(requests, store.tables()["people"]))
    applied = statuses.filter(F.col("status") == "applied")
    rekey_stored(store, "people", applied.select(F.col("old_person_id").alias("old_key"), F.col("new_person_id").alias("new_key")))
    return statuses


def apply_show_moves(ds: Dataset, out: str) -> DataFrame:
    """Judge requested venue changes in seq order and write the updated shows.

    Rules, first that applies: repeat (an earlier move names the same show),
    foreign_key, capacity (the new venue is smaller than the audience),
    venue_slot (the target slot is held by another show, or taken by an
    earlier applied move; slots freed by moves stay taken).
    """
    shows = ds["shows"].select("show_id", "venue_id", "show_date", admission.start_of(ds["shows"]))
    moves = distinct_seq(ds["show_moves"]).select("seq", "show_id", "new_venue_id")
    first = moves.groupBy("show_id").agg(F.min("seq").alias("_first_move"))
    audience = audience_of(ds["attendance"], first).withColumnRenamed("attendees", "_audience")
    targets = ds["venues"].select(F.col("venue_id").alias("new_venue_id"), F.col("capacity").alias("_capacity"), F.lit(True).alias("_target_known"))
    holders = shows.filter(F.col("venue_id").isNotNull() & F.col("start_sec").isNotNull()).groupBy(
        F.col("venue_id").alias("new_venue_id"), "show_date", "start_sec"
    ).agg(F.count(F.lit(1)).alias("_holders"))
    own_slot = (F.col("venue_id") == F.col("new_venue_id")).cast("int")
    rows = (
        moves.join(first, "show_id")
        .join(shows.withColumn("_show_known", F.lit(True)), "show_id", "left")
        .join(targets, "new_venue_id", "left")
        .join(audience, "show_id", "left")
        .join(holders, ["new_venue_id", "show_date", "start_sec"], "left")
        .withColumn("_others", F.coalesce(F.col("_holders"), F.lit(0)) - F.coalesce(own_slot, F.lit(0)))
    )
    slot_usable = F.col("new_venue_id").isNotNull() & F.col("start_sec").isNotNull()
    rows = rows.withColumn(
        "rule",
        admission.first_rule(
            ("repeat", F.col("seq") != F.col("_first_move")),
            ("foreign_key", F.col("_show_known").isNull() | (F.col("new_venue_id").isNotNull() & F.col("_target_known").isNull())),
            (
                "capacity",
                F.col("venue_id").isNotNull() & F.col("new_venue_id").isNotNull() & (F.col("venue_id") != F.col("new_venue_id"))
                & F.col("_capacity").isNotNull() & (F.coalesce(F.col("_audience"), F.lit(0)) > F.col("_capacity")),
            ),
            ("venue_slot", slot_usable & (F.col("_others") > 0)),
        ),
    )
    decided, rest = admission.split_by_rule(rows)
    rest = admission.first_per_key(rest, ["new_venue_id", "show_date", "start_sec"], "venue_slot")
    judged = write_table(
        decided.unionByName(rest).select(
            "seq", "show_id", F.col("venue_id").alias("old_venue_id"), "new_venue_id", "rule"
        ),
        f"{out}/moves",
    )
    applied = judged.filter(F.col("rule").isNull()).select("show_id", F.col("new_venue_id").alias("_new"), F.lit(True).alias("_moved"))
    original = ds["shows"]
    updated = original.join(applied, "show_id", "left").select(
        *[F.when(F.col("_moved"), F.col("_new")).otherwise(F.col("venue_id")).alias("venue_id") if c == "venue_id" else F.col(c)
          for c in original.columns]
    )
    write_table(updated, f"{out}/shows")
    write_table(judged.filter(F.col("rule").isNotNull()), f"{out}/refused_moves")
    return judged.orderBy("seq")


class StrictAdmissionError(RuntimeError):
    """Raised when an all-or-nothing admission finds a row it must reject.

    ``summary`` holds the one-row report (feed_rows, rejected_rows, admitted_rows).
    """

    def __init__(self, summary: DataFrame, feed_rows: int, rejected_rows: int):
        super().__init__(f"{rejected_rows} of {feed_rows} rows rejected; nothing was written")
        self.summary = summary
        self.feed_rows = feed_rows
        self.rejected_rows = rejected_rows


def admit_attendance_job(ds: Dataset, out: str, as_of: str = admission.DEFAULT_AS_OF) -> DataFrame:
    """Admit the attendance feed into an empty table; write admitted rows to
    ``out/attendance`` and rejected rows with their rule to ``out/quarantine``."""
    outcome = write_table(admission.admit_attendance_feed(ds, as_of), f"{out}/outcome")
    write_table(outcome.filter(F.col("rule").isNull()).drop("rule"), f"{out}/attendance")
    write_table(outcome.filter(F.col("rule").isNotNull()), f"{out}/quarantine")
    return outcome


def admit_booking_job(ds: Dataset, out: str) -> DataFrame:
    """Admit the booking feed into an empty table, writing admitted and rejected rows."""
    outcome = write_table(admission.admit_booking_feed(ds), f"{out}/outcome")
    write_table(outcome.filter(F.col("rule").isNull()).drop("rule"), f"{out}/bookings")
    write_table(outcome.filter(F.col("rule").isNotNull()), f"{out}/quarantine")
    return outcome


def _store(outcome: DataFrame, stored: DataFrame, table: str, out: str) -> DataFrame:
    """Write outcome, stored and admitted rows together, and refused rows, each to a new folder."""
    outcome = write_table(outcome, f"{out}/outcome")
    admitted = outcome.filter(F.col("rule").isNull()).select(stored.columns)
    write_table(stored.unionByName(admitted), f"{out}/{table}")
    write_table(outcome.filter(F.col("rule").isNotNull()), f"{out}/quarantine")
    return outcome


def admit_attendance_into_stored(
    ds: Dataset, stored: DataFrame, out: str, as_of: str = admission.DEFAULT_AS_OF
) -> DataFrame:
    """Admit the attendance feed after the ``stored`` rows (person_id, show_id, rating).

    A stored pair holds one seat however often it is repeated; pairs that come again are refused, and so
    is whoever comes after a show's last seat. Writes the new table and the refused rows with their rule.
    """
    pairs = materialize(stored.select("person_id", "show_id").distinct())
    seats = pairs.groupBy("show_id").agg(F.count(F.lit(1)).alias("admitted"))
    outcome = admission.admit_attendance(
        ds["attendance"], ds["people"], ds["shows"], ds["venues"], as_of, pairs, seats
    )
    return _store(outcome, stored, "attendance", out)


def admit_bookings_into_stored(ds: Dataset, stored: DataFrame, out: str) -> DataFrame:
    """Admit the booking feed after the ``stored`` rows (person_id, show_id, fee), whose pairs and whose
    artists' dates and start times are taken. Writes the new table and the refused rows with their rule."""
    pairs = materialize(stored.select("show_id", "person_id").distinct())
    slots = pairs.join(admission.booking_slots(ds), "show_id").select("person_id", "show_date", "start_sec")
    outcome = admission.admit_bookings(ds["bookings"], ds["artists"], ds["shows"], pairs, slots)
    return _store(outcome.drop("show_date", "start_sec"), stored, "bookings", out)


def admit_attendance_strict(ds: Dataset, target: str, as_of: str = admission.DEFAULT_AS_OF) -> DataFrame:
    """All-or-nothing admission: write the feed to ``target`` only if no row is rejected.

    Returns one row (feed_rows, rejected_rows, admitted_rows) on success. When
    any row is rejected nothing is written, the row is logged, and
    :class:`StrictAdmissionError` carrying it is raised.
    """
    outcome = admission.admit_attendance_feed(ds, as_of)
    summary = outcome.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count("rule").alias("rejected_rows"),
    ).withColumn("admitted_rows", F.when(F.col("rejected_rows") == 0, F.col("feed_rows")).otherwise(F.lit(0)))
    row = summary.first()
    report = summary.sparkSession.createDataFrame([row], summary.schema)
    if row["rejected_rows"]:
        log.error("strict admission refused: %s", row.asDict())
        raise StrictAdmissionError(report, row["feed_rows"], row["rejected_rows"])
    write_table(outcome.drop("rule"), target)
    return report


def _rules_array(flags: list[tuple[str, F.Column]]) -> F.Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def _with_rules(df: DataFrame, table: str, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``_rules``: the row-local rules broken, plus foreign_key against written parents.

    Materialised once, since both the written table and the quarantine read it.
    """
    flags = local_flags(table)
    for i, (column, parent, parent_col) in enumerate(parents):
        flag = f"_p{i}"
        keys = parent.select(F.col(parent_col).alias(column), F.lit(True).alias(flag)).distinct()
        df = df.join(keys, column, "left")
        flags.append(("foreign_key", F.col(column).isNotNull() & F.col(flag).isNull()))
    return materialize(df.withColumn("_rules", _rules_array(flags)))


def _quarantine(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(ROW_KEY[table]).cast("string").alias("row_key"),
        F.explode("_rules").alias("rule"),
    )


def ingest_catalog(ds: Dataset, out: str) -> DataFrame:
    """Type and validate the six catalog tables; write valid rows and the quarantine.

    Row-local rules and foreign keys (against the rows actually written for
    the parent table) come first; primary key, unique name and venue slot are
    then judged only among rows that broke nothing else. A row is written iff
    it breaks no rule. Shows are written with ``start_sec`` for ``start_time``.
    """
    quarantine = []
    written: Dataset = {}

    def finish(table: str, ruled: DataFrame, key_flagged: DataFrame | None, clean: DataFrame) -> None:
        quarantine.append(_quarantine(ruled.filter(F.size("_rules") > 0), table))
        if key_flagged is not None:
            quarantine.append(key_flagged)
        written[table] = write_table(clean, f"{out}/{table}")

    people = _with_rules(ds["people"], "people", [])
    finish("people", people, None, people.filter(F.size("_rules") == 0).drop("_rules"))

    phones = _with_rules(ds["phones"], "phones", [("person_id", written["people"], "person_id")])
    clean_phones = phones.filter(F.size("_rules") == 0).select("phone", "person_id")
    extra = repeated_keys(clean_phones, "phone", "person_id")
    phone_flags = repeat_rows(extra).select(
        F.lit("phones").alias("table_name"), F.col("phone").alias("row_key"), F.lit("primary_key").alias("rule")
    )
    kept_phones = clean_phones.groupBy("phone").agg(F.min("person_id").alias("person_id"))
    finish("phones", phones, phone_flags, kept_phones)

    for table, id_col, parents in (
        ("artists", "person_id", [("person_id", written["people"], "person_id")]),
        ("activities", "activity_id", []),
        ("venues", "venue_id", []),
    ):
        ruled = _with_rules(ds[table], table, parents)
        clean = ruled.filter(F.size("_rules") == 0).select(*ds[table].columns)
        name_col = {"artists": "stage_name", "activities": "activity_name", "venues": "venue_name"}[table]
        dups = duplicate_names(clean, id_col, name_col).select(F.col("id").alias(id_col))
        flagged = dups.select(F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("row_key"), F.lit("unique").alias("rule"))
        kept = load_typed(clean.join(dups, id_col, "left_anti"), table)
        finish(table, ruled, flagged, kept)

    shows = _with_rules(
        ds["shows"], "shows",
        [("venue_id", written["venues"], "venue_id"), ("activity_id", written["activities"], "activity_id")],
    )
    clean_shows = shows.filter(F.size("_rules") == 0).select(*ds["shows"].columns).withColumn(
        "start_sec", start_seconds(F.col("start_time"))
    )
    taken = taken_slots(clean_shows).select("show_id")
    slot_flags = taken.select(F.lit("shows").alias("table_name"), F.col("show_id").cast("string").alias("row_key"), F.lit("venue_slot").alias("rule"))
    typed = load_typed(clean_shows.join(taken, "show_id", "left_anti").drop("start_sec"), "shows")
    finish("shows", shows, slot_flags, typed)

    report = quarantine[0]
    for q in quarantine[1:]:
        report = report.unionByName(q)
    return write_table(report, f"{out}/quarantine")


def venue_double_booking_audit(ds: Dataset, out: str) -> DataFrame:
    """Venue slots that two or more shows hold once the requested moves are applied, with those shows."""
    apply_show_moves(ds, out)
    shows = ds["shows"].sparkSession.read.parquet(f"{out}/shows")
    start = start_seconds(F.col("start_time")).alias("start_sec")
    return (
        shows.select("show_id", "venue_id", "show_date", start)
        .filter(F.col("venue_id").isNotNull() & F.col("start_sec").isNotNull())
        .groupBy("venue_id", "show_date", "start_sec")
        .agg(F.count(F.lit(1)).alias("show_count"), F.array_sort(F.collect_list("show_id")).alias("show_ids"))
        .filter(F.col("show_count") >= 2)
    )


def insert_catalog_delivery(ds: Dataset, new_shows: DataFrame, new_rows: DataFrame, out: str) -> DataFrame:
    """Insert delivered rows into the catalog that ``ingest_catalog`` stores, parents before their children.

    ``new_shows`` holds shows as text, ``new_rows`` rows of the other five tables, each for the table in its
    ``table_name``. Writes the six tables with stored and inserted rows, and the refused rows of each with the
    rule they break. Returns a row per delivered row: from_table, row_id and rule (null: inserted).
    """
    ingest_catalog(ds, f"{out}/stored")
    spark = new_rows.sparkSession
    tables: Dataset = {}
    outcome = []
    for table in ("people", "phones", "artists", "activities", "venues", "shows"):
        stored = spark.read.parquet(f"{out}/stored/{table}")
        if table == "shows":
            source, rows = "new_shows", read_text_shows(new_shows).withColumn("seq", F.col("show_id"))
        else:
            own = new_rows.filter(F.col("table_name") == table)
            source, rows = "new_catalog_rows", own.select(F.col("row_id").alias("seq"), *stored.columns)
        judged = write_table(judge_catalog_rows(rows, table, stored, tables), f"{out}/judged/{table}")
        inserted = judged.filter(F.col("rule").isNull()).select(*[F.col(f.name).cast(f.dataType) for f in stored.schema])
        tables[table] = write_table(stored.unionByName(inserted), f"{out}/{table}")
        write_table(judged.filter(F.col("rule").isNotNull()), f"{out}/refused/{table}")
        outcome.append(judged.select(F.lit(source).alias("from_table"), F.col("seq").alias("row_id"), "rule"))
    strays = new_rows.filter(~F.col("table_name").isin([t for t in tables if t != "shows"]))
    refused = write_table(strays.withColumn("rule", F.lit("type")), f"{out}/refused/other")
    outcome.append(refused.select(F.lit("new_catalog_rows").alias("from_table"), "row_id", "rule"))
    return union_all(outcome)


def rebuild_database(ds: Dataset, store: Store, as_of: str = admission.DEFAULT_AS_OF) -> DataFrame:
    """Build all eight tables from the given ones, each checked against those already written.

    The tables become the current build of ``store`` once all are complete, replacing any earlier one, and are
    registered as views with ``show_summary``. Refused rows are written with their rule. Returns table_name,
    input_rows (a feed's copies count once), written_rows and rejected_rows.
    """
    out = f"{store.folder}/rebuilt-{uuid.uuid4().hex}"
    ingest_catalog(ds, f"{out}/catalog")
    paths = {name: f"{out}/catalog/{name}" for name in CATALOG_TABLES}
    built = {name: store.spark.read.parquet(path) for name, path in paths.items()}
    outcome = {
        "attendance": admission.admit_attendance(ds["attendance"], built["people"], built["shows"], built["venues"], as_of),
        "bookings": admission.admit_bookings(ds["bookings"], built["artists"], built["shows"]).drop("show_date", "start_sec"),
    }
    for name, rows in outcome.items():
        outcome[name] = rows = write_table(rows, f"{out}/outcome/{name}")
        paths[name] = f"{out}/{name}"
        write_table(load_typed(rows.filter(F.col("rule").isNull()).drop("rule"), name), paths[name])
        write_table(rows.filter(F.col("rule").isNotNull()), f"{out}/refused/{name}")
    store.adopt(paths)
    built = store.tables()
    register_views(built, reports.show_summary(built))
    return _count_report({**ds, **outcome}, built, DATASET_TABLES).select(
        "table_name",
        (F.col("removed_rows") + F.col("remaining_rows")).alias("input_rows"),
        F.col("remaining_rows").alias("written_rows"),
        F.col("removed_rows").alias("rejected_rows"),
    )


def _known_pairs(stored: DataFrame, value: str, people: DataFrame, shows: DataFrame) -> DataFrame:
    """Each stored pair once, with its smallest ``value``, if its person and its show exist."""
    pairs = stored.groupBy("person_id", "show_id").agg(F.min(value).alias(value))
    return pairs.join(people, "person_id", "left_semi").join(shows, "show_id", "left_semi")


def update_database(
    ds: Dataset, stored: Dataset, new_shows: DataFrame, new_rows: DataFrame, erasures: DataFrame, rekeys: DataFrame,
    store: Store, as_of: str = admission.DEFAULT_AS_OF,
) -> DataFrame:
    """Bring the whole database up to date: deliveries for all tables, venue moves, erasures, then id changes.

    ``ds`` holds the stored catalog, the new attendance and bookings and the ``show_moves``; ``stored`` the attendance
    and bookings from before. Every step works on the tables that the step before left. The eight tables become the
    current build of ``store``; refused rows and requests are written with their rule beside them. Returns for each table
    stored_rows, inserted_rows, removed_rows (by erasures), changed_rows (another venue or person id) and final_rows.
    """
    spark, out = store.spark, f"{store.folder}/update-{uuid.uuid4().hex}"
    read = lambda path: spark.read.parquet(f"{out}/{path}")
    insert_catalog_delivery(ds, new_shows, new_rows, f"{out}/catalog")
    before = {name: read(f"catalog/stored/{name}") for name in CATALOG_TABLES}
    for name, value, people in (("attendance", "rating", "people"), ("bookings", "fee", "artists")):
        known = _known_pairs(stored[name], value, before[people], before["shows"])
        before[name] = write_table(known, f"{out}/before/{name}")

    now = {**ds, **{name: read(f"catalog/{name}") for name in CATALOG_TABLES}}
    admit_attendance_into_stored(now, before["attendance"], f"{out}/attendance", as_of)
    admit_bookings_into_stored(now, before["bookings"], f"{out}/bookings")
    for name in FEED_TABLES:
        now[name] = write_table(load_typed(read(f"{name}/{name}"), name), f"{out}/typed/{name}")
    moves = apply_show_moves(now, f"{out}/moves")

    paths = {name: f"{out}/catalog/{name}" for name in CATALOG_TABLES} | {name: f"{out}/typed/{name}" for name in FEED_TABLES}
    store.adopt(paths | {"shows": f"{out}/moves/shows"})
    inserted = store.tables()
    unknown = erasures.join(inserted["people"], "person_id", "left_anti").withColumn("rule", F.lit("unknown"))
    write_table(unknown, f"{out}/refused/erasures")
    erase_people(store, erasures)
    statuses = rekey_people_job(store, rekeys).withColumnRenamed("status", "rule")
    write_table(statuses.filter("rule != 'applied'"), f"{out}/refused/person_rekeys")

    final = store.tables()
    new_ids = statuses.filter("rule = 'applied'").select(F.col("new_person_id").alias("person_id"))
    changed = {name: df.join(new_ids, "person_id", "left_semi") for name, df in final.items() if "person_id" in df.columns}
    changed["shows"] = moves.filter(F.col("rule").isNull() & ~F.col("old_venue_id").eqNullSafe(F.col("new_venue_id")))
    stages = {"stored": before, "inserted": inserted, "changed": changed, "final": final}
    counts = union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "n")
        for stage, tables in stages.items() for name, df in tables.items()
    ])
    rows = counts.groupBy("table_name").pivot("stage", list(stages)).agg(F.sum("n")).fillna(0)
    return rows.select(
        "table_name",
        F.col("stored").alias("stored_rows"),
        (F.col("inserted") - F.col("stored")).alias("inserted_rows"),
        (F.col("inserted") - F.col("final")).alias("removed_rows"),
        F.col("changed").alias("changed_rows"),
        F.col("final").alias("final_rows"),
    )


def publish_dataset(ds: Dataset, store: Store) -> DataFrame:
    """Write the eight tables (shows with ``start_sec``) as the current build of ``store``, read them back,
    and register every table and the ``show_summary`` view by name for SQL. Returns table_name and row_count."""
    tables = {name: ds[name] for name in DATASET_TABLES}
    tables["shows"] = ds["shows"].withColumn("start_sec", start_seconds(F.col("start_time"))).drop("start_time")
    store.publish(tables)
    reread = store.tables()
    register_views(reread, reports.show_summary(reread))
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in reread.items()])


def nightly_show_summary(ds: Dataset, out: str, as_of: str = admission.DEFAULT_AS_OF) -> DataFrame:
    """Ingest the catalog, admit the attendance feed against it, and publish the
    per-show summary over the admitted data."""
    ingest_catalog(ds, f"{out}/catalog")
    spark = ds["shows"].sparkSession
    catalog = {name: spark.read.parquet(f"{out}/catalog/{name}") for name in ("people", "venues", "activities", "shows")}
    outcome = admission.admit_attendance(ds["attendance"], catalog["people"], catalog["shows"], catalog["venues"], as_of)
    outcome = write_table(outcome, f"{out}/admission")
    admitted = write_table(outcome.filter(F.col("rule").isNull()).drop("rule"), f"{out}/attendance")
    write_table(outcome.filter(F.col("rule").isNotNull()), f"{out}/attendance_quarantine")
    summary = reports.show_summary({**catalog, "attendance": admitted})
    return write_table(summary, f"{out}/show_summary")
