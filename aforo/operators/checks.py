"""Data-quality checks: the declared constraints of the dataset, as reports.

Parquet tables accept any value, so the constraints the schema declares
(text widths, NOT NULL, email and phone forms, positive amounts, rating
range, primary and unique keys, venue slots, foreign keys) are checked here.
Each check returns the offending rows. Violations are found with
``filter(~valid)`` style predicates, so a NULL never counts as a violation
unless the check is about NULLs. Feeds are taken once per ``seq``.

Key checks (primary key, unique names, venue slots) aggregate the smallest
key per group and join it back, rather than ranking inside a window, so a
group of any size is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from aforo.functions.columns import fold_name, is_valid_email, is_valid_phone, start_seconds
from aforo.functions.frames import union_all
from aforo.operators.feeds import distinct_seq
from aforo.schema import FEE_LIMIT, LINKS, PRICE_LIMIT, RENT_LIMIT, ROW_KEY, SPECS
from aforo.session import materialize
from aforo.sources.tables import Dataset

def _row_key(table: str) -> F.Column:
    return F.col(ROW_KEY[table]).cast("string")


def _explode_flags(df: DataFrame, table: str, flags: dict[str, F.Column]) -> DataFrame:
    """One output row per (row, flagged column) from a single scan of ``df``."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    return (
        df.select(_row_key(table).alias("row_key"), F.filter(names, lambda x: x.isNotNull()).alias("_flags"))
        .select(F.lit(table).alias("table_name"), "row_key", F.explode("_flags").alias("column_name"))
    )


def type_flags(table: str) -> dict[str, F.Column]:
    """Per column, the condition under which a value does not fit its declared type."""
    flags = {c: F.length(F.col(c)) > w for c, w in SPECS[table].widths.items()}
    if table == "venues":
        flags["rent"] = F.abs(F.col("rent")) >= F.lit(RENT_LIMIT).cast(DecimalType(12, 2))
    if table == "shows":
        flags["ticket_price"] = F.abs(F.col("ticket_price")) >= F.lit(PRICE_LIMIT).cast(DecimalType(12, 2))
        flags["start_time"] = F.col("start_time").isNotNull() & start_seconds(F.col("start_time")).isNull()
    if table == "bookings":
        flags = {"fee": F.abs(F.col("fee")) >= F.lit(FEE_LIMIT).cast(DecimalType(12, 2))}
    return flags


def check_types(ds: Dataset) -> DataFrame:
    """Values too long for their text width, too wide for their decimal, or start
    times that are not times; one row per (row, column)."""
    parts = [
        _explode_flags(ds[t], t, type_flags(t))
        for t in ("people", "phones", "activities", "venues", "shows", "artists")
    ]
    parts.append(_explode_flags(distinct_seq(ds["bookings"]), "bookings", type_flags("bookings")))
    return union_all(parts)


#: Copies of a row that are expanded at once.
CHUNK_COPIES = 4096


def not_null_flags(table: str) -> dict[str, F.Column]:
    return {c: F.col(c).isNull() for c in SPECS[table].not_null}


def check_not_null(ds: Dataset) -> DataFrame:
    """Missing phone, capacity, rent, show date, start time or ticket price."""
    phones = ds["phones"].filter(F.col("phone").isNull()).select(
        F.lit("phones").alias("table_name"),
        F.col("person_id").cast("string").alias("row_key"),
        F.lit("phone").alias("column_name"),
    )
    return union_all([
        phones,
        _explode_flags(ds["venues"], "venues", not_null_flags("venues")),
        _explode_flags(ds["shows"], "shows", not_null_flags("shows")),
    ])


def check_email(ds: Dataset) -> DataFrame:
    """People whose email is present but not a well-formed address."""
    people = ds["people"]
    return people.filter(F.col("email").isNotNull() & ~is_valid_email(F.col("email"))).select("person_id", "email")


def check_phone(ds: Dataset) -> DataFrame:
    """Phone rows whose number is present but not exactly nine digits."""
    phones = ds["phones"]
    return phones.filter(F.col("phone").isNotNull() & ~is_valid_phone(F.col("phone"))).select("phone", "person_id")


def check_positive(ds: Dataset) -> DataFrame:
    """Venue capacities and booking fees that are zero or negative."""
    venues = ds["venues"].filter(F.col("capacity") <= 0).select(
        F.lit("venues").alias("table_name"),
        F.col("venue_id").cast("string").alias("row_key"),
        F.col("capacity").cast(DecimalType(12, 2)).alias("value"),
    )
    fees = distinct_seq(ds["bookings"]).filter(F.col("fee") <= 0).select(
        F.lit("bookings").alias("table_name"),
        F.col("seq").cast("string").alias("row_key"),
        F.col("fee").cast(DecimalType(12, 2)).alias("value"),
    )
    return venues.unionByName(fees)


def check_rating_range(ds: Dataset) -> DataFrame:
    """Attendance rows whose rating is present and outside 0-5."""
    return (
        distinct_seq(ds["attendance"])
        .filter(~F.col("rating").between(0, 5))
        .select("seq", "rating")
    )


def repeated_pairs(feed: DataFrame, table: str) -> DataFrame:
    """Feed rows whose (person_id, show_id) is null or repeats a smaller seq."""
    rows = materialize(distinct_seq(feed).select("seq", "person_id", "show_id"))
    null_part = F.col("person_id").isNull() | F.col("show_id").isNull()
    nulls = rows.filter(null_part).select("seq", "person_id", F.lit("null").alias("reason"))
    keyed = rows.filter(~null_part)
    first = keyed.groupBy("person_id", "show_id").agg(F.min("seq").alias("_first"))
    repeats = (
        keyed.join(first, ["person_id", "show_id"])
        .filter(F.col("seq") != F.col("_first"))
        .select("seq", "person_id", F.lit("repeat").alias("reason"))
    )
    return nulls.unionByName(repeats).select(
        F.lit(table).alias("table_name"), F.col("seq").cast("string").alias("row_key"), "person_id", "reason"
    )


def repeated_keys(df: DataFrame, key: str, owner: str) -> DataFrame:
    """Rows of ``df`` that repeat a key, keeping one row per key.

    The kept row has the smallest ``owner`` (nulls last); every other row,
    exact copies of the kept one included, is returned. Rows are counted per
    (key, owner) first, so a key held by very many rows is combined map-side.
    Columns: the key, the owner and ``copies`` (how many times the row repeats).
    """
    counted = df.filter(F.col(key).isNotNull()).groupBy(key, owner).agg(F.count(F.lit(1)).alias("_n"))
    kept = counted.groupBy(key).agg(F.min(owner).alias("_kept"))
    return (
        counted.join(kept, key)
        .withColumn("copies", F.when(F.col(owner).eqNullSafe(F.col("_kept")), F.col("_n") - 1).otherwise(F.col("_n")))
        .filter(F.col("copies") > 0)
        .select(key, owner, "copies")
    )


def repeat_rows(df: DataFrame) -> DataFrame:
    """Expand a ``copies`` count of 1 or more into that many identical rows.

    Copies are dealt out in chunks of ``CHUNK_COPIES``, so a row with very many is expanded by many tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn("_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(CHUNK_COPIES).cast("long"))))
    dealt = chunks.repartition(parts, *df.columns, "_before")
    size = F.least(F.col("copies") - F.col("_before"), F.lit(CHUNK_COPIES)).cast("int")
    return dealt.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).drop("_i", "_before", "copies")


def check_primary_key(ds: Dataset) -> DataFrame:
    """Missing or repeated keys: attendance and booking pairs, and phone numbers."""
    phones = ds["phones"]
    phone_nulls = phones.filter(F.col("phone").isNull()).select(
        F.lit("phones").alias("table_name"), F.col("phone").alias("row_key"), "person_id", F.lit("null").alias("reason")
    )
    phone_repeats = repeat_rows(repeated_keys(phones, "phone", "person_id")).select(
        F.lit("phones").alias("table_name"), F.col("phone").alias("row_key"), "person_id", F.lit("repeat").alias("reason")
    )
    return union_all([
        repeated_pairs(ds["attendance"], "attendance"),
        repeated_pairs(ds["bookings"], "bookings"),
        phone_nulls,
        phone_repeats,
    ])


def duplicate_names(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Rows whose name equals another row's name ignoring case and accents, all but
    the one with the smallest id. Columns: id, name."""
    keyed = df.filter(F.col(name_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(name_col).alias("name"), fold_name(F.col(name_col)).alias("_folded")
    )
    first = keyed.groupBy("_folded").agg(F.min("id").alias("_first"))
    return keyed.join(first, "_folded").filter(F.col("id") != F.col("_first")).select("id", "name")


def check_unique_names(ds: Dataset) -> DataFrame:
    """Activity, venue and stage names that repeat an earlier name."""
    parts = [
        duplicate_names(ds[t], id_col, SPECS[t].unique_name).select(F.lit(t).alias("table_name"), "id", "name")
        for t, id_col in (("activities", "activity_id"), ("venues", "venue_id"), ("artists", "person_id"))
    ]
    return union_all(parts)


def taken_slots(shows: DataFrame) -> DataFrame:
    """Shows whose (venue, date, start) is already held by a show with a smaller id.

    ``shows`` must carry ``start_sec``. Shows without a venue or start time are exempt.
    """
    keyed = shows.filter(F.col("venue_id").isNotNull() & F.col("start_sec").isNotNull() & F.col("show_date").isNotNull())
    slot = ["venue_id", "show_date", "start_sec"]
    first = keyed.groupBy(*slot).agg(F.min("show_id").alias("_first"))
    return keyed.join(first, slot).filter(F.col("show_id") != F.col("_first")).drop("_first")


def check_venue_slot(ds: Dataset) -> DataFrame:
    """Shows taking a venue, date and start time already held by another show."""
    shows = ds["shows"].select("show_id", "venue_id", "show_date", start_seconds(F.col("start_time")).alias("start_sec"))
    return taken_slots(shows).select("show_id", "venue_id", "show_date", "start_sec")


def check_foreign_key(ds: Dataset) -> DataFrame:
    """Every non-null reference to a missing parent row, over all links.

    Each child table is read once, a feed with one row per ``seq``. All references are then stacked
    and looked up together.
    """
    references = []
    for table in dict.fromkeys(link.child for link in LINKS):
        links = [link for link in LINKS if link.child == table]
        child = ds[table].select(*dict.fromkeys([ROW_KEY[table], *(link.column for link in links)]))
        child = distinct_seq(child) if "seq" in child.columns else child
        held = F.array(*[
            F.struct(F.lit(link.column).alias("column_name"), F.lit(link.parent).alias("parent"), F.col(link.column).cast("long").alias("missing_id"))
            for link in links
        ])
        references.append(child.select(F.lit(table).alias("table_name"), _row_key(table).alias("row_key"), F.inline(held)))
    parents = [
        ds[parent].select(F.lit(parent).alias("parent"), F.col(column).cast("long").alias("missing_id"))
        for parent, column in dict.fromkeys((link.parent, link.parent_column) for link in LINKS)
    ]
    missing = union_all(references).filter("missing_id IS NOT NULL").join(union_all(parents), ["parent", "missing_id"], "left_anti")
    return missing.select("table_name", "row_key", "column_name", "missing_id")


def audience_of(attendance: DataFrame, shows: DataFrame) -> DataFrame:
    """Different people recorded at each of ``shows`` (show_id): show_id, attendees. Other shows' rows are dropped first."""
    return (
        attendance.select("show_id", "person_id")
        .join(shows.select("show_id"), "show_id", "left_semi")
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("attendees"))
    )


def check_move_capacity(ds: Dataset) -> DataFrame:
    """Each requested venue change judged against the new venue's capacity.

    A move is refused only when both venues are known and differ, the new
    capacity is known, and the show's current audience exceeds it.
    """
    moves = distinct_seq(ds["show_moves"]).select("seq", "show_id", "new_venue_id")
    audience = audience_of(ds["attendance"], moves)
    capacity = ds["venues"].select(F.col("venue_id").alias("new_venue_id"), "capacity")
    refused = (
        F.col("venue_id").isNotNull()
        & F.col("new_venue_id").isNotNull()
        & (F.col("venue_id") != F.col("new_venue_id"))
        & F.col("capacity").isNotNull()
        & (F.col("attendees") > F.col("capacity"))
    )
    return (
        moves.join(ds["shows"].select("show_id", "venue_id"), "show_id")
        .join(capacity, "new_venue_id", "left")
        .join(audience, "show_id", "left")
        .withColumn("attendees", F.coalesce(F.col("attendees"), F.lit(0)).cast("long"))
        .select("seq", "show_id", "attendees", "capacity", (~refused).alias("admitted"))
    )
