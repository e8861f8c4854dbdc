"""Admission of feed rows under the box-office rules, in arrival (``seq``) order.

The rules of the original database ran once per inserted row: a show may not
exceed its venue's capacity, an artist may not play two shows at the same
date and start time, and a rating may not precede its show. Inserting one row
at a time is inherently sequential, but each rule reduces to an order
statistic once rows that break an earlier rule are set aside:

* a row breaking a row-local rule never takes a seat or a slot;
* the first row of a (person, show) pair is the only one that can be stored;
* a show admits exactly its earliest ``capacity`` surviving rows, because a
  rejected row never frees or takes a seat;
* an artist keeps the earliest surviving booking per (date, start time).

So admission is a handful of joins, aggregations and a skew-safe rank, with
the same admitted set as one-at-a-time insertion. Every function returns one
row per distinct ``seq`` with a nullable ``rule``: null means admitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from aforo.functions.columns import start_seconds
from aforo.functions.frames import union_all
from aforo.operators.feeds import distinct_seq
from aforo.operators.ordering import large_groups, rank_by_seq
from aforo.schema import FEE_LIMIT
from aforo.session import materialize
from aforo.sources.tables import Dataset

DEFAULT_AS_OF = "2026-06-30"


def first_rule(*rules: tuple[str, F.Column]) -> F.Column:
    """The name of the first rule whose condition holds, else null."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def split_by_rule(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("rule").isNotNull()), df.filter(F.col("rule").isNull())


def first_per_key(df: DataFrame, key: list[str], rule: str, seen: DataFrame | None = None) -> DataFrame:
    """Set ``rule`` on every row of ``df`` except the smallest seq of each key.

    Keys listed in ``seen`` (already stored) are taken for every row. Rows
    with a null key part are left as they are. The smallest seq per key is a
    partial aggregation joined back on the key.
    """
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.filter(has_key)
    first = keyed.groupBy(*key).agg(F.min("seq").alias("_first"))
    taken = F.col("seq") != F.col("_first")
    if seen is not None:
        keyed = keyed.join(seen.select(*key).distinct().withColumn("_seen", F.lit(True)), key, "left")
        taken = taken | F.col("_seen").isNotNull()
    marked = keyed.join(first, key).withColumn(
        "rule", F.when(taken, F.lit(rule)).otherwise(F.col("rule"))
    ).drop("_first", "_seen")
    return marked.unionByName(df.filter(~has_key))


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Drop copies (equal ``seq``) and set ``rule`` to primary_key on all but the first row of each (person, show).

    Only rows without a ``rule`` take a pair; pairs with ``_seen`` are taken for every row. Copies have the same
    pair, so one pass over the rows by pair does both; rows with a rule are spread by their ``seq``.
    """
    is_open = F.col("rule").isNull()
    inside = Window.partitionBy("person_id", "show_id", F.when(~is_open, F.col("seq"))).orderBy("seq")
    taken = F.col("_seen").isNotNull() | (F.col("_place") > 1)
    return (
        rows.withColumns({"_place": F.row_number().over(inside), "_before": F.lag("seq").over(inside)})
        .filter(F.col("_before").isNull() | (F.col("_before") != F.col("seq")))
        .withColumn("rule", F.when(is_open & taken, F.lit("primary_key")).otherwise(F.col("rule")))
        .drop("_place", "_before", "_seen")
    )


def within_capacity(df: DataFrame, capacity_col: str = "capacity", rule: str = "capacity") -> DataFrame:
    """Set ``rule`` on rows beyond their show's capacity, earliest seq first.

    A null capacity means no limit; zero or less admits nothing.
    """
    limited, unlimited = df.filter(F.col(capacity_col).isNotNull()), df.filter(F.col(capacity_col).isNull())
    ranked = rank_by_seq(limited, ["show_id"], "_rank")
    ranked = ranked.withColumn(
        "rule",
        F.when(F.col("_rank") > F.greatest(F.col(capacity_col), F.lit(0)), F.lit(rule)).otherwise(F.col("rule")),
    )
    return ranked.drop("_rank").unionByName(unlimited)


def _seat_whole_shows(rows: DataFrame) -> DataFrame:
    """``within_capacity`` for rows with and without a ``rule``, which take no seat, where each show fits one task."""
    is_open = F.col("rule").isNull()
    so_far = Window.partitionBy("show_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = F.col("_rank") > F.greatest(F.col("capacity"), F.lit(0))
    return (
        rows.withColumn("_rank", F.count(F.when(is_open, 1)).over(so_far))
        .withColumn("rule", F.when(is_open & F.col("capacity").isNotNull() & full, F.lit("capacity")).otherwise(F.col("rule")))
        .drop("_rank")
    )


def _show_limits(ds: Dataset) -> DataFrame:
    """Per show: its date and the capacity of its venue when known (null = no limit)."""
    venues = ds["venues"].select("venue_id", "capacity")
    return ds["shows"].select("show_id", "show_date", "venue_id").join(venues, "venue_id", "left").select(
        "show_id", "show_date", "capacity", F.lit(True).alias("_show_known")
    )


def admit_within_capacity(ds: Dataset) -> DataFrame:
    """The capacity rule alone, into an empty table: per show, the earliest
    ``capacity`` rows are admitted and the rest rejected."""
    rows = distinct_seq(ds["attendance"]).select("seq", "show_id").withColumn("rule", F.lit(None).cast("string"))
    rows = materialize(rows.join(_show_limits(ds).select("show_id", "capacity"), "show_id", "left"))
    return within_capacity(rows).select("seq", "show_id", F.col("rule").isNull().alias("admitted"))


def start_of(shows: DataFrame) -> F.Column:
    """Start of each show in seconds, which is stored so or as text."""
    start = F.col("start_sec") if "start_sec" in shows.columns else start_seconds(F.col("start_time"))
    return start.alias("start_sec")


def _slots(shows: DataFrame) -> DataFrame:
    return shows.select("show_id", "show_date", start_of(shows), F.lit(True).alias("_show_known"))


def booking_slots(ds: Dataset) -> DataFrame:
    return _slots(ds["shows"])


def admit_without_clash(ds: Dataset) -> DataFrame:
    """The clash rule alone, into an empty table: an artist keeps the earliest
    booking per show date and start time; later ones are rejected."""
    rows = materialize(
        distinct_seq(ds["bookings"]).select("seq", "person_id", "show_id")
        .withColumn("rule", F.lit(None).cast("string"))
        .join(booking_slots(ds), "show_id", "left")
    )
    marked = first_per_key(rows, ["person_id", "show_date", "start_sec"], "artist_clash")
    return marked.select("seq", "person_id", "show_id", F.col("rule").isNull().alias("admitted"))


def admit_timely_ratings(ds: Dataset, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows rating a show dated after ``as_of`` (only dates compared): the rejected rows."""
    return (
        distinct_seq(ds["attendance"])
        .filter(F.col("rating").isNotNull())
        .join(ds["shows"].select("show_id", "show_date"), "show_id")
        .filter(F.col("show_date") > F.to_date(F.lit(as_of)))
        .select("seq", "show_id", "show_date", "rating")
    )


def admit_attendance(
    feed: DataFrame,
    people: DataFrame,
    shows: DataFrame,
    venues: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seen_pairs: DataFrame | None = None,
    admitted_per_show: DataFrame | None = None,
) -> DataFrame:
    """Admit an attendance feed; one row per distinct seq.

    Rules, first that applies: rating_range, foreign_key, future_rating,
    primary_key (a pair already seen among rows passing the rules above),
    capacity (the show's venue is full). Columns: seq, person_id, show_id,
    rating, rule. Into an empty table by default; ``seen_pairs`` (person_id,
    show_id) and ``admitted_per_show`` (show_id, admitted) describe rows
    stored before, all with smaller seq.
    """
    limits = shows.select("show_id", "show_date", "venue_id").join(
        venues.select("venue_id", "capacity"), "venue_id", "left"
    ).select("show_id", "show_date", "capacity", F.lit(True).alias("_show_known"))
    if admitted_per_show is not None:  # what is left of each show's seats
        free = F.greatest(F.col("capacity"), F.lit(0)) - F.coalesce(F.col("admitted"), F.lit(0))
        limits = limits.join(admitted_per_show.select("show_id", "admitted"), "show_id", "left").withColumn(
            "capacity", F.when(F.col("capacity").isNotNull(), free)
        ).drop("admitted")
    feed = feed.select("seq", "person_id", "show_id", "rating")
    # Few people are unknown, so looking these up moves no feed rows, however many people there are.
    strangers = materialize(feed.select("person_id").distinct().join(people, "person_id", "left_anti"))
    rows = feed.join(strangers.withColumn("_stranger", F.lit(True)), "person_id", "left")
    if seen_pairs is None:
        rows = rows.withColumn("_seen", F.lit(None).cast("boolean"))
    else:
        seen = seen_pairs.select("person_id", "show_id").distinct().withColumn("_seen", F.lit(True))
        rows = rows.join(seen, ["person_id", "show_id"], "left")

    def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
        rated = F.col("rating").isNotNull()
        rule = first_rule(
            ("rating_range", rated & ~F.col("rating").between(0, 5)),
            ("foreign_key", F.col("person_id").isNull() | F.col("_stranger").isNotNull() | F.col("_show_known").isNull()),
            ("future_rating", rated & (F.col("show_date") > F.to_date(F.lit(as_of)))),
        )
        rows = rows.join(limits, "show_id", "left").withColumn("rule", rule)
        return first_deliveries(rows.select("seq", "person_id", "show_id", "rating", "capacity", "rule", "_seen"))

    # A show's rows are brought together once, for its limits, its pairs and its seats. Those of large shows
    # are spread by pair and then by block instead.
    columns = ["seq", "person_id", "show_id", "rating", "rule"]
    large = materialize(large_groups(feed, ["show_id"]))
    if large.isEmpty():
        return _seat_whole_shows(judged(rows.repartition("show_id"), limits)).select(columns)
    large = F.broadcast(large)
    small = judged(rows.join(large, "show_id", "left_anti").repartition("show_id"), limits)
    spread = judged(rows.join(large, "show_id", "left_semi"), F.broadcast(limits.join(large, "show_id", "left_semi")))
    refused, rest = split_by_rule(materialize(spread))
    return union_all([df.select(columns) for df in (_seat_whole_shows(small), refused, within_capacity(rest))])


def admit_bookings(
    feed: DataFrame,
    artists: DataFrame,
    shows: DataFrame,
    seen_pairs: DataFrame | None = None,
    held_slots: DataFrame | None = None,
) -> DataFrame:
    """Admit a booking feed; one row per distinct seq.

    Rules, first that applies: positive (fee zero or less), type (fee too
    wide), foreign_key (unknown show or a person who is not an artist),
    primary_key (pair already seen), artist_clash (the artist already holds
    that show date and start time). Columns: seq, person_id, show_id, fee, rule.
    Into an empty table by default; ``seen_pairs`` (show_id, person_id) and
    ``held_slots`` (person_id, show_date, start_sec) describe stored rows.
    """
    slots = _slots(shows)
    known_artists = artists.select("person_id", F.lit(True).alias("_artist_known")).dropDuplicates(["person_id"])
    rows = (
        distinct_seq(feed).select("seq", "person_id", "show_id", "fee")
        .join(known_artists, "person_id", "left")
        .join(slots, "show_id", "left")
    )
    rows = rows.withColumn(
        "rule",
        first_rule(
            ("positive", F.col("fee") <= 0),
            ("type", F.abs(F.col("fee")) >= F.lit(FEE_LIMIT).cast(DecimalType(12, 2))),
            ("foreign_key", F.col("_artist_known").isNull() | F.col("_show_known").isNull()),
        ),
    )
    early, rest = split_by_rule(materialize(rows))
    rest = materialize(first_per_key(rest, ["show_id", "person_id"], "primary_key", seen_pairs))
    repeated, rest = split_by_rule(rest)
    clashes = first_per_key(rest, ["person_id", "show_date", "start_sec"], "artist_clash", held_slots)
    return union_all([early, repeated, clashes]).select(
        "seq", "person_id", "show_id", F.col("fee").cast(DecimalType(12, 2)).alias("fee"), "rule",
        "show_date", "start_sec",
    )


def admit_attendance_feed(ds: Dataset, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return admit_attendance(ds["attendance"], ds["people"], ds["shows"], ds["venues"], as_of)


def admit_booking_feed(ds: Dataset) -> DataFrame:
    return admit_bookings(ds["bookings"], ds["artists"], ds["shows"]).drop("show_date", "start_sec")


def audit_over_capacity(ds: Dataset) -> DataFrame:
    """Stored shows whose distinct attendees already exceed their venue's capacity."""
    audience = ds["attendance"].select("show_id", "person_id").distinct().groupBy("show_id").agg(
        F.count(F.lit(1)).alias("attendees")
    )
    return (
        ds["shows"].select("show_id", "venue_id")
        .join(ds["venues"].select("venue_id", "capacity").filter(F.col("capacity").isNotNull()), "venue_id")
        .join(audience, "show_id")
        .filter(F.col("attendees") > F.col("capacity"))
        .select("show_id", "venue_id", "capacity", "attendees", (F.col("attendees") - F.col("capacity")).alias("excess"))
    )


def audit_artist_clashes(ds: Dataset) -> DataFrame:
    """Artists holding two or more shows at one date and start time in stored bookings."""
    pairs = ds["bookings"].select("show_id", "person_id").distinct()
    return (
        pairs.join(booking_slots(ds).filter(F.col("start_sec").isNotNull()), "show_id")
        .groupBy("person_id", "show_date", "start_sec")
        .agg(F.count(F.lit(1)).alias("show_count"))
        .filter(F.col("show_count") >= 2)
    )


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def audit_early_ratings(ds: Dataset) -> DataFrame:
    """Ratings captured (UTC date of recorded_at) before the show's date."""
    return (
        distinct_seq(ds["attendance"])
        .filter(F.col("rating").isNotNull())
        .join(ds["shows"].select("show_id", "show_date"), "show_id")
        .filter(utc_date(F.col("recorded_at")) < F.col("show_date"))
        .select("seq", "show_id", "recorded_at", "show_date")
    )


def sold_out_shows(ds: Dataset, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shows the feed fills exactly to capacity, the row that took the last seat,
    and how many rows were turned away for lack of seats."""
    outcome = admit_attendance_feed(ds, as_of)
    per_show = outcome.groupBy("show_id").agg(
        F.count(F.when(F.col("rule").isNull(), 1)).alias("admitted"),
        F.max(F.when(F.col("rule").isNull(), F.col("seq"))).alias("last_seat_seq"),
        F.count(F.when(F.col("rule") == "capacity", 1)).alias("turned_away"),
    )
    venues = ds["venues"].select("venue_id", "capacity").filter(F.col("capacity") > 0)
    return (
        ds["shows"].select("show_id", "venue_id")
        .join(venues, "venue_id")
        .join(per_show, "show_id")
        .filter(F.col("admitted") == F.col("capacity"))
        .select("show_id", "capacity", "last_seat_seq", "turned_away")
    )


def rejection_summary(ds: Dataset, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per feed and rule (null = admitted): rows with that outcome and their share."""
    att = admit_attendance_feed(ds, as_of).select(F.lit("attendance").alias("feed"), "rule")
    book = admit_booking_feed(ds).select(F.lit("bookings").alias("feed"), "rule")
    counts = att.unionByName(book).groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("feed").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "feed").select(
        "feed", "rule", "rows", (F.col("rows") / F.col("_total")).cast("double").alias("share")
    )
