"""Reports over the cultural-events dataset.

Each report takes a :data:`Dataset` (table name -> DataFrame) and returns a
lazy DataFrame. Facts are aggregated to one row per show before they meet the
dimension tables, so joins never fan out and every aggregation is partial
(map-side) first. Averages and percentages are exact: they are computed from
integer sums and counts and rounded half up once; comparisons with a mean are
cross-multiplied rather than divided.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from aforo.functions.columns import (
    exact_ratio_key,
    is_valid_email,
    is_valid_phone,
    normalize_type,
    round_ratio_half_up,
    utc_day,
)
from aforo.operators.feeds import (
    attendance_pairs,
    booking_pairs,
    distinct_seq,
    show_attendance,
    show_fees,
)
from aforo.sources.tables import Dataset


def _dec(col, precision: int, scale: int):
    return col.cast(DecimalType(precision, scale))


def _att(ds: Dataset) -> DataFrame:
    return show_attendance(attendance_pairs(ds["attendance"]))


def show_summary(ds: Dataset) -> DataFrame:
    """Per show with a known venue and activity: attendees, mean rating, revenue.

    A show nobody attends has 0 attendees, revenue 0 and no rating.
    """
    shows = ds["shows"].select(
        "show_id", "show_name", "venue_id", "activity_id", "show_date", "ticket_price"
    )
    venues = ds["venues"].select("venue_id", "venue_name")
    activities = ds["activities"].select("activity_id", "activity_name")
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    return (
        shows.join(venues, "venue_id")
        .join(activities, "activity_id")
        .join(_att(ds), "show_id", "left")
        .select(
            "show_id",
            "show_name",
            "venue_name",
            "activity_name",
            "show_date",
            _dec(F.col("ticket_price"), 10, 2).alias("ticket_price"),
            attendees.alias("attendees"),
            round_ratio_half_up(F.col("rating_sum"), F.col("ratings"), 2, 10).alias("avg_rating"),
            _dec(attendees.cast(DecimalType(20, 0)) * F.col("ticket_price"), 22, 2).alias("revenue"),
        )
    )


def shows_per_activity(ds: Dataset) -> DataFrame:
    """Number of shows of every activity, zero for activities never staged."""
    counts = ds["shows"].groupBy("activity_id").agg(F.count(F.lit(1)).alias("show_count"))
    return (
        ds["activities"]
        .select("activity_id", "activity_name")
        .join(counts, "activity_id", "left")
        .select(
            "activity_id",
            "activity_name",
            F.coalesce(F.col("show_count"), F.lit(0)).cast("long").alias("show_count"),
        )
    )


def busiest_dates(ds: Dataset) -> DataFrame:
    """Every date tied for the largest number of shows."""
    counts = ds["shows"].groupBy("show_date").agg(F.count(F.lit(1)).alias("show_count"))
    top = counts.select(F.max("show_count")).scalar()
    return counts.filter(F.col("show_count") == top)


def show_occupancy(ds: Dataset, min_pct: float = 20) -> DataFrame:
    """Shows whose attendees reach ``min_pct`` percent of capacity (rounded to 2 places)."""
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    pct = round_ratio_half_up(attendees * 100, F.col("capacity"), 2, 12)
    return (
        ds["shows"]
        .select("show_id", "show_name", "venue_id")
        .join(ds["venues"].select("venue_id", "capacity"), "venue_id")
        .join(_att(ds), "show_id", "left")
        .select("show_id", "show_name", attendees.alias("attendees"), "capacity", pct.alias("occupancy_pct"))
        .filter(F.col("occupancy_pct") >= F.lit(Decimal(str(min_pct))))
    )


def busy_artists(ds: Dataset) -> DataFrame:
    """Artists with strictly more booked shows than the mean over booked people."""
    per_person = (
        booking_pairs(ds["bookings"])
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("show_count"))
    )
    totals = per_person.select(F.struct(F.sum("show_count").alias("pairs"), F.count(F.lit(1)).alias("people"))).scalar()
    return (
        per_person.filter(F.col("show_count") * totals.getField("people") > totals.getField("pairs"))
        .join(ds["artists"].select("person_id", "stage_name"), "person_id")
        .select("person_id", "stage_name", "show_count")
    )


def rated_shows(ds: Dataset, min_ratings: int = 3) -> DataFrame:
    """Shows with at least ``min_ratings`` ratings, best rounded mean first."""
    return (
        _att(ds)
        .filter(F.col("ratings") >= min_ratings)
        .join(ds["shows"].select("show_id", "show_name"), "show_id")
        .select(
            "show_id",
            "show_name",
            round_ratio_half_up(F.col("rating_sum"), F.col("ratings"), 2, 10).alias("avg_rating"),
            F.col("ratings").cast("long").alias("rating_count"),
        )
        .orderBy(F.desc("avg_rating"), F.asc("show_id"))
    )


def _artist_bookings(ds: Dataset) -> DataFrame:
    """Booking pairs whose person is an artist and whose show exists."""
    return (
        booking_pairs(ds["bookings"])
        .join(ds["artists"].select("person_id"), "person_id", "left_semi")
        .join(ds["shows"].select("show_id"), "show_id", "left_semi")
    )


def top_paid_artists(ds: Dataset) -> DataFrame:
    """The highest-paid artist or artists of each show; all of them when no fee is known.

    The per-show maximum is a partial aggregation joined back, rather than a
    window, so a show with very many bookings is not ranked in one task.
    """
    pairs = _artist_bookings(ds)
    top = pairs.groupBy("show_id").agg(F.max("fee").alias("top_fee"))
    return (
        pairs.join(top, "show_id")
        .filter(F.col("top_fee").isNull() | (F.col("fee") == F.col("top_fee")))
        .join(ds["artists"].select("person_id", "stage_name"), "person_id")
        .join(ds["shows"].select("show_id", "show_name"), "show_id")
        .select("show_id", "person_id", "stage_name", "show_name", _dec(F.col("fee"), 12, 2).alias("fee"))
    )


def _cost_inputs(ds: Dataset) -> DataFrame:
    fees = show_fees(booking_pairs(ds["bookings"]))
    return (
        ds["shows"]
        .select("show_id", "show_name", "ticket_price")
        .join(fees, "show_id")
        .join(_att(ds), "show_id", "left")
        .withColumn("attendees", F.coalesce(F.col("attendees"), F.lit(0)).cast("long"))
    )


def cost_vs_revenue(ds: Dataset) -> DataFrame:
    """Shows whose artist cost exceeds revenue, as the join of bookings and attendance
    on the show inflates both: each fee repeats once per attendee and each attendee
    once per artist. Computed from per-show counts, without building the product."""
    att = F.col("attendees").cast(DecimalType(20, 0))
    cost = F.col("fee_sum") * F.greatest(att, F.lit(1).cast(DecimalType(20, 0)))
    revenue = F.col("booked").cast(DecimalType(20, 0)) * att * F.col("ticket_price")
    return (
        _cost_inputs(ds)
        .select("show_id", "show_name", _dec(cost, 38, 2).alias("artist_cost"), _dec(revenue, 38, 2).alias("revenue"))
        .filter(F.col("artist_cost") > F.col("revenue"))
    )


def loss_making_shows(ds: Dataset) -> DataFrame:
    """Shows whose total artist fees exceed attendees times ticket price."""
    revenue = F.col("attendees").cast(DecimalType(20, 0)) * F.col("ticket_price")
    return (
        _cost_inputs(ds)
        .select("show_id", "show_name", _dec(F.col("fee_sum"), 22, 2).alias("artist_cost"), _dec(revenue, 22, 2).alias("revenue"))
        .filter(F.col("artist_cost") > F.col("revenue"))
    )


def artists_who_attend(ds: Dataset) -> DataFrame:
    """People who are artists and attended at least one show (any show)."""
    return (
        ds["people"]
        .select("person_id", "first_name", "surname1")
        .join(ds["artists"].select("person_id"), "person_id", "left_semi")
        .join(ds["attendance"].select("person_id"), "person_id", "left_semi")
    )


def best_value_shows(ds: Dataset, top: int = 3) -> DataFrame:
    """Shows in the ``top`` distinct values of mean rating per unit of ticket price.

    The rank uses the exact fraction rating_sum / (ratings * price); a zero or
    missing price gives no ratio and ranks after every value.
    """
    price_cents = (F.col("ticket_price") * 100).cast("long")
    rated = (
        _att(ds)
        .filter(F.col("ratings") > 0)
        .join(ds["shows"].select("show_id", "show_name", "ticket_price"), "show_id")
        .withColumn("num", F.col("rating_sum") * 100)
        .withColumn("den", F.col("ratings") * price_cents)
        .withColumn("value", exact_ratio_key(F.col("num"), F.col("den")))
    )
    # The few best values come first, then all shows that have them: no window holds every show.
    best = rated.select(F.col("value").alias("best")).distinct().orderBy(F.desc_nulls_last("best")).limit(top)
    return (
        rated.join(best, F.col("value").eqNullSafe(F.col("best")), "left_semi")
        .select("show_id", "show_name", round_ratio_half_up(F.col("num"), F.col("den"), 3, 12).alias("value_ratio"))
    )


def standout_shows(ds: Dataset, min_rating: float = 4) -> DataFrame:
    """Summary rows with revenue above the mean revenue and a rounded rating of at
    least ``min_rating``, highest revenue first."""
    summary = show_summary(ds)
    totals = summary.select(F.struct(F.sum("revenue").alias("total"), F.count("revenue").alias("n"))).scalar()
    return (
        summary.filter(F.col("revenue") * totals.getField("n") > totals.getField("total"))
        .filter(F.col("avg_rating") >= F.lit(Decimal(str(min_rating))))
        .select("show_id", "show_name", "venue_name", "activity_name", "show_date", "attendees", "avg_rating", "revenue")
        .orderBy(F.desc("revenue"), F.asc("show_id"))
    )


def show_margin(ds: Dataset) -> DataFrame:
    """Per show with a known venue: ticket revenue minus artist fees minus the venue's rent."""
    fees = show_fees(booking_pairs(ds["bookings"])).select("show_id", "fee_sum")
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    revenue = _dec(attendees.cast(DecimalType(20, 0)) * F.col("ticket_price"), 22, 2)
    cost = _dec(F.coalesce(F.col("fee_sum"), F.lit(0)), 22, 2)
    rent = _dec(F.col("rent"), 12, 2)
    return (
        ds["shows"]
        .select("show_id", "venue_id", "ticket_price")
        .join(ds["venues"].select("venue_id", "rent"), "venue_id")
        .join(_att(ds), "show_id", "left")
        .join(fees, "show_id", "left")
        .select(
            "show_id",
            "venue_id",
            attendees.alias("attendees"),
            revenue.alias("revenue"),
            cost.alias("artist_cost"),
            rent.alias("rent"),
            _dec(revenue - cost - rent, 24, 2).alias("margin"),
        )
    )


def artist_earnings(ds: Dataset) -> DataFrame:
    """Per booked artist: shows booked, total and top fee, first and last show date."""
    per_artist = (
        _artist_bookings(ds)
        .join(ds["shows"].select("show_id", "show_date"), "show_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("fee").alias("total_fee"),
            F.max("fee").alias("max_fee"),
            F.min("show_date").alias("first_show_date"),
            F.max("show_date").alias("last_show_date"),
        )
    )
    return per_artist.join(ds["artists"].select("person_id", "stage_name"), "person_id").select(
        "person_id",
        "stage_name",
        "bookings",
        _dec(F.col("total_fee"), 22, 2).alias("total_fee"),
        _dec(F.col("max_fee"), 12, 2).alias("max_fee"),
        "first_show_date",
        "last_show_date",
    )


def venue_utilisation(ds: Dataset) -> DataFrame:
    """Per venue: shows held, attendees, ticket revenue and mean occupancy of its shows.

    All shows of a venue share its capacity, so the mean occupancy is exactly
    total attendees * 100 / (shows * capacity).
    """
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    per_show = (
        ds["shows"]
        .select("show_id", "venue_id", "ticket_price")
        .join(_att(ds), "show_id", "left")
        .select("venue_id", attendees.alias("attendees"), (attendees.cast(DecimalType(20, 0)) * F.col("ticket_price")).alias("revenue"))
    )
    per_venue = per_show.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("shows"),
        F.sum("attendees").alias("attendees"),
        F.sum("revenue").alias("revenue"),
    )
    shows = F.coalesce(F.col("shows"), F.lit(0)).cast("long")
    occupancy = F.when(
        (F.col("capacity") > 0) & (shows > 0),
        round_ratio_half_up(F.col("attendees") * 100, shows * F.col("capacity"), 2, 16),
    )
    return (
        ds["venues"]
        .select("venue_id", "venue_name", "capacity")
        .join(per_venue, "venue_id", "left")
        .select(
            "venue_id",
            "venue_name",
            shows.alias("shows"),
            F.coalesce(F.col("attendees"), F.lit(0)).cast("long").alias("attendees"),
            _dec(F.coalesce(F.col("revenue"), F.lit(0)), 28, 2).alias("revenue"),
            occupancy.alias("mean_occupancy_pct"),
        )
    )


def activity_type_summary(ds: Dataset) -> DataFrame:
    """Per kind of activity (case and spacing ignored): activities, shows, attendees, rating."""
    activities = ds["activities"].select("activity_id", normalize_type(F.col("activity_type")).alias("activity_type"))
    per_type_activities = activities.groupBy("activity_type").agg(F.count(F.lit(1)).alias("activities"))
    per_type_shows = (
        ds["shows"]
        .select("show_id", "activity_id")
        .join(activities, "activity_id")
        .join(_att(ds), "show_id", "left")
        .groupBy("activity_type")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.sum("attendees").alias("attendees"),
            F.sum("ratings").alias("ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return per_type_activities.join(per_type_shows, per_type_activities["activity_type"].eqNullSafe(per_type_shows["activity_type"]), "left").select(
        per_type_activities["activity_type"],
        "activities",
        F.coalesce(F.col("shows"), F.lit(0)).cast("long").alias("shows"),
        F.coalesce(F.col("attendees"), F.lit(0)).cast("long").alias("attendees"),
        round_ratio_half_up(F.col("rating_sum"), F.col("ratings"), 2, 10).alias("avg_rating"),
    )


def monthly_locality_revenue(ds: Dataset) -> DataFrame:
    """Per town (as written) and calendar month: shows, attendees and ticket revenue."""
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    return (
        ds["shows"]
        .select("show_id", "venue_id", "show_date", "ticket_price")
        .join(ds["venues"].select("venue_id", "locality"), "venue_id")
        .join(_att(ds), "show_id", "left")
        .select(
            "locality",
            F.trunc("show_date", "month").alias("month"),
            attendees.alias("attendees"),
            (attendees.cast(DecimalType(20, 0)) * F.col("ticket_price")).alias("revenue"),
        )
        .groupBy("locality", "month")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.sum("attendees").cast("long").alias("attendees"),
            _dec(F.coalesce(F.sum("revenue"), F.lit(0)), 28, 2).alias("revenue"),
        )
    )


TASK_ROWS = 500_000


def loyal_attendees(ds: Dataset, min_shows: int = 10) -> DataFrame:
    """People with at least ``min_shows`` distinct shows attended, with venues and ratings.

    A task gets about ``TASK_ROWS`` rows of whole people, however many there are, as it keeps their venues in memory.
    """
    attendance = ds["attendance"]
    default = int(attendance.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        attendance_pairs(attendance)
        .join(ds["shows"].select("show_id", "venue_id", "show_date"), "show_id")
        .repartition(max(default, attendance.count() // TASK_ROWS), "person_id")
        .join(ds["people"].select("person_id"), "person_id", "left_semi")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.count_distinct("venue_id").alias("venues"),
            F.count("rating").alias("ratings"),
            F.min("show_date").alias("first_date"),
            F.max("show_date").alias("last_date"),
        )
        .filter(F.col("shows") >= min_shows)
    )


def upcoming_unbooked_shows(ds: Dataset, as_of: str = "2026-06-30") -> DataFrame:
    """Shows on or after ``as_of`` with no artist booked, and how many days ahead they are."""
    booked = ds["bookings"].select("show_id", "person_id").join(
        ds["artists"].select("person_id"), "person_id", "left_semi"
    )
    day = F.to_date(F.lit(as_of))
    return (
        ds["shows"]
        .filter(F.col("show_date") >= day)
        .join(booked, "show_id", "left_anti")
        .select("show_id", "show_name", "show_date", "venue_id", F.datediff("show_date", day).alias("days_ahead"))
    )


def people_contacts(ds: Dataset) -> DataFrame:
    """Per person: a well-formed email (or null), the valid phone numbers, and whether
    the person can be reached at all."""
    phones = (
        ds["phones"]
        .filter(is_valid_phone(F.col("phone")))
        .select("person_id", "phone")
        .distinct()
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list("phone")).alias("phones"))
    )
    email = F.when(is_valid_email(F.col("email")) & (F.length("email") <= 50), F.col("email"))
    phone_list = F.coalesce(F.col("phones"), F.array().cast("array<string>"))
    return (
        ds["people"]
        .select("person_id", email.alias("email"))
        .join(phones, "person_id", "left")
        .select(
            "person_id",
            "email",
            phone_list.alias("phones"),
            (F.col("email").isNotNull() | (F.size(phone_list) > 0)).alias("contactable"),
        )
    )


def show_rating_distribution(ds: Dataset) -> DataFrame:
    """Per rated show and rating value 0-5: how many pairs gave it and their share."""
    counts = (
        attendance_pairs(ds["attendance"])
        .filter(F.col("rating").isNotNull())
        .groupBy("show_id", "rating")
        .agg(F.count(F.lit(1)).alias("ratings"))
        .join(ds["shows"].select("show_id"), "show_id", "left_semi")
    )
    per_show = Window.partitionBy("show_id")
    return counts.select(
        "show_id",
        F.col("rating").cast("int").alias("rating"),
        "ratings",
        (F.col("ratings") / F.sum("ratings").over(per_show)).cast("double").alias("share"),
    )


# Shows with more booked artists than this are "big": pairs are never formed inside them.
PAIR_SHOW_LIMIT = 64


def artist_pair_coappearances(ds: Dataset, min_shared: int = 2, big_show: int = PAIR_SHOW_LIMIT) -> DataFrame:
    """Pairs of artists booked together into at least ``min_shared`` shows.

    Pairs are formed only inside shows with at most ``big_show`` artists. For
    bigger shows (a festival with a third of all bookings) pairs are never
    enumerated: a pair that also meets in a small show learns its count of
    shared big shows through each artist's (few) big shows, and a pair that
    meets only in big shows is found inside the intersection of two big
    shows' line-ups, where every pair formed is part of the answer. With
    ``min_shared`` 1, every pair of every show is part of it.
    """
    members = _artist_bookings(ds).select("show_id", "person_id").join(
        ds["shows"].select("show_id", "show_date"), "show_id"
    )
    size = members.groupBy("show_id").agg(F.count(F.lit(1)).alias("_k"))
    sized = members.join(size, "show_id")
    is_big = (F.col("_k") > big_show) & F.lit(min_shared > 1)
    small, big = sized.filter(~is_big).drop("_k"), sized.filter(is_big).drop("_k")

    def pairs_within(df: DataFrame, key: str) -> DataFrame:
        a = df.select(key, F.col("person_id").alias("artist_a"), "show_date")
        b = df.select(key, F.col("person_id").alias("artist_b"))
        return a.join(b, key).filter(F.col("artist_a") < F.col("artist_b"))

    small_pairs = (
        pairs_within(small, "show_id")
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("_small"), F.max("show_date").alias("_small_date"))
    )
    # Big shows shared by a pair that also meets in a small show.
    big_a = big.select(F.col("person_id").alias("artist_a"), "show_id", "show_date")
    big_b = big.select(F.col("person_id").alias("artist_b"), "show_id")
    shared_big = (
        small_pairs.select("artist_a", "artist_b")
        .join(big_a, "artist_a")
        .join(big_b, ["artist_b", "show_id"])
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("_big"), F.max("show_date").alias("_big_date"))
    )
    with_small = (
        small_pairs.join(shared_big, ["artist_a", "artist_b"], "left")
        .select(
            "artist_a",
            "artist_b",
            (F.col("_small") + F.coalesce(F.col("_big"), F.lit(0))).alias("shared_shows"),
            F.greatest("_small_date", "_big_date").alias("last_date"),
        )
    )
    # Pairs meeting only in big shows: both artists in the same two big shows.
    x = big.select(F.col("person_id").alias("_p"), F.col("show_id").alias("show_x"))
    y = big.select(F.col("person_id").alias("_p"), F.col("show_id").alias("show_y"))
    both = x.join(y, "_p").filter(F.col("show_x") < F.col("show_y")).select(
        F.concat_ws("/", F.col("show_x").cast("string"), F.col("show_y").cast("string")).alias("_two"), "_p", "show_x", "show_y"
    )
    only_big_candidates = (
        pairs_within(both.select("_two", F.col("_p").alias("person_id"), F.lit(None).cast("date").alias("show_date")), "_two")
        .select("artist_a", "artist_b")
        .distinct()
        .join(small_pairs.select("artist_a", "artist_b"), ["artist_a", "artist_b"], "left_anti")
    )
    only_big = (
        only_big_candidates.join(big_a, "artist_a")
        .join(big_b, ["artist_b", "show_id"])
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("shared_shows"), F.max("show_date").alias("last_date"))
    )
    return with_small.unionByName(only_big).filter(F.col("shared_shows") >= min_shared).select(
        "artist_a", "artist_b", F.col("shared_shows").cast("long").alias("shared_shows"), "last_date"
    )


def attendee_retention(ds: Dataset) -> DataFrame:
    """Per month in which people saw their first show, and per number of months since: how many of
    them saw a show then, and their share.

    A visit counts in the month of the show. Visits are reduced to a row per person and month
    before anything is compared, so the windows hold a person's months or a cohort's months.
    """
    months = (
        ds["attendance"]
        .select("person_id", "show_id")
        .join(ds["shows"].select("show_id", F.trunc("show_date", "month").alias("month")), "show_id")
        .select("person_id", "month")
        .distinct()
        .join(ds["people"].select("person_id"), "person_id", "left_semi")
    )
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("person_id")))
        .groupBy("cohort", since.cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("people"))
        .withColumn("share", F.col("people") / F.max("people").over(Window.partitionBy("cohort")))
    )


def ticket_sales_curve(ds: Dataset) -> DataFrame:
    """Per show and day before its date: attendees registered that day, and until then in number and share.

    An attendee counts once, on the UTC day of the first registration; those registered after the
    show's date are left out. Attendees are counted per show and day before the show's date is joined.
    """
    daily = (
        ds["attendance"]
        .groupBy("person_id", "show_id")
        .agg(F.min("recorded_at").alias("first"))
        .groupBy("show_id", utc_day(F.col("first")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sold"))
    )
    show = Window.partitionBy("show_id")
    until_then = show.orderBy(F.desc("days_before")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.join(ds["shows"].select("show_id", "show_date"), "show_id")
        .select("show_id", F.datediff("show_date", "day").alias("days_before"), "sold")
        .filter(F.col("days_before") >= 0)
        .withColumn("sold_to_date", F.sum("sold").over(until_then))
        .withColumn("share", F.col("sold_to_date") / F.sum("sold").over(show))
    )


def venue_rent_coverage(ds: Dataset) -> DataFrame:
    """Per venue and calendar month: shows held, ticket revenue, rent charged
    (the venue's rent once per show) and how many times revenue covers rent.

    coverage = revenue / rent charged, rounded half up to 2 places; null when
    no rent is charged. Revenue sums the shows with a known price, 0 if none.
    """
    attendees = F.coalesce(F.col("attendees"), F.lit(0)).cast("long")
    per_show = (
        ds["shows"]
        .select("show_id", "venue_id", "show_date", "ticket_price")
        .join(ds["venues"].select("venue_id", "venue_name", "rent"), "venue_id")
        .join(_att(ds), "show_id", "left")
        .select(
            "venue_id",
            "venue_name",
            F.trunc("show_date", "month").alias("month"),
            (attendees.cast(DecimalType(20, 0)) * F.col("ticket_price")).alias("revenue"),
            "rent",
        )
    )
    monthly = per_show.groupBy("venue_id", "venue_name", "month").agg(
        F.count(F.lit(1)).alias("shows"),
        _dec(F.coalesce(F.sum("revenue"), F.lit(0)), 28, 2).alias("revenue"),
        _dec(F.sum("rent"), 24, 2).alias("rent_charged"),
    )
    revenue_cents = (F.col("revenue") * 100).cast("long")
    rent_cents = (F.col("rent_charged") * 100).cast("long")
    return monthly.withColumn("coverage", round_ratio_half_up(revenue_cents, rent_cents, 2, 20))


def artist_fee_trend(ds: Dataset) -> DataFrame:
    """Per artist and calendar quarter of the show: bookings, bookings with a known
    fee, and their mean fee rounded half up to 2 places (null when none is known)."""
    per_quarter = (
        _artist_bookings(ds)
        .join(ds["shows"].select("show_id", "show_date"), "show_id")
        .groupBy("person_id", F.trunc("show_date", "quarter").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count("fee").alias("known_fees"),
            F.sum((F.col("fee") * 100).cast("long")).alias("_fee_cents"),
        )
    )
    mean_cents = round_ratio_half_up(F.col("_fee_cents"), F.col("known_fees"), 0, 20)
    return per_quarter.select(
        "person_id",
        "quarter",
        "bookings",
        "known_fees",
        _dec(mean_cents / 100, 14, 2).alias("mean_fee"),
    )


def export_personal_data(ds: Dataset) -> DataFrame:
    """Everything held about each person who asks to be erased, as one record per person, good values and bad.

    A person's own rows are gathered in one record; requests name single people, so records stay small.
    """
    asked = ds["erasures"].select("person_id").distinct()
    people = ds["people"].select("person_id", "first_name", "surname1", "surname2", "email").join(asked, "person_id", "left_semi")
    own = lambda table: ds[table].join(people.select("person_id"), "person_id", "left_semi")
    phones = own("phones").groupBy("person_id").agg(F.array_sort(F.collect_set("phone")).alias("phones"))
    artists = own("artists").groupBy("person_id").agg(F.min(F.struct("stage_name", "bio")).alias("artist"))
    shows = ds["shows"].select("show_id", "show_name", "show_date")
    out = people.join(phones, "person_id", "left").join(artists, "person_id", "left")
    for table, value in (("attendance", "rating"), ("bookings", "fee")):
        rows = distinct_seq(own(table)).join(shows, "show_id", "left")
        row = F.struct("seq", "show_id", "show_name", "show_date", value, "recorded_at")
        out = out.join(rows.groupBy("person_id").agg(F.array_sort(F.collect_list(row)).alias(table)), "person_id", "left")
    names = ["person_id", "first_name", "surname1", "surname2", "email"]
    listed = lambda name: F.coalesce(name, F.array()).alias(name)
    return out.select(*names, listed("phones"), "artist.stage_name", "artist.bio", listed("attendance"), listed("bookings"))


def promotion_return(ds: Dataset) -> DataFrame:
    """Visitors, their ticket revenue and the cost per visitor of every promotion.

    A visitor counts on the UTC day of their first record for the show, for the promotion that started last by then
    (the smaller id of those that started together). Visitors are counted per show and day before they meet the
    promotions, so a show with a large audience brings as many rows as it has days.
    """
    pairs = ds["attendance"].groupBy("person_id", "show_id").agg(F.min("recorded_at").alias("first"))
    days = pairs.groupBy("show_id", utc_day(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("visitors"))
    promotions = ds["promotions"].select("promotion_id", "show_id", "spend", "starts_on")
    starts = promotions.filter("starts_on IS NOT NULL").groupBy("show_id", F.col("starts_on").alias("day")).agg(F.min("promotion_id").alias("promotion_id"))
    last = Window.partitionBy("show_id").orderBy("day", F.col("visitors").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        days.unionByName(starts, allowMissingColumns=True)
        .withColumn("promotion_id", F.last("promotion_id", ignorenulls=True).over(last))
        .filter("visitors IS NOT NULL AND promotion_id IS NOT NULL")
        .groupBy("promotion_id")
        .agg(F.sum("visitors").alias("visitors"))
    )
    cents = (F.col("spend") * 100).cast("bigint")
    visitors = F.coalesce("visitors", F.lit(0)).cast("bigint")
    return (
        promotions.join(credited, "promotion_id", "left")
        .withColumn("visitors", visitors)
        .join(ds["shows"].select("show_id", "ticket_price"), "show_id", "left")
        .select(
            "promotion_id",
            "show_id",
            "visitors",
            (F.col("visitors") * F.col("ticket_price")).cast("decimal(22,2)").alias("revenue"),
            F.when(F.col("spend") >= 0, round_ratio_half_up(cents, F.col("visitors") * 100, 2, 12)).alias("cost_per_visitor"),
        )
    )
