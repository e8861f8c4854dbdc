"""Feed normalisation and the per-show aggregates most reports share.

Feeds deliver some rows twice with the same ``seq``; those copies are one
row. The stored relation is keyed by ``(person_id, show_id)``: a pair's
values are those of its earliest delivery. Aggregating to pairs and then to
shows keeps every step a partial (map-side) aggregation, so a hot show or a
hot pair never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import clean_rating, positive_fee


def distinct_seq(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies carry identical values."""
    return feed.dropDuplicates(["seq"])


def attendance_pairs(attendance: DataFrame) -> DataFrame:
    """Distinct (person_id, show_id) pairs with the rating of their earliest row.

    ``min_by`` keeps a null rating of the earliest row (not rated) and runs as
    a hash aggregate with a map-side partial step. Ratings outside 0-5 count
    as not rated. Columns: person_id, show_id,
    first_seq, rating.
    """
    return (
        attendance.groupBy("person_id", "show_id")
        .agg(F.min("seq").alias("first_seq"), F.min_by("rating", "seq").alias("_rating"))
        .select("person_id", "show_id", "first_seq", clean_rating(F.col("_rating")).alias("rating"))
    )


def show_attendance(pairs: DataFrame) -> DataFrame:
    """Per show: attendees (pairs), ratings (non-null) and rating_sum."""
    return pairs.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("attendees"),
        F.count("rating").alias("ratings"),
        F.sum("rating").cast("long").alias("rating_sum"),
    )


def booking_pairs(bookings: DataFrame) -> DataFrame:
    """Distinct (show_id, person_id) pairs with the fee of their earliest row.

    A fee of zero or less counts as unknown (null). Columns: show_id,
    person_id, first_seq, fee.
    """
    return (
        bookings.groupBy("show_id", "person_id")
        .agg(F.min("seq").alias("first_seq"), F.min_by("fee", "seq").alias("_fee"))
        .select("show_id", "person_id", "first_seq", positive_fee(F.col("_fee")).alias("fee"))
    )


def show_fees(pairs: DataFrame) -> DataFrame:
    """Per show: booked (pairs), fee_sum of the known fees (null if none), fees known."""
    return pairs.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("booked"),
        F.sum("fee").alias("fee_sum"),
        F.count("fee").alias("fees_known"),
    )


def redelivery_report(ds) -> DataFrame:
    """Per feed: rows, distinct seq, and rows delivered more than once."""
    parts = []
    for feed in ("attendance", "bookings", "show_moves"):
        parts.append(
            ds[feed].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq"))
            .select(F.lit(feed).alias("feed"), "rows", "distinct_seq", (F.col("rows") - F.col("distinct_seq")).alias("redelivered"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrivals(ds, slack_hours: int = 1) -> DataFrame:
    """Attendance rows captured more than ``slack_hours`` before the latest capture
    time among rows with a smaller seq; ``lateness_us`` is the gap in microseconds."""
    from aforo.operators.ordering import max_before_seq
    from aforo.session import materialize

    rows = materialize(distinct_seq(ds["attendance"]).select("seq", "recorded_at"))
    high = max_before_seq(rows, "recorded_at", "_high")
    gap = F.unix_micros(F.col("_high")) - F.unix_micros(F.col("recorded_at"))
    return high.filter(gap > slack_hours * 3_600_000_000).select("seq", "recorded_at", gap.alias("lateness_us"))
