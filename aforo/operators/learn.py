"""Learned estimates: missing ratings and demand for future shows.

Ratings lean on both the show and the person, so a missing rating is
predicted by a regularised baseline model, global mean plus a per-show and a
per-person offset, fitted by a few rounds of alternating least squares. Each
round is two grouped sums and two joins over the rated pairs, so it runs at
any size and no group is gathered in one task. Demand is forecast per show as
the records that its promotion spending buys on average, times a shrunken
factor for its spending band, price band, venue, activity, weekday and month,
learned from the shows already held; shrinkage keeps a factor near one
wherever the groups show no real difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import normalize_type
from aforo.operators.feeds import attendance_pairs, distinct_seq

# Shrinkage of the show and person offsets towards zero, in ratings' worth.
SHOW_SHRINK = 5.0
PERSON_SHRINK = 5.0
ROUNDS = 4


def rating_pairs(ds) -> DataFrame:
    """Distinct (person, show) pairs of known people and shows with their first rating."""
    return (
        attendance_pairs(ds["attendance"])
        .join(ds["people"].select("person_id"), "person_id", "left_semi")
        .join(ds["shows"].select("show_id"), "show_id", "left_semi")
        .select("person_id", "show_id", "rating")
    )


def is_held_out(pairs: DataFrame) -> F.Column:
    """Rated pairs kept out of training to measure accuracy: (person + show) mod 10 = 0."""
    return F.col("rating").isNotNull() & (F.pmod(F.col("person_id") + F.col("show_id"), F.lit(10)) == 0)


def fit_rating_offsets(train: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit mean + show offset + person offset to ``train`` (person_id, show_id, rating).

    Returns (mean as a one-row DataFrame, show offsets, person offsets); each
    offset table is checkpointed so rounds do not stack up their plans.
    """
    train = train.select("person_id", "show_id", F.col("rating").cast("double").alias("r")).checkpoint()
    mean = train.agg(F.avg("r").alias("mu")).checkpoint()
    mu = mean.select("mu").scalar()
    person = train.select("person_id").distinct().withColumn("bp", F.lit(0.0))
    show = None
    for _ in range(rounds):
        show = (
            train.join(person, "person_id")
            .groupBy("show_id")
            .agg((F.sum(F.col("r") - mu - F.col("bp")) / (F.count(F.lit(1)) + SHOW_SHRINK)).alias("bs"))
            .checkpoint()
        )
        person = (
            train.join(show, "show_id")
            .groupBy("person_id")
            .agg((F.sum(F.col("r") - mu - F.col("bs")) / (F.count(F.lit(1)) + PERSON_SHRINK)).alias("bp"))
            .checkpoint()
        )
    return mean, show, person


def predict_missing_ratings(ds) -> DataFrame:
    """Predicted rating in [0, 5] for every unrated or held-out pair; never trained on held-out pairs."""
    pairs = rating_pairs(ds)
    held = is_held_out(pairs)
    train = pairs.filter(F.col("rating").isNotNull() & ~held)
    mean, show, person = fit_rating_offsets(train)
    mu = mean.select("mu").scalar()
    targets = pairs.filter(F.col("rating").isNull() | held).select("person_id", "show_id")
    raw = F.lit(mu) + F.coalesce(F.col("bs"), F.lit(0.0)) + F.coalesce(F.col("bp"), F.lit(0.0))
    return (
        targets.join(show, "show_id", "left")
        .join(person, "person_id", "left")
        .select("person_id", "show_id", F.least(F.greatest(raw, F.lit(0.0)), F.lit(5.0)).cast("double").alias("predicted_rating"))
    )


def show_features(ds, promotions: DataFrame) -> DataFrame:
    """Per show: demand (attendance records, distinct seq) and what is known in advance; ``spend`` is null if none is known."""
    records = distinct_seq(ds["attendance"]).groupBy("show_id").agg(F.count(F.lit(1)).alias("records"))
    activities = ds["activities"].select("activity_id", normalize_type(F.col("activity_type")).alias("activity_type"))
    spend = promotions.filter(F.col("spend") > 0).groupBy("show_id").agg(F.sum("spend").cast("double").alias("spend"))
    band = lambda amount: F.floor(F.log2(F.when(amount > 0, amount.cast("double"))) * 2)
    return (
        ds["shows"].select("show_id", "venue_id", "activity_id", "show_date", "ticket_price")
        .join(activities, "activity_id", "left")
        .join(records, "show_id", "left")
        .join(spend, "show_id", "left")
        .select(
            "show_id",
            "show_date",
            F.coalesce(F.col("records"), F.lit(0)).cast("double").alias("records"),
            "spend",
            F.coalesce(band(F.col("spend")), F.lit(-99)).alias("spend_band"),
            F.coalesce(band(F.col("ticket_price")), F.lit(-99)).alias("price_band"),
            F.coalesce(F.col("venue_id"), F.lit(-1)).alias("venue_id"),
            F.coalesce(F.col("activity_type"), F.lit("(none)")).alias("activity_type"),
            F.dayofweek("show_date").alias("weekday"),
            F.month("show_date").alias("month"),
        )
    )


# Shrinkage of each demand factor towards one, in average shows' worth of records.
DEMAND_SHRINK = 50.0
DEMAND_FACTORS = ("spend_band", "price_band", "venue_id", "activity_type", "weekday", "month")


def forecast_demand(train: DataFrame, shows: DataFrame) -> DataFrame:
    """Add ``predicted_records``, the expected number of records, to ``shows``, learned from ``train``.

    Each factor is the ratio of actual to predicted records in its group, given the factors before it:
    one grouped sum and one join. Sums of records, unlike means of their logs, keep the forecast's total right.
    """
    rate = train.agg(
        F.avg("records").alias("mean"),
        F.avg(F.when(F.col("spend").isNull(), F.col("records"))).alias("without"),
        F.try_divide(F.sum(F.when(F.col("spend").isNotNull(), F.col("records"))), F.sum("spend")).alias("per_unit"),
    ).first()
    mean = rate["mean"] or 0.0
    without = F.lit(mean if rate["without"] is None else rate["without"])
    base = F.coalesce(F.col("spend") * F.lit(rate["per_unit"]).cast("double"), without)
    train, shows = (df.withColumn("predicted_records", base) for df in (train, shows))
    for name in DEMAND_FACTORS:
        worth = F.lit(DEMAND_SHRINK * mean + 1e-9)
        factor = train.groupBy(name).agg(
            ((F.sum("records") + worth) / (F.sum("predicted_records") + worth)).alias("_factor")
        ).checkpoint()
        scaled = F.col("predicted_records") * F.coalesce(F.col("_factor"), F.lit(1.0))
        train, shows = (df.join(factor, name, "left").withColumn("predicted_records", scaled).drop("_factor") for df in (train, shows))
    return shows


def forecast_show_demand(ds, promotions: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Forecast attendance records for every show after ``as_of``, learned from shows held by then."""
    features = show_features(ds, promotions).checkpoint()
    held = F.col("show_date") <= F.to_date(F.lit(as_of))
    return forecast_demand(features.filter(held), features.filter(~held)).select("show_id", "show_date", "predicted_records")
