"""Streaming jobs over the attendance and booking feeds.

The feeds are read with Structured Streaming (file source, ``maxFilesPerTrigger``
micro-batches) and each micro-batch is handled by ``foreachBatch`` with the
same DataFrame operators as the batch jobs, given state read back from the
committed outputs of earlier batches (see :mod:`aforo.streaming.batches`).
What is looked up by key (stored pairs, seats, booked times, the per-show table) is
kept in buckets, of which a batch reads those of its own keys (see
:mod:`aforo.streaming.state`).

Feeds arrive in ``seq`` order except for redelivered copies, which repeat an
earlier ``seq``; so a row whose ``seq`` is above the largest ``seq`` already
processed is new without any lookup, and only rows at or below it are
checked against the seqs already stored. Admission results equal the batch
admission when the feed is streamed in ``seq`` order, as it is delivered.

Capture times can run late: a row is late when its ``recorded_at`` is more
than the allowed lateness before the largest capture time among rows with a
smaller ``seq``; the running maximum carries from batch to batch as one
value and is exact per row inside a batch. Where rows come out of ``seq`` order,
they and the stored rows after them are judged again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from aforo.functions.columns import round_ratio_half_up
from aforo.operators import admission
from aforo.operators.ordering import max_before_seq
from aforo.streaming.batches import BatchLog, BatchWriter
from aforo.streaming.state import KeyedState

LATE_HOURS = 48
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

_TYPES = {
    "long": LongType(), "int": IntegerType(), "string": StringType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp": TimestampType(), "decimal(12,2)": DecimalType(12, 2),
}


def schema_of(spec: str) -> StructType:
    """A schema from "name type, ..." text, without needing a session."""
    fields = [item.strip().split(" ", 1) for item in spec.split(", ")]
    return StructType([StructField(name, _TYPES[kind]) for name, kind in fields])


PROGRESS_SCHEMA = schema_of("max_seq long, high_us long")


def read_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet data at ``path``, ``max_files`` files per micro-batch.

    ``path`` is a folder of Parquet files or a single file; the streaming file
    source watches folders, so a single file is read as its folder filtered
    to that file name.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = static.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Consume everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _progress(log: BatchLog, batch_id: int) -> tuple[int | None, int | None]:
    row = log.read("progress", PROGRESS_SCHEMA, before=batch_id).agg(
        F.max("max_seq").alias("max_seq"), F.max("high_us").alias("high_us")
    ).first()
    return row["max_seq"], row["high_us"]


def _new_rows(log: BatchLog, seen_table: str, batch: DataFrame, batch_id: int, max_seq: int | None) -> DataFrame:
    """Rows not processed before; copies within the batch stay.

    Rows above the largest seq processed so far are new; rows at or below it
    are redelivered copies unless their seq is missing from ``seen_table``
    (then they arrived out of order and are processed now). The lookup runs
    only when such rows exist.
    """
    if max_seq is None:
        return batch
    fresh = batch.filter(F.col("seq") > F.lit(max_seq))
    older = batch.filter(F.col("seq") <= F.lit(max_seq))
    low, high = older.agg(F.min("seq"), F.max("seq")).first()
    if low is not None:  # files of batches with other seqs are skipped by their statistics
        seen = log.read(seen_table, schema_of("seq long"), before=batch_id).filter(F.col("seq").between(low, high))
        fresh = fresh.unionByName(older.join(seen, "seq", "left_anti"))
    return fresh


def _progress_row(rows: DataFrame, max_seq: int | None, high_us: int | None) -> DataFrame:
    stats = rows.agg(F.max("seq").alias("s"), F.max(F.unix_micros("recorded_at")).alias("h"))
    return stats.select(
        F.greatest(F.col("s"), F.lit(max_seq).cast("long")).alias("max_seq"),
        F.greatest(F.col("h"), F.lit(high_us).cast("long")).alias("high_us"),
    )


ATTENDANCE_OUTCOME = schema_of("seq long, person_id long, show_id long, rating int, rule string")
ALERTS = schema_of("show_id long, capacity int, last_seat_seq long")
SEATS = schema_of("show_id long, admitted long")
PAIR = schema_of("person_id long, show_id long")


def _sum_seats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("show_id").agg(F.sum("admitted").alias("admitted"))


def attendance_admission_handler(
    log: BatchLog, people: DataFrame, shows: DataFrame, venues: DataFrame, as_of: str
) -> Callable[[DataFrame, int], None]:
    """Admit each micro-batch after the rows already stored; raise sold-out alerts."""
    capacities = shows.select("show_id", "venue_id").join(venues.select("venue_id", "capacity"), "venue_id").select(
        "show_id", "capacity"
    ).filter(F.col("capacity") > 0)
    pairs = KeyedState(log, "stored_pairs", PAIR, "show_id")
    seats = KeyedState(log, "seats", SEATS, "show_id", _sum_seats)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        max_seq, high_us = _progress(log, batch_id)
        rows = _new_rows(log, "outcome", batch, batch_id, max_seq)
        touched = pairs.buckets(rows)
        seen, counts = pairs.read(batch_id, touched), seats.read(batch_id, touched)
        outcome = admission.admit_attendance(
            rows, people, shows, venues, as_of,
            seen_pairs=seen, admitted_per_show=counts,
        )
        writer = log.begin(batch_id)
        writer.write("outcome", outcome)
        written = log.spark.read.parquet(f"{log.out}/outcome/batch={batch_id}/attempt={writer.attempt}")
        writer.write("attendance", written.filter(F.col("rule").isNull()).drop("rule"))
        writer.write("quarantine", written.filter(F.col("rule").isNotNull()))
        now = written.filter(F.col("rule").isNull()).groupBy("show_id").agg(
            F.count(F.lit(1)).alias("_new"), F.max("seq").alias("last_seat_seq")
        )
        alerts = (
            now.join(capacities, "show_id")
            .join(counts, "show_id", "left")
            .filter(F.coalesce(F.col("admitted"), F.lit(0)) + F.col("_new") == F.col("capacity"))
            .select("show_id", "capacity", "last_seat_seq")
        )
        writer.write("alerts", alerts)
        seats.add(writer, now.select("show_id", F.col("_new").alias("admitted")))
        pairs.add(writer, written.filter(F.col("rule").isNull() | (F.col("rule") == "capacity")))
        writer.write("progress", _progress_row(rows, max_seq, high_us))
        writer.commit()

    return handle


def stream_admit_attendance(
    spark: SparkSession,
    feed_path: str,
    people: DataFrame,
    shows: DataFrame,
    venues: DataFrame,
    out: str,
    as_of: str = admission.DEFAULT_AS_OF,
    max_files: int | None = None,
) -> BatchLog:
    """Admit the attendance feed as a stream into ``out`` (restartable from ``out``)."""
    log = BatchLog(spark, out)
    handler = attendance_admission_handler(log, people, shows, venues, as_of)
    run_to_end(read_feed_stream(spark, feed_path, max_files), handler, f"{out}/_checkpoint")
    return log


def admitted_attendance(log: BatchLog) -> DataFrame:
    return log.read("outcome", ATTENDANCE_OUTCOME)


def sold_out_alerts(log: BatchLog) -> DataFrame:
    return log.read("alerts", ALERTS)


BOOKING_OUTCOME = schema_of(
    "seq long, person_id long, show_id long, fee decimal(12,2), rule string, show_date date, start_sec int"
)


SLOT = schema_of("person_id long, show_date date, start_sec int")


def booking_admission_handler(log: BatchLog, artists: DataFrame, shows: DataFrame) -> Callable[[DataFrame, int], None]:
    """Admit each micro-batch after the bookings already stored and the times that artists are booked for."""
    pairs = KeyedState(log, "stored_pairs", PAIR, "show_id")
    slots = KeyedState(log, "held_slots", SLOT, "show_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        max_seq, high_us = _progress(log, batch_id)
        rows = _new_rows(log, "outcome", batch, batch_id, max_seq)
        seen = pairs.read(batch_id, pairs.buckets(rows))
        held = slots.read(batch_id, slots.buckets(shows.join(rows, "show_id", "left_semi")))
        outcome = admission.admit_bookings(
            rows, artists, shows, seen_pairs=seen, held_slots=held
        )
        writer = log.begin(batch_id)
        writer.write("outcome", outcome)
        written = log.spark.read.parquet(f"{log.out}/outcome/batch={batch_id}/attempt={writer.attempt}")
        writer.write("bookings", written.filter(F.col("rule").isNull()).drop("rule", "show_date", "start_sec"))
        writer.write("quarantine", written.filter(F.col("rule").isNotNull()).drop("show_date", "start_sec"))
        pairs.add(writer, written.filter(F.col("rule").isNull() | (F.col("rule") == "artist_clash")))
        slots.add(writer, written.filter(F.col("rule").isNull() & F.col("start_sec").isNotNull()))
        writer.write("progress", _progress_row(rows, max_seq, high_us))
        writer.commit()

    return handle


def stream_admit_bookings(
    spark: SparkSession, feed_path: str, artists: DataFrame, shows: DataFrame, out: str, max_files: int | None = None
) -> BatchLog:
    """Admit the booking feed as a stream into ``out`` (restartable from ``out``)."""
    log = BatchLog(spark, out)
    run_to_end(read_feed_stream(spark, feed_path, max_files), booking_admission_handler(log, artists, shows), f"{out}/_checkpoint")
    return log


def admitted_bookings(log: BatchLog) -> DataFrame:
    return log.read("outcome", BOOKING_OUTCOME).drop("show_date", "start_sec")


def mark_late(rows: DataFrame, high_us: int | None, late_hours: int = LATE_HOURS) -> DataFrame:
    """Drop copies and add ``late``: captured more than ``late_hours`` before the latest earlier capture."""
    with_high = max_before_seq(rows, "recorded_at", "_high")
    high = F.greatest(F.unix_micros("_high"), F.lit(high_us).cast("long"))
    late = F.coalesce(F.unix_micros("recorded_at") < high - F.lit(late_hours * HOUR_US), F.lit(False))
    return with_high.withColumn("late", late).drop("_high")


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def _utc_hour(ts) -> F.Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


LATE_ROWS = schema_of("seq long, person_id long, show_id long, rating int, recorded_at timestamp, late boolean")
HOURLY = schema_of("show_id long, hour timestamp, records long, rated long")
DAILY = schema_of("day date, ratings long, rating_sum long")
PAIRS = schema_of("person_id long, show_id long, first_seq long, rating int")
CAPTURE_OUTPUTS = ("days", "hours", "ratings")


def _judge(
    log: BatchLog, rows: DataFrame, batch_id: int, max_seq: int | None, high_us: int | None
) -> tuple[DataFrame, DataFrame | None, bool]:
    """New rows with ``late``, stored rows that turn late because of them, and whether any came out of order.

    Rows with a smaller ``seq`` than stored ones can only raise the captures that those are
    compared with, so a stored row may turn late but never back.
    """
    lowest = None if max_seq is None else rows.agg(F.min("seq")).first()[0]
    if lowest is None or lowest > max_seq:
        return mark_late(rows, high_us), None, False
    stored = late_row_table(log, before=batch_id)
    below = stored.filter(F.col("seq") < lowest).agg(F.max(F.unix_micros("recorded_at"))).first()[0]
    above = stored.filter(F.col("seq") > lowest).withColumnRenamed("late", "_was_late")
    both = mark_late(above.unionByName(rows.withColumn("_was_late", F.lit(None).cast("boolean"))), below)
    turned = both.filter(~F.col("_was_late") & F.col("late"))
    return both.filter(F.col("_was_late").isNull()).drop("_was_late"), turned.drop("_was_late", "late"), True


def capture_handler(
    log: BatchLog, shows: DataFrame | None = None, outputs: Sequence[str] = CAPTURE_OUTPUTS
) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: drop copies, flag late rows, and append the capture-time tables.

    ``outputs`` names them: day-partitioned rows with their quarantine (``days``), hourly demand
    (``hours``) and daily ratings (``ratings``). With ``shows``, the per-show attendance table is kept too.
    Rows may come in any order of ``seq``: a stored row that turns late goes to the quarantine as well,
    and is taken off the hourly and daily counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        max_seq, high_us = _progress(log, batch_id)
        rows = _new_rows(log, "rows", batch, batch_id, max_seq)
        rows = rows.select("seq", "person_id", "show_id", "rating", "recorded_at")
        writer = log.begin(batch_id)
        judged, turned, disordered = _judge(log, rows, batch_id, max_seq, high_us)
        marked = writer.write_and_read("rows", judged)
        kept, late = marked.filter(~F.col("late")).drop("late"), marked.filter("late").drop("late")
        changes = kept.withColumn("_n", F.lit(1))
        if turned is not None:
            turned = writer.write_and_read("turned_late", turned)
            late = late.unionByName(turned)
            changes = changes.unionByName(turned.withColumn("_n", F.lit(-1)))
        if "days" in outputs:
            # One file per capture day and micro-batch, not one per task and day.
            by_day = kept.withColumn("day", _utc_day(F.col("recorded_at"))).repartition("day")
            writer.write("main", by_day, partition_by=["day"])
            writer.write("quarantine", late)
        if "ratings" in outputs:
            valid = changes.filter(F.col("rating").between(0, 5))
            daily = valid.groupBy(_utc_day(F.col("recorded_at")).alias("day")).agg(
                F.sum("_n").alias("ratings"), F.sum(F.col("_n") * F.col("rating")).alias("rating_sum")
            )
            writer.write("daily", daily)
        if shows is not None:
            _write_show_state(log, writer, batch_id, marked.drop("late"), shows)
        progress = writer.write_and_read("progress", _progress_row(marked, max_seq, high_us))
        if "hours" in outputs:
            rated = F.when(F.col("rating").isNotNull(), F.col("_n")).otherwise(0)
            hourly = writer.write_and_read(
                "hourly",
                changes.groupBy("show_id", _utc_hour(F.col("recorded_at")).alias("hour")).agg(
                    F.sum("_n").alias("records"), F.sum(rated).alias("rated")
                ),
            )
            new_high = progress.first()["high_us"]
            if new_high is not None:
                _write_final_hours(log, writer, batch_id, hourly, high_us, new_high, disordered)
        writer.commit()

    return handle


def _write_final_hours(
    log: BatchLog, writer, batch_id: int, hourly: DataFrame, old_high: int | None, new_high: int, disordered: bool
) -> None:
    """Emit the hours ending at or before the lateness bound that no earlier batch emitted.

    In a feed in ``seq`` order no later row can change them. Where rows came out of order, the
    emitted hours that they change are emitted again; the latest batch's counts hold."""
    bound = lambda high: F.timestamp_micros(F.lit(high - (LATE_HOURS + 1) * HOUR_US))  # compared with files' statistics
    closed = F.col("hour") <= bound(new_high)
    newly = F.lit(True) if old_high is None else F.col("hour") > bound(old_high)
    partial = log.read("hourly", HOURLY, before=batch_id).withColumn("_now", F.lit(False)).unionByName(
        hourly.withColumn("_now", F.lit(True))
    )
    final = partial.filter(closed if disordered else closed & newly).groupBy("show_id", "hour").agg(
        F.sum("records").alias("records"), F.sum("rated").alias("rated"), F.max("_now").alias("_now")
    )
    writer.write("final_hours", final.filter(newly | F.col("_now")).drop("_now"))


SHOW_STATE = schema_of("show_id long, attendees long, ratings long, rating_sum long, last_seq long, batch int")


def _first_of_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("person_id", "show_id").agg(
        F.min_by("rating", "first_seq").alias("rating"), F.min("first_seq").alias("first_seq")
    )


def _latest_of_shows(rows: DataFrame) -> DataFrame:
    latest = [F.max_by(c, "batch").alias(c) for c in ("attendees", "ratings", "rating_sum", "last_seq")]
    return rows.groupBy("show_id").agg(*latest, F.max("batch").alias("batch"))


def _pair_state(log: BatchLog) -> KeyedState:
    return KeyedState(log, "pairs", PAIRS, "show_id", _first_of_pairs)


def _show_state(log: BatchLog) -> KeyedState:
    return KeyedState(log, "show_state", SHOW_STATE, "show_id", _latest_of_shows)


def _write_show_state(log: BatchLog, writer: BatchWriter, batch_id: int, rows: DataFrame, shows: DataFrame) -> None:
    """Upsert the per-show attendance table: new pairs add attendees and ratings.

    A pair's rating is that of its smallest ``seq``; a smaller one that comes later replaces it."""
    valid = F.when(F.col("rating").between(0, 5), F.col("rating"))
    pairs = (
        rows.groupBy("person_id", "show_id")
        .agg(F.min("seq").alias("first_seq"), F.min_by(valid, "seq").alias("rating"), F.max("seq").alias("last_seq"))
        .join(shows.select("show_id"), "show_id", "left_semi")
    )
    same = F.col("n.person_id").eqNullSafe(F.col("o.person_id")) & (F.col("n.show_id") == F.col("o.show_id"))
    touched = _pair_state(log).buckets(rows)
    old = _pair_state(log).read(batch_id, touched).select(
        "person_id", "show_id", F.col("first_seq").alias("old_seq"), F.col("rating").alias("old_rating")
    )
    first = F.col("old_seq").isNull() | (F.col("first_seq") < F.col("old_seq"))
    merged = pairs.alias("n").join(old.alias("o"), same, "left").select(
        "n.*", "old_seq", "old_rating", first.alias("_first")
    )
    merged = writer.write_and_read("pair_changes", merged)
    _pair_state(log).add(writer, merged.filter("_first"))
    gained = lambda new, gone: F.sum(F.when(F.col("_first"), new - gone).otherwise(0)).cast("long")
    has = lambda c: F.col(c).isNotNull().cast("int")
    value = lambda c: F.coalesce(F.col(c), F.lit(0))
    delta = merged.groupBy("show_id").agg(
        F.count_if(F.col("old_seq").isNull()).alias("attendees"),
        gained(has("rating"), has("old_rating")).alias("ratings"),
        gained(value("rating"), value("old_rating")).alias("rating_sum"),
        F.max("last_seq").alias("last_seq"),
    )
    current = _show_state(log).read(batch_id, touched)
    totals = [
        (F.coalesce(F.col(f"c.{c}"), F.lit(0)) + F.col(f"d.{c}")).alias(c) for c in ("attendees", "ratings", "rating_sum")
    ]
    _show_state(log).add(
        writer,
        delta.alias("d").join(current.alias("c"), "show_id", "left").select(
            "show_id", *totals, F.greatest(F.col("c.last_seq"), F.col("d.last_seq")).alias("last_seq"),
            F.lit(batch_id).alias("batch"),
        ),
    )


def current_show_state(log: BatchLog) -> DataFrame:
    """The per-show table as of the committed batches."""
    return _show_state(log).read().drop("batch")


def stream_captures(
    spark: SparkSession,
    feed_path: str,
    out: str,
    shows: DataFrame | None = None,
    max_files: int | None = None,
    outputs: Sequence[str] = CAPTURE_OUTPUTS,
) -> BatchLog:
    """Stream the attendance feed into the capture-time tables under ``out``."""
    log = BatchLog(spark, out)
    run_to_end(read_feed_stream(spark, feed_path, max_files), capture_handler(log, shows, outputs), f"{out}/_checkpoint")
    return log


def late_row_table(log: BatchLog, before: int | None = None) -> DataFrame:
    """Every row taken in, late or not as judged by all rows so far."""
    turned = log.read("turned_late", schema_of("seq long"), before=before).withColumn("_turned", F.lit(True))
    rows = log.read("rows", LATE_ROWS, before=before).join(turned, "seq", "left")
    return rows.withColumn("late", F.col("late") | F.col("_turned").isNotNull()).drop("_turned")


def hourly_demand(log: BatchLog) -> DataFrame:
    return log.read("hourly", HOURLY).groupBy("show_id", "hour").agg(
        F.sum("records").cast("long").alias("records"), F.sum("rated").cast("long").alias("rated")
    ).filter("records > 0")


def daily_ratings(log: BatchLog) -> DataFrame:
    totals = log.read("daily", DAILY).groupBy("day").agg(
        F.sum("ratings").cast("long").alias("ratings"), F.sum("rating_sum").alias("rating_sum")
    ).filter("ratings > 0")
    return totals.select("day", "ratings", round_ratio_half_up(F.col("rating_sum"), F.col("ratings"), 2, 10).alias("avg_rating"))
