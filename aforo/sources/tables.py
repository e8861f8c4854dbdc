"""Table access: one Parquet folder or file per table under a dataset root."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import amount_of, date_of, start_seconds
from aforo.schema import DECLARED_DECIMALS

Dataset = dict[str, DataFrame]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> Dataset:
    return {name: read_table(spark, root, name) for name in names}


def load_typed(df: DataFrame, table: str) -> DataFrame:
    """A table in its declared types: decimals narrowed with ``try_cast`` (a value
    too wide becomes null; ``check_types`` reports it) and, for shows, the
    start_time text replaced by ``start_sec``."""
    from pyspark.sql.types import DecimalType

    out = df
    for column, (precision, scale) in DECLARED_DECIMALS.get(table, {}).items():
        out = out.withColumn(column, F.col(column).try_cast(DecimalType(precision, scale)))
    if table == "shows":
        out = load_typed_shows(out).drop("start_time")
    return out


def load_typed_shows(shows: DataFrame) -> DataFrame:
    """Shows with ``start_sec``: the start_time text as seconds after midnight.

    Accepts H:MM, HH:MM, H:MM:SS and HH:MM:SS after trimming spaces, hours
    0-23; anything else (AM/PM forms, 25:00, empty, null) gives null.
    """
    return shows.withColumn("start_sec", start_seconds(F.col("start_time")))


def read_text_shows(shows: DataFrame) -> DataFrame:
    """Shows delivered as text, with typed ``show_date`` and ``ticket_price``, ``start_sec`` beside ``start_time``,
    and ``unreadable``: the names of those columns whose text is there but has no such value."""
    typed = {
        "show_date": date_of(F.col("show_date")),
        "start_time": start_seconds(F.col("start_time")),
        "ticket_price": amount_of(F.col("ticket_price"), *DECLARED_DECIMALS["shows"]["ticket_price"]),
    }
    failed = F.array(*[F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()])
    return shows.withColumns(
        {
            "unreadable": F.array_compact(failed),
            "show_date": typed["show_date"],
            "start_sec": typed["start_time"],
            "ticket_price": typed["ticket_price"],
        }
    )


def load_text_shows(shows: DataFrame) -> DataFrame:
    """Shows delivered as text in the declared schema, with the list of what could not be read."""
    return read_text_shows(shows).select(
        "show_id", "show_name", "venue_id", "show_date", "start_sec", "ticket_price", "activity_id", "description", "unreadable"
    )


# Every table a dataset folder may hold.
ALL_TABLES = (
    "people", "phones", "activities", "venues", "shows", "artists",
    "attendance", "bookings", "show_moves", "erasures", "person_rekeys", "promotions",
)


def load_dataset(spark: SparkSession, root: str) -> Dataset:
    """All tables under ``root``, lazily; only the columns a query uses are read."""
    return load_tables(spark, root, ALL_TABLES)


def register_views(ds: Dataset, summary: DataFrame | None = None) -> None:
    """Expose every table of ``ds`` by its name to SQL, and ``summary`` as show_summary."""
    for name, df in ds.items():
        df.createOrReplaceTempView(name)
    if summary is not None:
        summary.createOrReplaceTempView("show_summary")
