"""Declared schema of the cultural-events dataset: tables, widths, keys, links.

Each table has a primary key, optional unique name column, text widths that
the declared ``varchar(n)`` types impose, numeric limits of the declared
decimals, and foreign-key links to parent tables. Every link cascades on
delete and on key change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Catalog tables (one row per entity) and feeds (one row per delivery, with seq).
CATALOG_TABLES = ("people", "phones", "activities", "venues", "shows", "artists")
FEED_TABLES = ("attendance", "bookings")
DATASET_TABLES = CATALOG_TABLES + FEED_TABLES

# Largest absolute values the declared decimals hold: rent and fee are
# numeric(8,2), ticket price numeric(6,2).
RENT_LIMIT = "1000000.00"
FEE_LIMIT = "1000000.00"
PRICE_LIMIT = "10000.00"


# Declared decimal types (precision, scale): rent and fee numeric(8,2),
# ticket price numeric(6,2).
DECLARED_DECIMALS = {
    "venues": {"rent": (8, 2)},
    "shows": {"ticket_price": (6, 2)},
    "bookings": {"fee": (8, 2)},
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    unique_name: str | None = None


# Declared text widths, in characters, per table and column.
SPECS: dict[str, TableSpec] = {
    "people": TableSpec(
        "people", ("person_id",),
        {"first_name": 40, "surname1": 40, "surname2": 40, "email": 50},
    ),
    "phones": TableSpec("phones", ("phone",), {"phone": 9}, not_null=("phone",)),
    "activities": TableSpec(
        "activities", ("activity_id",),
        {"activity_name": 80, "activity_type": 40},
        unique_name="activity_name",
    ),
    "venues": TableSpec(
        "venues", ("venue_id",),
        {"venue_name": 40, "address": 50, "locality": 30, "features": 100},
        not_null=("capacity", "rent"),
        unique_name="venue_name",
    ),
    "shows": TableSpec(
        "shows", ("show_id",),
        {"show_name": 80, "description": 100},
        not_null=("show_date", "start_time", "ticket_price"),
    ),
    "artists": TableSpec(
        "artists", ("person_id",), {"stage_name": 30, "bio": 100},
        unique_name="stage_name",
    ),
    "attendance": TableSpec("attendance", ("person_id", "show_id")),
    "bookings": TableSpec("bookings", ("show_id", "person_id")),
}


@dataclass(frozen=True)
class Link:
    """A foreign key: child.column references parent.parent_column."""

    child: str
    column: str
    parent: str
    parent_column: str


# Every parent-child link of the dataset (show_moves is a request feed).
LINKS: tuple[Link, ...] = (
    Link("phones", "person_id", "people", "person_id"),
    Link("artists", "person_id", "people", "person_id"),
    Link("attendance", "person_id", "people", "person_id"),
    Link("bookings", "person_id", "artists", "person_id"),
    Link("shows", "venue_id", "venues", "venue_id"),
    Link("shows", "activity_id", "activities", "activity_id"),
    Link("attendance", "show_id", "shows", "show_id"),
    Link("bookings", "show_id", "shows", "show_id"),
    Link("show_moves", "new_venue_id", "venues", "venue_id"),
    Link("show_moves", "show_id", "shows", "show_id"),
)

# First column of each table, used as the text row key in quality reports.
ROW_KEY = {
    "people": "person_id",
    "phones": "phone",
    "activities": "activity_id",
    "venues": "venue_id",
    "shows": "show_id",
    "artists": "person_id",
    "attendance": "seq",
    "bookings": "seq",
    "show_moves": "seq",
}

# Declared types of the columns of every table, in order; "time" is a clock time, held as seconds after midnight.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "people": {"person_id": "bigint", "first_name": "string", "surname1": "string", "surname2": "string", "email": "string"},
    "phones": {"phone": "string", "person_id": "bigint"},
    "activities": {"activity_id": "bigint", "activity_name": "string", "activity_type": "string"},
    "venues": {
        "venue_id": "bigint", "venue_name": "string", "address": "string", "locality": "string",
        "capacity": "int", "rent": "decimal(8,2)", "features": "string",
    },
    "shows": {
        "show_id": "bigint", "show_name": "string", "venue_id": "bigint", "show_date": "date", "start_time": "time",
        "ticket_price": "decimal(6,2)", "activity_id": "bigint", "description": "string",
    },
    "artists": {"person_id": "bigint", "stage_name": "string", "bio": "string"},
    "attendance": {"seq": "bigint", "person_id": "bigint", "show_id": "bigint", "rating": "int", "recorded_at": "timestamp"},
    "bookings": {"seq": "bigint", "person_id": "bigint", "show_id": "bigint", "fee": "decimal(8,2)", "recorded_at": "timestamp"},
}
