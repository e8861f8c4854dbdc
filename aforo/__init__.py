"""aforo: cultural-events data on Spark.

Validates and admits feeds of attendance and artist bookings against the
rules of a box-office database (types, keys, venue capacity, artist clashes,
timely ratings), cascades deletes and key changes across related tables, and
computes the per-show, per-artist and per-venue reports, all as lazy
DataFrame plans.
"""

from aforo.session import checkpoint_dir, get_spark

__all__ = ["checkpoint_dir", "get_spark"]
