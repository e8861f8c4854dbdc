"""Even ranges of an id column, the same ones whenever the ids are the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
MOST_RANGES = 20_000


def range_starts(ids: DataFrame, rows: int) -> list[int]:
    """First ids of consecutive ranges of about ``rows`` rows each (more if they would exceed ``MOST_RANGES``).

    ``ids`` has one column of whole numbers. They are counted in buckets of equal width; a bucket with more rows
    than a range is split further, so ids may be spread in any way. At most ``BUCKETS`` counts reach the driver at once.
    """
    ids = ids.toDF("id").filter("id IS NOT NULL")
    low, high, total = ids.agg(F.min("id"), F.max("id"), F.count("id")).first()
    if not total:
        return []
    rows = max(rows, -(-total // MOST_RANGES))
    starts, held = [low], 0
    todo = [(low, high)]
    while todo:
        low, high = todo.pop()
        width = (high - low) // BUCKETS + 1
        bucket = F.floor((F.col("id").cast("decimal(20,0)") - low) / width)
        counts = ids.filter(F.col("id").between(low, high)).groupBy(bucket.alias("b")).count().orderBy("b").collect()
        for i, (b, n) in enumerate(counts):
            first = low + int(b) * width
            if n > rows and width > 1:
                if i + 1 < len(counts):
                    todo.append((low + int(counts[i + 1].b) * width, high))
                todo.append((first, min(first + width - 1, high)))
                break
            if held and held + n > rows:
                starts.append(first)
                held = 0
            held += n
    return starts


def range_of(column: Column, starts: list[int]) -> Column:
    """Number of the range that holds a value, from 0, by binary search."""
    if len(starts) < 2:
        return F.lit(0)
    known = F.lit(starts)
    steps = [1 << k for k in range((len(starts) - 1).bit_length() - 1, -1, -1)]
    return F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= column, at + step).otherwise(at)
    )
