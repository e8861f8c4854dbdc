"""Vectors of real numbers as vectors of whole numbers, on which all later steps are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 27  # sums of up to 256 squared differences of smaller whole numbers fit 64 bits


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and holds at least one component, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x). Fails where that reaches ``LARGEST``, rather than overflow later."""

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit(f"a vector component times {scale} reaches {LARGEST}"))
        return F.when(F.abs(scaled) < LARGEST, scaled.cast("int")).otherwise(too_large)

    return F.transform(vector, whole)
