"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name."""
    return reduce(DataFrame.unionByName, parts)
