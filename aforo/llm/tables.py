"""Intermediate tables under the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aforo.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder there and go on from the written table.

    Later steps read only the columns they need, and a lost executor costs no step before this one.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
