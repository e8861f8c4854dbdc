"""Exactly-once micro-batch outputs for ``foreachBatch`` streaming jobs.

A micro-batch may run more than once: Spark replays the last batch whose
offsets were logged but not committed after a stop or a lost driver. Each
run of batch ``B`` writes its tables into a fresh folder
``<out>/<table>/batch=B/attempt=<id>`` and, once every table is written, a
one-row commit marker ``<out>/_commits/batch=B/attempt=<id>``. Readers see
only committed attempts, and a batch that already has a commit marker is
skipped, so a replay neither duplicates nor loses rows and nothing is ever
deleted. Later batches read their state (seen keys, counters) back from the
committed outputs of earlier batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


class BatchLog:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.out}/{table}"

    def commits(self) -> DataFrame | None:
        """Committed (batch, attempt) pairs, one attempt per batch."""
        try:
            marks = self.spark.read.parquet(self._path(COMMITS))
        except AnalysisException:
            return None
        return marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        marks = self.commits()
        return marks is not None and marks.filter(F.col("batch") == batch_id).limit(1).count() > 0

    def read(self, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Committed rows of ``table`` from batches before ``before`` (all if None)."""
        marks = self.commits()
        empty = self.spark.createDataFrame([], schema)
        if marks is None:
            return empty
        try:
            rows = self.spark.read.parquet(self._path(table))
        except AnalysisException:
            return empty
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
            marks = marks.filter(F.col("batch") < before)
        return rows.join(marks, ["batch", "attempt"], "left_semi").select(*schema.fieldNames())

    def begin(self, batch_id: int) -> "BatchWriter":
        return BatchWriter(self, batch_id)


class BatchWriter:
    def __init__(self, log: BatchLog, batch_id: int):
        self.log = log
        self.batch_id = batch_id
        self.attempt = "a" + uuid.uuid4().hex

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        path = f"{self.log._path(table)}/batch={self.batch_id}/attempt={self.attempt}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def write_and_read(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and go on from what was written, so it is computed once."""
        self.write(table, df)
        path = f"{self.log._path(table)}/batch={self.batch_id}/attempt={self.attempt}"
        return self.log.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        marker = self.log.spark.createDataFrame([(True,)], "committed boolean")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.log._path(COMMITS)}/batch={self.batch_id}/attempt={self.attempt}"
        )
