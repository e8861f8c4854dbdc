"""Keyed state of a stream: a micro-batch reads only the part that its keys can touch.

A state table is a set of runs, each split into buckets by one column. Every micro-batch
adds a run of its own changes. Whenever ``FAN`` runs of one size are complete, the batch
that completes them also writes them merged into one, so before batch 20 the state is the
merged runs of batches 0-7 and 8-15 and the changes of 16, 17, 18 and 19. A row is written
once per size, and a reader opens a number of runs that grows with the logarithm of the
number of batches, and of these only the buckets of the keys it asks for.

Runs belong to the attempt that writes them and count once its batch is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from aforo.functions.frames import union_all
from aforo.streaming.batches import BatchLog, BatchWriter

FAN = 8
BUCKETS = 32


def runs_before(batch_id: int) -> list[tuple[int, int]]:
    """(last batch, number of batches) of the fewest runs that hold all batches before ``batch_id``."""
    runs, done, size = [], 0, 1
    while size * FAN <= batch_id:
        size *= FAN
    while done < batch_id:
        while done + size > batch_id:
            size //= FAN
        done += size
        runs.append((done - 1, size))
    return runs


class KeyedState:
    """One state table of a stream.

    ``by`` is the column that spreads rows over buckets. ``merge`` shortens rows that come
    together from several runs (a sum, the latest value); readers apply it too, so they see
    what it makes of all batches.
    """

    def __init__(
        self, log: BatchLog, name: str, schema: StructType, by: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ):
        self.log, self.name, self.schema, self.by, self.merge = log, name, schema, by, merge

    def _bucket(self) -> F.Column:
        return F.pmod(F.hash(F.col(self.by).cast(self.schema[self.by].dataType)), F.lit(BUCKETS))

    def buckets(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in ``keys``: at most ``BUCKETS`` numbers."""
        return sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())

    def _table(self, size: int) -> str:
        return f"{self.name}/batches={size}"

    def _open(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        schema = StructType([*self.schema.fields]).add("bucket", IntegerType())
        reader, out = self.log.spark.read.schema(schema), self.log.out
        return union_all([
            reader.parquet(f"{out}/{self._table(size)}/batch={last}/attempt={attempt}") for last, size, attempt in runs
        ])

    def _committed(self, runs: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
        marks = self.log.commits().filter(F.col("batch").isin([last for last, _ in runs])).collect()
        attempts = {r.batch: r.attempt for r in marks}
        return [(last, size, attempts[last]) for last, size in runs]

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The state before batch ``before`` (after the last one if None), of all or some ``buckets``."""
        if before is None:
            marks = self.log.commits()
            before = 0 if marks is None else marks.agg(F.max("batch")).first()[0] + 1
        if before == 0:
            return self.log.spark.createDataFrame([], self.schema)
        rows = self._open(self._committed(runs_before(before)))
        if buckets is not None:
            rows = rows.filter(F.col("bucket").isin(buckets))
        return self.merge(rows.drop("bucket")).select(*self.schema.fieldNames())

    def _write(self, writer: BatchWriter, size: int, rows: DataFrame) -> None:
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn("bucket", self._bucket())
        # Few files per bucket, and several tasks for a bucket with a very frequent key.
        writer.write(self._table(size), typed.hint("rebalance", "bucket"), partition_by=["bucket"])

    def add(self, writer: BatchWriter, rows: DataFrame) -> None:
        """Add the changes of the writer's batch, and merge the runs that it completes."""
        batch_id, size = writer.batch_id, 1
        self._write(writer, size, rows)
        while (batch_id + 1) % (size * FAN) == 0:
            earlier = [(batch_id - i * size, size) for i in range(1, FAN)]
            runs = [*self._committed(earlier), (batch_id, size, writer.attempt)]
            size *= FAN
            self._write(writer, size, self.merge(self._open(runs).drop("bucket")))
