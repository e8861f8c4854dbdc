"""A stored dataset that changes file by file.

A store is a folder of Parquet files and of builds. A build lists, for each table, its schema
and the files that make it up. Files are never changed or removed: a change writes new files
for the rows it touches and then a new build, as one small file that appears at once. So a
reader sees the dataset before or after a change, never between; a job that stops half-way
leaves the last build in place; and any session finds the current build, or an earlier one.

The first build can also list files that lie elsewhere, so a large dataset can be changed
without copying it. One writer at a time: a second one that ends later fails, since its build
number is taken.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aforo.sources.tables import Dataset

BUILD = "table_name string, schema string, files array<string>"


def _path(uri: str) -> str:
    """The path that Spark reads for a file's address as Spark reports it."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def _files(df: DataFrame) -> list[str]:
    return sorted(map(_path, df.inputFiles()))


def files_holding(table: DataFrame, keys: list[tuple[str, DataFrame]]) -> list[str]:
    """Files of a stored ``table`` with a row whose column holds one of its keys; reads these columns only.

    ``keys`` pairs a column with a table of one column of that name.
    """
    found = [
        table.select(column, F.col("_metadata.file_path").alias("file")).join(wanted, column, "left_semi").select("file")
        for column, wanted in keys
    ]
    return sorted({_path(r.file) for hits in found for r in hits.distinct().collect()})


class Store:
    """The dataset in ``folder``, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def latest(self) -> int | None:
        """Number of the current build, or None before the first one."""
        try:
            return self.spark.read.parquet(f"{self.folder}/builds").agg(F.max("build")).first()[0]
        except AnalysisException as failure:
            if failure.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _listed(self, build: int | None) -> dict[str, tuple[str, list[str]]]:
        build = self.latest() if build is None else build
        if build is None:
            return {}
        rows = self.spark.read.schema(BUILD).parquet(f"{self.folder}/builds/build={build}").collect()
        return {r.table_name: (r.schema, r.files) for r in rows}

    def _commit(self, listed: Mapping[str, tuple[str, list[str]]]) -> int:
        last = self.latest()
        build = 0 if last is None else last + 1
        rows = [(name, schema, files) for name, (schema, files) in sorted(listed.items())]
        self.spark.createDataFrame(rows, BUILD).coalesce(1).write.parquet(f"{self.folder}/builds/build={build}")
        return build

    def _open(self, schema: str, files: list[str]) -> DataFrame:
        kind = StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(kind).parquet(*files) if files else self.spark.createDataFrame([], kind)

    def _write(self, name: str, rows: DataFrame) -> tuple[str, list[str]]:
        path = f"{self.folder}/data/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.schema.json(), _files(self.spark.read.schema(rows.schema).parquet(path))

    def tables(self, build: int | None = None) -> Dataset:
        """All tables of a build, by default the current one. They stay as they are when later builds follow."""
        return {name: self._open(*table) for name, table in self._listed(build).items()}

    def adopt(self, paths: Mapping[str, str], without: str | None = None) -> int:
        """Start a build from the Parquet files or folders in ``paths``, which stay where they are.

        A column named ``without`` is left out of the tables, though it stays in the files.
        """
        found = {name: self.spark.read.parquet(path) for name, path in paths.items()}
        return self._commit({name: (df.drop(without or "").schema.json(), _files(df)) for name, df in found.items()})

    def publish(self, tables: Dataset) -> int:
        """Write ``tables`` as a whole new build that replaces all tables of the one before."""
        return self._commit({name: self._write(name, df) for name, df in tables.items()})

    def append(self, rows: Dataset) -> int:
        """Add rows to tables of the current build, as new files beside theirs."""
        listed = self._listed(None)
        for name, new in rows.items():
            schema, files = listed[name]
            kind = StructType.fromJson(json.loads(schema))
            _, written = self._write(name, new.select(*[F.col(f.name).cast(f.dataType) for f in kind]))
            listed[name] = schema, files + written
        return self._commit(listed)

    def rewrite(self, touched: Mapping[str, list[str]], change) -> int:
        """Replace the ``touched`` files of some tables by what ``change`` makes of their rows.

        ``change`` takes and returns tables by name; it is given the rows of the touched files only.
        """
        listed = self._listed(None)
        touched = {name: files for name, files in touched.items() if files}
        changed = change({name: self._open(listed[name][0], files) for name, files in touched.items()})
        for name, files in touched.items():
            schema, before = listed[name]
            _, written = self._write(name, changed[name])
            listed[name] = schema, sorted(set(before) - set(files)) + written
        return self._commit(listed)
