"""Tables delivered as text: typed reading of all eight tables, and of SQL scripts of INSERT statements.

No row is lost: a value that its column's type cannot hold becomes null and is named beside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import date_of, start_seconds
from aforo.functions.frames import union_all
from aforo.schema import COLUMN_TYPES, DATASET_TABLES
from aforo.session import scratch_path
from aforo.sources.store import Store


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "date":
        return date_of(text)
    if kind == "time":
        return start_seconds(text)
    if kind == "timestamp":
        return F.trim(text).try_cast(kind)
    digits = r"^-?[0-9]+(\.[0-9]{1,2})?\z" if kind.startswith("decimal") else r"^-?[0-9]+\z"
    return F.when(F.trim(text).rlike(digits), F.trim(text).try_cast(kind))


def read_text(rows: DataFrame, table: str) -> DataFrame:
    """Rows of text columns in the declared types of ``table`` (``start_sec`` for a start time), and ``unreadable``:
    column and value of every text that has no such value. Outer spaces count in text columns only; a column that
    ``rows`` lacks is null."""
    given = {name: F.col(name) if name in rows.columns else F.lit(None).cast("string") for name in COLUMN_TYPES[table]}
    typed = {name: _typed(given[name], kind) for name, kind in COLUMN_TYPES[table].items()}
    failed = [
        F.when(given[name].isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), given[name].alias("value")))
        for name, value in typed.items()
    ]
    return rows.select(
        *[value.alias("start_sec" if name == "start_time" else name) for name, value in typed.items()],
        F.array_compact(F.array(*failed)).alias("unreadable"),
    )


# Parts of an INSERT statement. Loops are possessive: they never step back, however long a text is.
_QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
_HEAD = r"(?is)\A(?:\s++|--[^\n]*+\n)*+INSERT\s+INTO\s+`?(\w+)`?\s*(?:\(([^)]*)\))?\s*VALUES"
_ROW = rf"(?s)\((?:[^'()]++|{_QUOTED})*+\)"
_VALUE = rf"(?s){_QUOTED}|[^\s,()']++"
_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\0": "\0"}


def _literal(value: Column) -> Column:
    """The text of one value in a statement; NULL is null."""

    def plain(token: Column) -> Column:
        known = F.when(token == "''", "'")
        for escape, meaning in _ESCAPES.items():
            known = known.when(token == escape, meaning)
        return known.when(token.startswith("\\"), F.substring(token, 2, 1)).otherwise(token)

    body = value.substr(F.lit(2), F.char_length(value) - 2)
    tokens = F.regexp_extract_all(body, F.lit(r"(?s)\\.|''|[^'\\]++"), F.lit(0))
    text = F.when(body.rlike(r"['\\]"), F.array_join(F.transform(tokens, plain), "")).otherwise(body)
    return F.when(value.startswith("'"), text).when(F.upper(value) != "NULL", value)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The INSERT statements of SQL scripts: table_name, names (columns, null if not given) and rows.

    A statement ends with a semicolon at the end of a line; line breaks inside texts are escaped. Other
    statements are passed over.
    """
    text = spark.read.text(path, lineSep=";\n").filter(F.col("value").rlike(_HEAD))
    names = F.regexp_extract("value", _HEAD, 2)
    return text.select(
        F.lower(F.regexp_extract("value", _HEAD, 1)).alias("table_name"),
        F.when(names != "", F.split(F.regexp_replace(names, r"[\s`]", ""), ",")).alias("names"),
        F.regexp_extract_all(F.regexp_replace("value", _HEAD, ""), F.lit(_ROW), F.lit(0)).alias("rows"),
    )


def rows_of(statements: DataFrame, table: str) -> DataFrame:
    """Every row that ``statements`` insert into ``table``, as text columns."""
    columns = list(COLUMN_TYPES[table])
    row = statements.filter(F.col("table_name") == table).select("names", F.explode("rows").alias("row"))
    values = F.regexp_extract_all(F.col("row"), F.lit(_VALUE), F.lit(0)).alias("values")
    place = lambda name, i: F.when(F.col("names").isNull(), F.lit(i + 1)).otherwise(F.array_position("names", name).cast("int"))
    return row.select("names", values).select(
        *[_literal(F.get("values", place(name, i) - 1)).alias(name) for i, name in enumerate(columns)]
    )


def load_sql_script(spark: SparkSession, path: str, store: Store) -> DataFrame:
    """Load the eight tables from SQL scripts into a new build of ``store``, with a ninth table ``unreadable``.

    ``unreadable`` holds table_name, row_key (the row's first column as text), column_name and value. Returns
    table_name, rows, characters (in all text values) and unreadable (values).
    """
    split = scratch_path(spark, "statements")
    read_statements(spark, path).write.option("compression", "zstd").partitionBy("table_name").parquet(split)
    kind = "names array<string>, rows array<string>, table_name string"
    statements = spark.read.schema(kind).parquet(split)
    paths = {name: scratch_path(spark, name) for name in (*DATASET_TABLES, "unreadable")}
    for name in DATASET_TABLES:
        read_text(rows_of(statements, name), name).write.option("compression", "zstd").parquet(paths[name])
    read = {name: spark.read.parquet(paths[name]) for name in DATASET_TABLES}
    failed = [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"), F.inline("unreadable"))
        for name, df in read.items()
    ]
    union_all(failed).write.parquet(paths["unreadable"])
    store.adopt(paths, without="unreadable")
    report = []
    for name, df in read.items():
        texts = [F.coalesce(F.char_length(c), F.lit(0)) for c, kind in COLUMN_TYPES[name].items() if kind == "string"]
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(sum(texts, F.lit(0))), F.lit(0)).cast("bigint").alias("characters"),
            F.coalesce(F.sum(F.size("unreadable")), F.lit(0)).cast("bigint").alias("unreadable"),
        )
        report.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return union_all(report)
