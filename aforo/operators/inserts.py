"""Inserting a batch of rows into any table of the dataset, under all its rules.

Attendance and bookings are admitted in arrival order; catalog rows are judged against
their declared rules, the stored rows and their parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import fold_name, is_valid_email, is_valid_phone, start_seconds
from aforo.operators import admission
from aforo.operators.checks import not_null_flags, type_flags
from aforo.schema import LINKS, SPECS
from aforo.session import materialize
from aforo.sources.tables import Dataset


def local_flags(table: str) -> list[tuple[str, Column]]:
    """Rules that a row of a catalog table breaks by itself, each with its condition."""
    flags = [("type", c) for c in type_flags(table).values()]
    flags += [("not_null", c) for c in not_null_flags(table).values()]
    if table == "people":
        flags.append(("email", F.col("email").isNotNull() & ~is_valid_email(F.col("email"))))
    if table == "phones":
        flags.append(("phone", F.col("phone").isNotNull() & ~is_valid_phone(F.col("phone"))))
    if table == "venues":
        flags.append(("positive", F.col("capacity") <= 0))
    return flags


def judge_catalog_rows(rows: DataFrame, table: str, stored: DataFrame, parents: Dataset) -> DataFrame:
    """Add ``rule`` to new ``rows`` of a catalog table (``seq`` orders them): the first rule that each breaks, or null.

    A key, name or slot belongs to the stored row that has it, else to the first new row that breaks no earlier rule.
    """
    spec = SPECS[table]
    key = spec.key[0]
    rules = local_flags(table)
    for i, link in enumerate(link for link in LINKS if link.child == table):
        known = parents[link.parent].select(F.col(link.parent_column).alias(link.column), F.lit(True).alias(f"_parent{i}"))
        rows = rows.join(known, link.column, "left")
        rules.append(("foreign_key", F.col(link.column).isNotNull() & F.col(f"_parent{i}").isNull()))
    if "unreadable" in rows.columns:
        rules.insert(0, ("type", F.size("unreadable") > 0))
    rows = rows.withColumn("rule", admission.first_rule(*rules, ("primary_key", F.col(key).isNull())))
    takes = [("primary_key", [key])]
    if spec.unique_name:
        rows = rows.withColumn("_name", fold_name(F.col(spec.unique_name)))
        stored = stored.withColumn("_name", fold_name(F.col(spec.unique_name)))
        takes.append(("unique", ["_name"]))
    if table == "shows":
        takes.append(("venue_slot", ["venue_id", "show_date", "start_sec"]))
    for rule, columns in takes:
        decided, rest = admission.split_by_rule(materialize(rows))
        rows = decided.unionByName(admission.first_per_key(rest, columns, rule, stored))
    return rows.drop("_name")


class InsertRejected(RuntimeError):
    """Raised by a strict insert when any row of the batch breaks a rule; nothing is stored."""

    def __init__(self, rejected: DataFrame, count: int):
        super().__init__(f"{count} rows rejected; nothing was inserted")
        self.rejected = rejected
        self.count = count


def _judge_batch(ds: Dataset, table: str, batch: DataFrame, as_of: str) -> DataFrame:
    """Each row of ``batch`` with ``seq`` and the first rule that it breaks, or null."""
    stored = ds[table]
    if table == "attendance":
        seen = stored.select("person_id", "show_id").distinct()
        taken = seen.groupBy("show_id").agg(F.count(F.lit(1)).alias("admitted"))
        return admission.admit_attendance(batch, ds["people"], ds["shows"], ds["venues"], as_of, seen, taken)
    if table == "bookings":
        seen = stored.select("show_id", "person_id")
        held = seen.join(admission.booking_slots(ds), "show_id").select("person_id", "show_date", "start_sec")
        return admission.admit_bookings(batch, ds["artists"], ds["shows"], seen, held).drop("show_date", "start_sec")
    parents = {
        link.parent: ds[link.parent].select(link.parent_column).distinct() for link in LINKS if link.child == table
    }
    if table == "shows":
        start = start_seconds(F.col("start_time"))
        stored, batch = stored.withColumn("start_sec", start), batch.withColumn("start_sec", start)
    return judge_catalog_rows(batch.dropDuplicates(["seq"]), table, stored, parents)


def insert_rows(
    ds: Dataset, table: str, batch: DataFrame, as_of: str = admission.DEFAULT_AS_OF, mode: str = "strict"
) -> tuple[Dataset, DataFrame]:
    """Insert a batch into any of the eight tables.

    ``batch`` has the table's columns and ``seq``, its order of arrival. What is stored comes first: stored keys,
    names and venue slots are taken, as are seats and the times of artists. ``strict`` stores nothing and raises
    :class:`InsertRejected` if any row is rejected (one multi-row insert); ``quarantine`` stores the admitted rows
    and returns the rest with their rule (one insert per row). Returns the new dataset and the rejected rows.
    """
    if mode not in ("strict", "quarantine"):
        raise ValueError(f"mode is 'strict' or 'quarantine', not {mode}")
    outcome = materialize(_judge_batch(ds, table, batch, as_of))
    rejected = outcome.filter(F.col("rule").isNotNull())
    if mode == "strict" and (count := rejected.count()):
        raise InsertRejected(rejected, count)
    admitted = outcome.filter(F.col("rule").isNull()).select("seq")
    new_rows = batch.dropDuplicates(["seq"]).join(admitted, "seq", "left_semi")
    new_rows = new_rows.select(*[c for c in ds[table].columns if c in new_rows.columns])
    return {**ds, table: ds[table].unionByName(new_rows, allowMissingColumns=True)}, rejected
