"""Cascading deletes and key changes across the dataset's foreign-key links.

Every link cascades on delete and on key change. Parquet tables do not
update in place, so both are dataset-to-dataset transforms: a delete walks
the links parents-first, finding doomed child rows with semi-joins and
removing them with anti-joins; a key change rewrites every referencing
column with one join to the (old, new) mapping. Rows whose reference is
null are never touched.

On a stored dataset, ``delete_stored`` and ``rekey_stored`` first find the
files that hold an affected row, reading key columns only, and rewrite just
these; all other files pass into the new build as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.schema import LINKS
from aforo.session import materialize
from aforo.sources.store import Store, files_holding
from aforo.sources.tables import Dataset

# The key column a table passes on to its children when its rows are removed or renamed.
CASCADE_KEY = {
    "people": "person_id",
    "artists": "person_id",
    "venues": "venue_id",
    "activities": "activity_id",
    "shows": "show_id",
}

# Links that carry deletes: the request feed show_moves is not part of the dataset.
CASCADE_LINKS = tuple(link for link in LINKS if link.child != "show_moves")


Removals = dict[str, list[tuple[str, DataFrame]]]


def find_removals(ds: Dataset, table: str, doomed: DataFrame, tables: tuple[str, ...]) -> Removals:
    """For each table that loses rows, its columns and the keys there whose rows go.

    ``doomed`` has one column named like the key of ``table``. The link graph is acyclic and
    shallow, so a breadth-first walk from ``table`` visits parents first.
    """
    key = CASCADE_KEY[table]
    doomed_keys: dict[str, DataFrame] = {table: doomed.select(key).distinct()}
    removals: Removals = {table: [(key, doomed_keys[table])]}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for link in CASCADE_LINKS:
            if link.parent != parent or link.child not in tables:
                continue
            parent_keys = doomed_keys[parent].select(F.col(link.parent_column).alias(link.column))
            removals.setdefault(link.child, []).append((link.column, parent_keys))
            child_key = CASCADE_KEY.get(link.child)
            if child_key is not None:
                hit = ds[link.child].join(parent_keys, link.column, "left_semi").select(child_key)
                previous = doomed_keys.get(link.child)
                doomed_keys[link.child] = hit if previous is None else previous.unionByName(hit)
                frontier.append(link.child)
    return removals


def remove_rows(ds: Dataset, removals: Removals) -> Dataset:
    """The rows of every table in ``ds`` that ``removals`` leaves."""
    out = dict(ds)
    for name in ds:
        for column, keys in removals.get(name, []):
            out[name] = out[name].join(keys, column, "left_anti")
    return out


def delete_cascade(ds: Dataset, table: str, doomed: DataFrame, tables: tuple[str, ...]) -> Dataset:
    """Remove the rows of ``table`` whose key is in ``doomed`` and all their descendants.

    Returns the remaining rows of every table in ``tables``.
    """
    return remove_rows({name: ds[name] for name in tables}, find_removals(ds, table, doomed, tables))


def delete_stored(store: Store, table: str, doomed: DataFrame) -> int:
    """Delete as ``delete_cascade`` does from all tables of a store; returns the new build's number."""
    ds = store.tables()
    found = find_removals(ds, table, materialize(doomed), tuple(ds))
    removals = {name: [(column, materialize(keys)) for column, keys in own] for name, own in found.items()}
    touched = {name: files_holding(ds[name], own) for name, own in removals.items()}
    return store.rewrite(touched, lambda rows: remove_rows(rows, removals))


def rekey_statuses(rekeys: DataFrame, people: DataFrame) -> DataFrame:
    """Judge each key-change request: 'unknown', 'collision' or 'applied'.

    Unknown when the old id is no person; a collision when the new id already
    is one, or either id takes part in more than one request.
    """
    ids = people.select("person_id").distinct()
    known_old = ids.select(F.col("person_id").alias("old_person_id"), F.lit(True).alias("_old_known"))
    taken_new = ids.select(F.col("person_id").alias("new_person_id"), F.lit(True).alias("_new_taken"))
    mentions = (
        rekeys.select(F.col("old_person_id").alias("id"), F.col("new_person_id").alias("other"))
        .unionByName(
            rekeys.filter(F.col("new_person_id") != F.col("old_person_id")).select(
                F.col("new_person_id").alias("id"), F.col("old_person_id").alias("other")
            )
        )
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    old_n = mentions.select(F.col("id").alias("old_person_id"), F.col("n").alias("_old_n"))
    new_n = mentions.select(F.col("id").alias("new_person_id"), F.col("n").alias("_new_n"))
    status = (
        F.when(F.col("_old_known").isNull(), F.lit("unknown"))
        .when(F.col("_new_taken").isNotNull() | (F.col("_old_n") > 1) | (F.col("_new_n") > 1), F.lit("collision"))
        .otherwise(F.lit("applied"))
    )
    return (
        rekeys.join(known_old, "old_person_id", "left")
        .join(taken_new, "new_person_id", "left")
        .join(old_n, "old_person_id", "left")
        .join(new_n, "new_person_id", "left")
        .select("old_person_id", "new_person_id", status.alias("status"))
    )


def referring_columns(table: str, tables: tuple[str, ...]) -> dict[str, set[str]]:
    """Columns of each table that hold a key of ``table``, its own key included."""
    columns: dict[str, set[str]] = {table: {CASCADE_KEY[table]}}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for link in CASCADE_LINKS:
            if link.parent == parent and link.child in tables:
                columns.setdefault(link.child, set()).add(link.column)
                if CASCADE_KEY.get(link.child) == link.column:
                    frontier.append(link.child)
    return columns


def update_key_cascade(ds: Dataset, table: str, mapping: DataFrame, tables: tuple[str, ...]) -> Dataset:
    """Replace keys of ``table`` by ``mapping`` (old_key, new_key) and carry the change
    to every referencing column among ``tables``, following the links.

    A child whose own key is the changed column passes it on (a person's id
    reaches bookings through artists). Rows and all other values are unchanged.
    """
    m = mapping.select("old_key", "new_key").distinct()
    columns = referring_columns(table, tables)
    out = dict(ds)
    for name, cols in columns.items():
        if name not in tables:
            continue
        df = ds[name]
        for col in sorted(cols):
            renamed = m.select(F.col("old_key").alias(col), F.col("new_key").alias("_new"))
            df = df.join(renamed, col, "left").withColumn(col, F.coalesce(F.col("_new"), F.col(col))).drop("_new")
        out[name] = df.select(*ds[name].columns)
    return {name: out[name] for name in tables}


def rekey_stored(store: Store, table: str, mapping: DataFrame) -> int:
    """Change keys as ``update_key_cascade`` does in all tables of a store; returns the new build's number."""
    ds = store.tables()
    mapping = materialize(mapping.select("old_key", "new_key"))
    touched = {
        name: files_holding(ds[name], [(column, mapping.select(F.col("old_key").alias(column))) for column in sorted(columns)])
        for name, columns in referring_columns(table, tuple(ds)).items()
    }
    return store.rewrite(touched, lambda rows: update_key_cascade(rows, table, mapping, tuple(rows)))
