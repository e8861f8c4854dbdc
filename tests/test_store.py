"""Stored datasets: changes write only the files they touch, and readers see whole builds."""

import pytest
from pyspark.sql import functions as F

from aforo.operators.cascade import delete_stored, rekey_stored
from aforo.sources.store import Store

#: Made up for the test: 500 people, ten to a file, each with one phone and two shows attended.
FILES = 50


@pytest.fixture
def store(spark, tmp_path):
    ids = spark.range(500).withColumnRenamed("id", "person_id")
    tables = {
        "people": ids.withColumn("email", F.lit(None).cast("string")),
        "phones": ids.select(F.lpad(F.col("person_id").cast("string"), 9, "6").alias("phone"), "person_id"),
        "attendance": ids.select("person_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("show_id")),
        "venues": spark.createDataFrame([(1, 10)], "venue_id long, capacity int"),
    }
    store = Store(spark, str(tmp_path / "a store"))
    store.publish({name: df.repartitionByRange(FILES, df.columns[0]) if name != "venues" else df for name, df in tables.items()})
    return store


def files(store, name, build=None):
    return set(store._listed(build)[name][1])


def test_deleting_one_person_writes_only_the_files_that_held_them(spark, store):
    before, first = store.tables(), {name: files(store, name) for name in ("people", "phones", "attendance", "venues")}
    assert len(first["people"]) == len(first["attendance"]) == FILES
    delete_stored(store, "people", spark.createDataFrame([(123,), (9999,)], "person_id long"))
    for name in ("people", "phones", "attendance"):
        new = files(store, name) - first[name]
        assert len(first[name] - files(store, name)) == 1 and len(new) == 1
        assert spark.read.parquet(*new).count() < 30
        after = store.tables()[name]
        assert after.filter("person_id = 123").count() == 0
        assert before[name].filter("person_id != 123").exceptAll(after).count() == 0
        assert before[name].filter("person_id = 123").count() > 0  # a reader from before still sees everything
    assert files(store, "venues") == first["venues"]


def test_changing_one_key_writes_only_the_files_that_held_it(spark, store):
    first = files(store, "attendance")
    rekey_stored(store, "people", spark.createDataFrame([(7, 7000)], "old_key long, new_key long"))
    after = store.tables()
    assert {r.show_id for r in after["attendance"].filter("person_id = 7000").collect()} == {1, 2}
    assert after["people"].count() == 500 and after["people"].filter("person_id = 7").count() == 0
    assert len(first & files(store, "attendance")) == FILES - 1


def test_another_session_finds_the_last_complete_build(spark, store):
    last = store.latest()

    def fail(rows):
        raise RuntimeError("stopped half-way")

    with pytest.raises(RuntimeError):
        store.rewrite({"people": sorted(files(store, "people"))[:1]}, fail)
    other = Store(spark.newSession(), store.folder)
    assert other.latest() == last and other.tables()["people"].count() == 500
    store.append({"people": spark.createDataFrame([(800, None)], "person_id int, email string")})
    assert other.tables()["people"].count() == 501 and other.tables(last)["people"].count() == 500
    assert Store(spark, store.folder + "-none").latest() is None


def test_deleting_everything_leaves_empty_tables(spark, store):
    delete_stored(store, "people", spark.range(500).withColumnRenamed("id", "person_id"))
    assert {name: df.count() for name, df in store.tables().items()} == {"people": 0, "phones": 0, "attendance": 0, "venues": 1}


def test_tables_of_jobs_are_stored_with_zstd(spark, tmp_path):
    from aforo.plans.jobs import write_table

    assert write_table(spark.range(5), str(tmp_path / "table")).count() == 5
    assert list((tmp_path / "table").glob("*.zstd.parquet")) and not list((tmp_path / "table").glob("*.snappy.parquet"))
