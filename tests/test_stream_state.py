"""Keyed streaming state: a batch reads its own buckets in a few runs, and merges change no result."""

import glob
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aforo.streaming.batches import BatchLog
from aforo.streaming.feeds import schema_of
from aforo.streaming.state import FAN, KeyedState, runs_before

SEATS = schema_of("show_id long, admitted long")


def sums(rows):
    return rows.groupBy("show_id").agg(F.sum("admitted").alias("admitted"))


def test_runs_cover_every_earlier_batch_once():
    for batch in range(1, 700):
        runs = runs_before(batch)
        covered = [b for last, size in runs for b in range(last - size + 1, last + 1)]
        assert covered == list(range(batch))
        assert all((last + 1) % size == 0 for last, size in runs)  # merged by the batch that completes it
        assert len(runs) < FAN * 4
    assert runs_before(20) == [(7, 8), (15, 8), (16, 1), (17, 1), (18, 1), (19, 1)] and runs_before(0) == []


def test_batch_20_reads_only_its_buckets_and_recent_changes(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    state = KeyedState(log, "seats", SEATS, "show_id", sums)
    assert state.read().count() == 0
    draw, expected = random.Random(5), Counter()
    for batch in range(20):  # a third of all rows on one show, and some without a show
        rows = [(draw.choice([1, None, draw.randrange(100)]), draw.randrange(9)) for _ in range(12)] if batch != 4 else []
        expected.update({show: 0 for show, _ in rows})
        for show, n in rows:
            expected[show] += n
        log.begin(batch)  # an attempt that was lost before it wrote anything
        writer = log.begin(batch)
        state.add(writer, spark.createDataFrame(rows, "show_id int, admitted int"))
        writer.commit()
    assert {r.show_id: r.admitted for r in state.read(20).collect()} == expected

    mine = state.buckets(spark.createDataFrame([(1,), (None,)], "show_id int"))
    assert len(mine) <= 2
    for path in glob.glob(f"{tmp_path}/seats/batches=*/batch=*/attempt=*/bucket=*/*.parquet"):
        merged_since = "/batches=1/" in path and int(path.split("/batch=")[1].split("/")[0]) < 16
        if merged_since or int(path.split("/bucket=")[1].split("/")[0]) not in mine:
            with open(path, "wb") as file:  # deliberately spoilt: whoever reads this file fails
                file.write(b"spoilt")
    got = {r.show_id: r.admitted for r in state.read(20, mine).collect()}
    assert got[1] == expected[1] and got[None] == expected[None]
    with pytest.raises(Exception, match="(?i)parquet|checksum|read"):
        state.read(20).collect()


def test_batch_tables_are_stored_with_zstd(spark, tmp_path):
    BatchLog(spark, str(tmp_path)).begin(0).write("seats", spark.range(5))
    files = glob.glob(f"{tmp_path}/seats/**/*.parquet", recursive=True)
    assert files and all(name.endswith(".zstd.parquet") for name in files)
