"""Streaming jobs: micro-batches, stops and restarts, and replays give the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aforo.plans.reference_sql import reference_sql
from aforo.sources.tables import load_dataset
from aforo.streaming import feeds as stream
from tests.oracle import assert_same, duckdb_result

STREAMS = [
    "stream_admit_attendance",
    "stream_admit_bookings",
    "stream_show_attendance",
    "stream_hourly_demand",
    "stream_daily_ratings",
    "stream_sold_out_alerts",
    "stream_late_row_quarantine",
]


def in_delivery_order(table):
    """The feed in seq order, each redelivered copy moved a little later."""
    import pyarrow as pa
    import pyarrow.compute as pc

    seqs = table.column("seq").to_pylist()
    span = max(seqs) - min(seqs) + 1
    seen, keys = set(), []
    for s in seqs:
        keys.append(s + span // 7 if s in seen else s)
        seen.add(s)
    order = pc.sort_indices(pa.array(keys))
    return table.take(order)


def write_chunks(src: str, folder, parts: int, order=in_delivery_order) -> list[str]:
    """Cut a feed, put in order by ``order``, into ``parts`` files with rising modification times."""
    table = order(pq.read_table(src))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = str(folder / f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_booking_stream_in_batches(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    feed = tmp_path / "feed"
    feed.mkdir()
    write_chunks(f"{root}/bookings.parquet", feed, 4)
    log = stream.stream_admit_bookings(spark, str(feed), ds["artists"], ds["shows"], str(tmp_path / "out"), max_files=1)
    assert_same(stream.admitted_bookings(log), duckdb_result(reference_sql()["admit_booking_feed"], root))


def test_capture_streams_in_batches(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    feed = tmp_path / "feed"
    feed.mkdir()
    write_chunks(f"{root}/attendance.parquet", feed, 5)
    log = stream.stream_captures(spark, str(feed), str(tmp_path / "out"), shows=ds["shows"], max_files=1)
    sql = reference_sql()
    assert_same(stream.late_row_table(log), duckdb_result(sql["stream_late_row_quarantine"], root))
    assert_same(stream.hourly_demand(log), duckdb_result(sql["stream_hourly_demand"], root))
    assert_same(stream.daily_ratings(log), duckdb_result(sql["stream_daily_ratings"], root))
    assert_same(stream.current_show_state(log), duckdb_result(sql["stream_show_attendance"], root))
    # Hours emitted as final are never changed afterwards.
    final = log.read("final_hours", stream.HOURLY)
    totals = stream.hourly_demand(log)
    assert final.join(totals, ["show_id", "hour"]).filter(
        (final["records"] != totals["records"]) | (final["rated"] != totals["rated"])
    ).count() == 0
    assert final.groupBy("show_id", "hour").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("parts", [3, 7])
def test_capture_streams_take_rows_in_any_order(spark, data_dir, tmp_path, parts):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    staged, feed = tmp_path / "staged", tmp_path / "feed"
    staged.mkdir()
    feed.mkdir()
    chunks = write_chunks(f"{root}/attendance.parquet", staged, parts, order=lambda table: table)
    for part in (chunks[:2], chunks[2:]):  # the job stops after two batches and starts again
        for path in part:
            os.link(path, feed / os.path.basename(path))
        log = stream.stream_captures(
            spark, str(feed), str(tmp_path / "out"), shows=ds["shows"], max_files=1, outputs=["hours", "ratings"]
        )
    sql = reference_sql()
    assert_same(stream.late_row_table(log), duckdb_result(sql["stream_late_row_quarantine"], root))
    assert_same(stream.hourly_demand(log), duckdb_result(sql["stream_hourly_demand"], root))
    assert_same(stream.daily_ratings(log), duckdb_result(sql["stream_daily_ratings"], root))
    assert_same(stream.current_show_state(log), duckdb_result(sql["stream_show_attendance"], root))
    # The latest emission of a final hour holds, whatever came out of order.
    emitted = log.read("final_hours", stream.schema_of("show_id long, hour timestamp, records long, rated long, batch int"))
    latest = emitted.groupBy("show_id", "hour").agg(F.max_by("records", "batch").alias("last"))
    totals = stream.hourly_demand(log)
    assert latest.join(totals, ["show_id", "hour"], "left").filter("last != coalesce(records, 0)").count() == 0
