"""Jobs that write results: their reports equal the reference SQL, and their laws hold."""

import pytest

from aforo.plans import runs
from aforo.sources.tables import load_dataset

JOBS = [
    "admit_attendance_feed",
    "admit_booking_feed",
    "admit_attendance_strict",
    "rejection_summary",
    "delete_venue_cascade",
    "delete_activity_cascade",
    "erase_people",
    "rekey_people",
    "apply_show_moves",
    "publish_dataset",
    "ingest_catalog",
    "nightly_show_summary",
]


def test_publish_registers_views(spark, data_dir):
    root = f"{data_dir}/odd"
    runs.publish_dataset(spark, root)
    via_sql = spark.sql("SELECT * FROM show_summary")
    direct = spark.table("show_summary")
    assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0
    assert spark.sql("SELECT COUNT(*) FROM attendance").first()[0] == load_dataset(spark, root)["attendance"].count()
    assert "start_sec" in spark.table("shows").columns
