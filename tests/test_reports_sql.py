"""Every report equals its reference SQL on the sample tables and on the odd tables."""

import pytest

from aforo.plans import reports
from aforo.plans.reference_sql import reference_sql
from aforo.sources.tables import load_dataset
from tests.oracle import assert_same, duckdb_result

REPORTS = sorted(n for n in reference_sql() if hasattr(reports, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(reports, name)(load_dataset(spark, root))
    want = duckdb_result(reference_sql()[name], root)
    assert_same(got, want)


@pytest.mark.parametrize("big_show", [0, 1, 2])
def test_pairs_without_forming_pairs_in_big_shows(spark, data_dir, big_show):
    root = f"{data_dir}/odd"
    got = reports.artist_pair_coappearances(load_dataset(spark, root), big_show=big_show)
    assert_same(got, duckdb_result(reference_sql()["artist_pair_coappearances"], root))
