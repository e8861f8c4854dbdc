"""Physical plans: built-in expressions only, no all-pairs joins, pruned scans, bounded top-k."""

import pytest

from aforo.operators import admission, checks
from aforo.plans import reports
from aforo.sources.tables import load_dataset

PLANNED = {
    **{n: getattr(reports, n) for n in (
        "show_summary", "show_occupancy", "busy_artists", "rated_shows", "top_paid_artists", "cost_vs_revenue",
        "loss_making_shows", "best_value_shows", "standout_shows", "show_margin", "venue_utilisation",
        "activity_type_summary", "loyal_attendees", "people_contacts")},
    **{n: getattr(checks, n) for n in ("check_types", "check_primary_key", "check_foreign_key", "check_unique_names")},
    "admit_within_capacity": admission.admit_within_capacity,
    "admit_without_clash": admission.admit_without_clash,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_or_all_pairs_operators(spark, data_dir, name):
    plan = physical_plan(PLANNED[name](load_dataset(spark, f"{data_dir}/sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_top_values_are_limited_before_the_single_partition(spark, data_dir):
    plan = physical_plan(reports.best_value_shows(load_dataset(spark, f"{data_dir}/sf0.001")))
    assert "TakeOrderedAndProject" in plan  # each task passes on only its few best values
    assert "Window" not in plan


def test_summary_reads_only_needed_columns(spark, data_dir):
    df = reports.show_summary(load_dataset(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "recorded_at" not in plan and "features" not in plan
