"""Entry points: every query as a function of (spark, dataset folder).

Each function reads the tables it needs from ``root`` (one Parquet file or
folder per table) and returns a DataFrame. Jobs that write results put them
in a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``) and return the re-read report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aforo.operators import admission, checks, estimates, feeds, graph, learn
from aforo.plans import jobs, reports
from aforo.streaming import feeds as stream
from aforo.session import scratch_path
from aforo.sources import tables
from aforo.sources.store import Store
from aforo.sources.tables import load_dataset, load_typed_shows, read_table


def _ds(spark: SparkSession, root: str):
    return load_dataset(spark, root)


# Reports.
def show_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.show_summary(_ds(spark, root))


def shows_per_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.shows_per_activity(_ds(spark, root))


def busiest_dates(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_dates(_ds(spark, root))


def show_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return reports.show_occupancy(_ds(spark, root))


def busy_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.busy_artists(_ds(spark, root))


def rated_shows(spark: SparkSession, root: str) -> DataFrame:
    return reports.rated_shows(_ds(spark, root))


def top_paid_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_paid_artists(_ds(spark, root))


def cost_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_vs_revenue(_ds(spark, root))


def loss_making_shows(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_making_shows(_ds(spark, root))


def artists_who_attend(spark: SparkSession, root: str) -> DataFrame:
    return reports.artists_who_attend(_ds(spark, root))


def best_value_shows(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_value_shows(_ds(spark, root))


def standout_shows(spark: SparkSession, root: str) -> DataFrame:
    return reports.standout_shows(_ds(spark, root))


def show_margin(spark: SparkSession, root: str) -> DataFrame:
    return reports.show_margin(_ds(spark, root))


def artist_earnings(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_earnings(_ds(spark, root))


def venue_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return reports.venue_utilisation(_ds(spark, root))


def activity_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.activity_type_summary(_ds(spark, root))


def monthly_locality_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_locality_revenue(_ds(spark, root))


def loyal_attendees(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyal_attendees(_ds(spark, root))


def upcoming_unbooked_shows(spark: SparkSession, root: str) -> DataFrame:
    return reports.upcoming_unbooked_shows(_ds(spark, root))


def people_contacts(spark: SparkSession, root: str) -> DataFrame:
    return reports.people_contacts(_ds(spark, root))


def show_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.show_rating_distribution(_ds(spark, root))


def artist_pair_coappearances(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_pair_coappearances(_ds(spark, root))


# Data-quality checks.
def load_typed_shows_report(spark: SparkSession, root: str) -> DataFrame:
    return load_typed_shows(_ds(spark, root)["shows"]).select("show_id", "start_time", "start_sec")


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_types(_ds(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(_ds(spark, root))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_email(_ds(spark, root))


def check_phone(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_phone(_ds(spark, root))


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_positive(_ds(spark, root))


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_rating_range(_ds(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_primary_key(_ds(spark, root))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique_names(_ds(spark, root))


def check_venue_slot(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_venue_slot(_ds(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_key(_ds(spark, root))


def check_move_capacity(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_move_capacity(_ds(spark, root))


# Admission rules and audits.
def admit_within_capacity(spark: SparkSession, root: str) -> DataFrame:
    return admission.admit_within_capacity(_ds(spark, root))


def admit_without_clash(spark: SparkSession, root: str) -> DataFrame:
    return admission.admit_without_clash(_ds(spark, root))


def admit_timely_ratings(spark: SparkSession, root: str) -> DataFrame:
    return admission.admit_timely_ratings(_ds(spark, root))


def audit_over_capacity(spark: SparkSession, root: str) -> DataFrame:
    return admission.audit_over_capacity(_ds(spark, root))


def audit_artist_clashes(spark: SparkSession, root: str) -> DataFrame:
    return admission.audit_artist_clashes(_ds(spark, root))


def audit_early_ratings(spark: SparkSession, root: str) -> DataFrame:
    return admission.audit_early_ratings(_ds(spark, root))


def sold_out_shows(spark: SparkSession, root: str) -> DataFrame:
    return admission.sold_out_shows(_ds(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return admission.rejection_summary(_ds(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.redelivery_report(_ds(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_arrivals(_ds(spark, root))


# Jobs that write.
def admit_attendance_feed(spark: SparkSession, root: str) -> DataFrame:
    return jobs.admit_attendance_job(_ds(spark, root), scratch_path(spark, "admit_attendance"))


def admit_attendance_into_stored(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, "stored_attendance")
    return jobs.admit_attendance_into_stored(_ds(spark, root), stored, scratch_path(spark, "stored_attendance"))


def admit_bookings_into_stored(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, "stored_bookings")
    return jobs.admit_bookings_into_stored(_ds(spark, root), stored, scratch_path(spark, "stored_bookings"))


def admit_booking_feed(spark: SparkSession, root: str) -> DataFrame:
    return jobs.admit_booking_job(_ds(spark, root), scratch_path(spark, "admit_bookings"))


def admit_attendance_strict(spark: SparkSession, root: str) -> DataFrame:
    """The one-row report of the all-or-nothing admission, whether it succeeded or
    failed (on failure nothing is written and the failure is logged)."""
    try:
        return jobs.admit_attendance_strict(_ds(spark, root), scratch_path(spark, "strict_attendance"))
    except jobs.StrictAdmissionError as failure:
        return failure.summary


def _stored(spark: SparkSession, root: str, *tables: str) -> Store:
    """A new store over the files of some tables; changes go to the store's own folder."""
    store = Store(spark, scratch_path(spark, "store"))
    store.adopt({name: f"{root}/{name}.parquet" for name in tables})
    return store


def delete_venue_cascade(spark: SparkSession, root: str) -> DataFrame:
    return jobs.delete_venue_cascade(_stored(spark, root, "venues", "shows", "attendance", "bookings"))


def delete_activity_cascade(spark: SparkSession, root: str) -> DataFrame:
    return jobs.delete_activity_cascade(_stored(spark, root, "activities", "shows", "attendance", "bookings"))


PERSON_TABLES = ("people", "phones", "artists", "attendance", "bookings")


def erase_people(spark: SparkSession, root: str) -> DataFrame:
    return jobs.erase_people(_stored(spark, root, *PERSON_TABLES), read_table(spark, root, "erasures"))


def rekey_people(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rekey_people_job(_stored(spark, root, *PERSON_TABLES), read_table(spark, root, "person_rekeys"))


def apply_show_moves(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_show_moves(_ds(spark, root), scratch_path(spark, "show_moves"))


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ingest_catalog(_ds(spark, root), scratch_path(spark, "catalog"))


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    return jobs.publish_dataset(_ds(spark, root), Store(spark, scratch_path(spark, "published")))


def nightly_show_summary(spark: SparkSession, root: str) -> DataFrame:
    return jobs.nightly_show_summary(_ds(spark, root), scratch_path(spark, "nightly"))


# Graphs, estimates and learned models.
def artist_collaboration_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.artist_collaboration_groups(_ds(spark, root))


def person_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.person_identity_groups(_ds(spark, root))


def approx_distinct_attendees_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_attendees_by_venue(_ds(spark, root))


def approx_price_quantiles_by_locality(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_price_quantiles_by_locality(_ds(spark, root))


def approx_heavy_shows(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_heavy_shows(_ds(spark, root))


def predict_missing_ratings(spark: SparkSession, root: str) -> DataFrame:
    return learn.predict_missing_ratings(_ds(spark, root))


def forecast_show_demand(spark: SparkSession, root: str) -> DataFrame:
    return learn.forecast_show_demand(_ds(spark, root), read_table(spark, root, "promotions"))


# Streaming jobs: consume the whole feed as a stream, then return the final tables.
def _feed(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_admit_attendance(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    log = stream.stream_admit_attendance(
        spark, _feed(root, "attendance"), ds["people"], ds["shows"], ds["venues"], scratch_path(spark, "stream_attendance")
    )
    return stream.admitted_attendance(log)


def stream_sold_out_alerts(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    log = stream.stream_admit_attendance(
        spark, _feed(root, "attendance"), ds["people"], ds["shows"], ds["venues"], scratch_path(spark, "stream_alerts")
    )
    return stream.sold_out_alerts(log)


def stream_admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    log = stream.stream_admit_bookings(
        spark, _feed(root, "bookings"), ds["artists"], ds["shows"], scratch_path(spark, "stream_bookings")
    )
    return stream.admitted_bookings(log)


def stream_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    log = stream.stream_captures(spark, _feed(root, "attendance"), scratch_path(spark, "stream_hourly"), outputs=["hours"])
    return stream.hourly_demand(log)


def stream_daily_ratings(spark: SparkSession, root: str) -> DataFrame:
    log = stream.stream_captures(spark, _feed(root, "attendance"), scratch_path(spark, "stream_daily"), outputs=["ratings"])
    return stream.daily_ratings(log)


def stream_late_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    log = stream.stream_captures(spark, _feed(root, "attendance"), scratch_path(spark, "stream_late"), outputs=["days"])
    return stream.late_row_table(log)


def stream_show_attendance(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    log = stream.stream_captures(
        spark, _feed(root, "attendance"), scratch_path(spark, "stream_shows"), shows=ds["shows"], outputs=[]
    )
    return stream.current_show_state(log)


def attendee_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.attendee_retention(_ds(spark, root))


def ticket_sales_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.ticket_sales_curve(_ds(spark, root))


def load_text_shows(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_text_shows(read_table(spark, root, "new_shows"))


def venue_double_booking_audit(spark: SparkSession, root: str) -> DataFrame:
    return jobs.venue_double_booking_audit(_ds(spark, root), scratch_path(spark, "double_bookings"))


def insert_catalog_delivery(spark: SparkSession, root: str) -> DataFrame:
    new_shows, new_rows = read_table(spark, root, "new_shows"), read_table(spark, root, "new_catalog_rows")
    return jobs.insert_catalog_delivery(_ds(spark, root), new_shows, new_rows, scratch_path(spark, "delivery"))


def rebuild_database(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rebuild_database(_ds(spark, root), Store(spark, scratch_path(spark, "database")))


def update_database(spark: SparkSession, root: str) -> DataFrame:
    given = lambda name: read_table(spark, root, name)
    stored = {name: given(f"stored_{name}") for name in ("attendance", "bookings")}
    requests = [given(name) for name in ("new_shows", "new_catalog_rows", "erasures", "person_rekeys")]
    return jobs.update_database(_ds(spark, root), stored, *requests, Store(spark, scratch_path(spark, "updated")))


def venue_rent_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.venue_rent_coverage(_ds(spark, root))


def artist_fee_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_fee_trend(_ds(spark, root))


def export_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.export_personal_data(_ds(spark, root))


def promotion_return(spark: SparkSession, root: str) -> DataFrame:
    return reports.promotion_return(_ds(spark, root))
