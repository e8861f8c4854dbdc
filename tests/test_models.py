"""Graphs, estimates and learned models against brute force, exact counts and held-out data."""

import math
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from aforo.operators import graph, learn
from aforo.sources.tables import load_dataset, read_table


def union_find_groups(links):
    """Brute-force components: node -> smallest node of its component."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def members_to_links(members):
    by_hub = defaultdict(list)
    for node, hub in members:
        by_hub[hub].append(node)
    links = []
    for nodes in by_hub.values():
        links += [(nodes[0], n) for n in nodes]
    return links


def test_artist_groups_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    members = duckdb.sql(f"""
        SELECT DISTINCT b.person_id, b.show_id FROM '{root}/bookings.parquet' b
        WHERE b.person_id IN (SELECT person_id FROM '{root}/artists.parquet')
          AND b.show_id IN (SELECT show_id FROM '{root}/shows.parquet')""").fetchall()
    want = union_find_groups(members_to_links(members))
    sizes = defaultdict(int)
    for g in want.values():
        sizes[g] += 1
    got = {r.person_id: (r.group_id, r.group_size) for r in graph.artist_collaboration_groups(ds).collect()}
    assert got == {n: (g, sizes[g]) for n, g in want.items()}


def test_identity_groups_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    rows = duckdb.sql(f"""
        SELECT person_id, 'phone:' || phone FROM '{root}/phones.parquet'
        WHERE regexp_full_match(phone, '[0-9]{{9}}') AND person_id IN (SELECT person_id FROM '{root}/people.parquet')
        UNION ALL
        SELECT person_id, 'email:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM '{root}/people.parquet'
        WHERE email IS NOT NULL AND regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''""").fetchall()
    want = union_find_groups(members_to_links(rows))
    sizes = defaultdict(int)
    for g in want.values():
        sizes[g] += 1
    expected = {n: (g, sizes[g]) for n, g in want.items() if sizes[g] >= 2}
    got = {r.person_id: (r.group_id, r.group_size) for r in graph.person_identity_groups(ds).collect()}
    assert got == expected


def test_rating_predictions_beat_the_mean_on_held_out_pairs(spark, data_dir):
    ds = load_dataset(spark, f"{data_dir}/sf0.01")
    pairs = learn.rating_pairs(ds)
    held = pairs.filter(learn.is_held_out(pairs))
    mean = pairs.filter(F.col("rating").isNotNull() & ~learn.is_held_out(pairs)).agg(F.avg("rating")).first()[0]
    pred = learn.predict_missing_ratings(ds)
    unrated = pairs.filter(F.col("rating").isNull()).count()
    assert pred.count() == unrated + held.count()
    assert pred.filter((F.col("predicted_rating") < 0) | (F.col("predicted_rating") > 5)).count() == 0
    r = held.join(pred, ["person_id", "show_id"]).agg(
        F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)),
    ).first()
    assert r[0] <= 0.95 * r[1]


def test_demand_forecast_on_later_shows(spark, data_dir):
    """Leaving out shows with over a hundredth of all records, the forecast's total is close to the actual
    one, and its mean error is well below that of forecasting the mean for every show."""
    root = f"{data_dir}/sf0.01"
    ds, promotions = load_dataset(spark, root), read_table(spark, root, "promotions")
    features = learn.show_features(ds, promotions)
    mean = features.filter("show_date <= '2026-06-30'").agg(F.avg("records")).first()[0]
    largest = features.agg(F.sum("records")).first()[0] / 100
    forecast = learn.forecast_show_demand(ds, promotions)
    later = features.filter("show_date > '2026-06-30'").select("show_id", "records")
    assert forecast.count() == later.count()
    assert forecast.filter("predicted_records is null or predicted_records < 0").count() == 0
    r = forecast.join(later.filter(F.col("records") <= largest), "show_id").agg(
        (F.sum("predicted_records") / F.sum("records")).alias("total"),
        F.avg(F.abs(F.col("predicted_records") - F.col("records"))).alias("error"),
        F.avg(F.abs(F.col("records") - F.lit(mean))).alias("constant_error"),
    ).first()
    assert 0.75 <= r.total <= 1.25
    assert r.error <= 0.75 * r.constant_error
