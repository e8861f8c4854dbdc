"""Connected components by alternating large-star and small-star steps.

Links are pairs of nodes. A large-star step points every larger neighbour of a
node at the smallest node of its neighbourhood; a small-star step does the same
with the node itself and its smaller neighbours. Alternating them turns every
component into a star around its smallest node in a number of steps that grows
with the logarithm of the component's size, long chains included, so no round
limit is needed. The smallest neighbour of a node is an aggregate joined back
on the node: no neighbourhood is ever gathered in one task, and a hub's rows
are split by the adaptive skew join.

Memberships (node, hub), such as an artist in a show or a person holding a phone
number, become links from each node to the hub's smallest node, so a show with
thousands of artists costs thousands of rows, not millions. Each step's links
are checkpointed to the session's checkpoint folder: the plan stays short and a
lost executor recomputes one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(smallest, "high")
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(smallest, "high")
        .filter(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(smallest.withColumnRenamed("least", "low"))
        .distinct()
    )


def star_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (two columns of node ids) with its component's smallest node.

    Links may repeat, run either way or join a node to itself; rows with a null end are
    ignored. Returns node, group_id for every node that is linked to another one.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == mark:
            break
        mark = seen
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("group_id")).unionByName(
        roots.withColumn("group_id", F.col("node"))
    )


def connected_components(members: DataFrame) -> DataFrame:
    """Label every node of ``members`` (columns node, hub) with the smallest node
    id of its component. Returns node, group_id."""
    checkpoint_dir(members.sparkSession)
    held = members.select("node", "hub").dropna().distinct().checkpoint()
    first = held.groupBy("hub").agg(F.min("node").alias("first"))
    grouped = star_components(held.join(first, "hub").select("node", "first"))
    return held.select("node").distinct().join(grouped, "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")
    )


def with_group_size(groups: DataFrame) -> DataFrame:
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id")


def artist_collaboration_groups(ds) -> DataFrame:
    """Artists grouped into circles connected by shared shows, directly or through
    other artists. Every booked artist appears, alone or not."""
    members = (
        ds["bookings"].select(F.col("person_id").alias("node"), F.col("show_id").alias("hub"))
        .join(ds["artists"].select(F.col("person_id").alias("node")), "node", "left_semi")
        .join(ds["shows"].select(F.col("show_id").alias("hub")), "hub", "left_semi")
    )
    groups = with_group_size(connected_components(members))
    return groups.select(F.col("node").alias("person_id"), "group_id", "group_size")


def person_identity_groups(ds) -> DataFrame:
    """People records linked by a shared valid phone number or the same email
    (trimmed, lower-cased), directly or in a chain; groups of two or more."""
    from aforo.functions.columns import is_valid_phone

    people = ds["people"].select("person_id")
    by_phone = (
        ds["phones"].filter(is_valid_phone(F.col("phone")))
        .join(people, "person_id", "left_semi")
        .select(F.col("person_id").alias("node"), F.concat(F.lit("phone:"), F.col("phone")).alias("hub"))
    )
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+\z", ""))
    by_email = ds["people"].filter(email.isNotNull() & (email != "")).select(
        F.col("person_id").alias("node"), F.concat(F.lit("email:"), email).alias("hub")
    )
    groups = with_group_size(connected_components(by_phone.unionByName(by_email)))
    return groups.filter(F.col("group_size") >= 2).select(F.col("node").alias("person_id"), "group_id", "group_size")
