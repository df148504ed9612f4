"""Groups of drivers linked by exporting the same ride id (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import checkpointed, checkpointed_round


def _links(rides: DataFrame) -> DataFrame:
    """Star links: every driver of a shared ride to the smallest driver of that ride.

    Linking to one representative per ride keeps the link count linear in
    the number of (ride, driver) pairs, instead of all pairs per ride, and
    yields the same components.
    """
    pairs = rides.filter(F.col("driver_id").isNotNull()).select("ride_id", "driver_id").distinct()
    per_ride = pairs.groupBy("ride_id").agg(F.min("driver_id").alias("hub"), F.count(F.lit(1)).alias("n"))
    shared = pairs.join(per_ride.filter(F.col("n") > 1), "ride_id")
    return shared.filter(F.col("driver_id") != F.col("hub")).select(
        F.col("driver_id").alias("a"), F.col("hub").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b) with the smallest vertex of its component.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of that
    label, until no label changes.  Labels are always vertices of the same
    component and only ever decrease, so the loop ends without a round cap;
    the jump lets a label travel along a long chain of drivers in far fewer
    rounds than its length.  The edges and each round's labels are
    checkpointed to the shared checkpoint folder, which cuts the lineage, keeps
    rounds from re-reading the input and lets a lost executor resume from the
    last round.
    """
    # Every round joins the edges; without the checkpoint each would rebuild them from the rides.
    both = checkpointed(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "v")
    while True:
        spread = both.join(labels.withColumnRenamed("v", "a"), "a").select(F.col("b").alias("v"), "label")
        nxt = spread.unionByName(labels).groupBy("v").agg(F.min("label").alias("label"))
        hop = nxt.select(F.col("v").alias("label"), F.col("label").alias("hop"))
        nxt = checkpointed_round(
            nxt.join(hop, "label", "left").select("v", F.least("label", F.coalesce("hop", "label")).alias("label"))
        )
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "v").filter(F.col("label") != F.col("old"))
        labels = nxt
        if changed.isEmpty():
            return labels


def shared_ride_driver_groups(rides: DataFrame) -> DataFrame:
    """One row per driver linked to at least one other: group id, group size, shared rides."""
    links = _links(rides)
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    pairs = rides.filter(F.col("driver_id").isNotNull()).select("ride_id", "driver_id").distinct()
    multi = pairs.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = (
        pairs.join(multi, "ride_id", "left_semi")
        .groupBy("driver_id")
        .agg(F.countDistinct("ride_id").alias("shared_rides"))
    )
    return (
        labels.join(sizes, "label")
        .join(shared, labels["v"] == shared["driver_id"], "left")
        .select(
            F.col("v").alias("driver_id"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("shared_rides", F.lit(0)).cast("bigint").alias("shared_rides"),
        )
    )
