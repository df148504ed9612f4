"""How rides move from stage to stage, and how likely each stage leads to a drop-off."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import seconds_between, to_date
from ridelens.operators.lifecycle import MILESTONES
from ridelens.session import checkpointed

DROPPED_OFF = MILESTONES[-1]
SCHEMA = "stage string, visits bigint, lost bigint, drop_off_chance double, seconds_left double"


def stage_transitions(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """How often each stage follows each other on the way to the first drop-off, and the seconds in between.

    ``next_stage`` is null for rides that end: after a drop-off, or lost after any other stage.

    Log rows of one ride are put in order day by day, and the days are then linked,
    so a placeholder ride id with a large part of the log is spread over as many tasks.
    """
    number = F.array_position(F.array(*map(F.lit, MILESTONES)), F.col("event")).cast("int")
    logged = (
        ride_events.where(F.col("event").isin(*MILESTONES) & F.col("timestamp").isNotNull())
        .select("ride_id", F.struct("timestamp", number.alias("stage")).alias("step"))
        .distinct()
    )
    # Both joins by ride end their stage, so that Spark can split a ride that fills one of their partitions.
    logged = checkpointed(logged.join(rides.select("ride_id").distinct(), "ride_id", "left_semi"))
    ends = logged.where(F.col("step.stage") == len(MILESTONES)).groupBy("ride_id").agg(F.min("step.timestamp").alias("end"))
    steps = logged.join(ends, "ride_id", "left").where("end is null or step.timestamp <= end")
    steps = steps.select("ride_id", to_date("step.timestamp").alias("day"), "step").repartition("ride_id", "day")
    within = steps.withColumn("next", F.lead("step").over(Window.partitionBy("ride_id", "day").orderBy("step"))).where("next is not null")
    days = steps.groupBy("ride_id", "day").agg(F.min("step").alias("first"), F.max("step").alias("step"))
    between = days.withColumn("next", F.lead("first").over(Window.partitionBy("ride_id").orderBy("day")))
    name = lambda c: F.get(F.array(*map(F.lit, MILESTONES)), F.col(c) - 1)
    return (
        within.select("step", "next")
        .union(between.select("step", "next"))
        .groupBy(name("step.stage").alias("stage"), name("next.stage").alias("next_stage"))
        .agg(F.count(F.lit(1)).alias("times"), F.sum(seconds_between("next.timestamp", "step.timestamp")).alias("seconds"))
    )


def ride_path_model(transitions: DataFrame) -> DataFrame:
    """Chance of a drop-off from each stage, and the expected seconds until the ride ends.

    What follows a stage is taken to depend on that stage alone.  ``transitions``
    has no more rows than there are pairs of stages.
    """
    rows = transitions.collect()
    stages = [m for m in MILESTONES if any(r["stage"] == m for r in rows)]
    at = {stage: i for i, stage in enumerate(stages)}
    times, seconds, ended = np.zeros((len(stages), len(stages))), np.zeros(len(stages)), np.zeros(len(stages), dtype=int)
    for row in rows:
        i = at[row["stage"]]
        seconds[i] += row["seconds"] or 0
        if row["next_stage"] is None:
            ended[i] += row["times"]
        else:
            times[i, at[row["next_stage"]]] += row["times"]
    visits = times.sum(1) + ended
    done = np.array([stage == DROPPED_OFF for stage in stages], dtype=bool)
    left = np.eye(len(stages)) - times / visits[:, None]
    chance = np.linalg.solve(left, done.astype(float)) if stages else done
    time = np.linalg.solve(left, seconds / visits) if stages else done
    result = [
        (stage, int(visits[i]), 0 if done[i] else int(ended[i]), float(chance[i]), float(time[i])) for i, stage in enumerate(stages)
    ]
    return transitions.sparkSession.createDataFrame(result, SCHEMA)
