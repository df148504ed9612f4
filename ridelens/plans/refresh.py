"""The entry job that rebuilds every driver report from one load of the inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.operators.lifecycle import ACCEPTED
from ridelens.operators.roster import require_unique_roster
from ridelens.plans import reports
from ridelens.sources.storage import new_version_name, write_version
from ridelens.sources.tables import Tables

REPORTS = {
    "weekly_activity": reports.weekly_activity,
    "driver_tenure": reports.driver_tenure,
    "retention_curve": reports.retention_curve,
    "driver_cohort_profile": reports.driver_cohort_profile,
    "driver_daily_trend": reports.driver_daily_trend,
    "driver_eligibility": reports.driver_eligibility,
}


def report_event_log(ride_events: DataFrame) -> DataFrame:
    """A much smaller event log on which the six reports give exactly the same rows.

    The reports use the log only through each ride's latest acceptance,
    whether a ride id has any row at all, the set of acceptance dates and
    the latest of them.  Every kept row is a real log row, so no ride's
    latest acceptance can change:

    * per ride id, its latest non-null acceptance row;
    * per acceptance date (null included), one acceptance row of that date;
    * per ride id without a non-null acceptance, one row with a null name
      and time, which only marks the ride as logged.

    Its size is about one row per ride plus one per date.
    """
    acc = ride_events.filter(F.col("event") == F.lit(ACCEPTED))
    latest = (
        acc.filter(F.col("timestamp").isNotNull())
        .groupBy("ride_id")
        .agg(F.max("timestamp").alias("timestamp"))
        .select("ride_id", F.lit(ACCEPTED).alias("event"), "timestamp")
    )
    per_date = (
        acc.groupBy(to_date("timestamp").alias("d"))
        .agg(F.min(F.struct("ride_id", "timestamp")).alias("row"))
        .select(F.col("row.ride_id").alias("ride_id"), F.lit(ACCEPTED).alias("event"), F.col("row.timestamp").alias("timestamp"))
    )
    logged = (
        ride_events.select("ride_id")
        .distinct()
        .join(latest.select("ride_id"), "ride_id", "left_anti")
        .select("ride_id", F.lit(None).cast("string").alias("event"), F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    )
    return latest.unionByName(per_date).unionByName(logged)


def write_bucketed(spark: SparkSession, df: DataFrame, table_root: str, name: str, buckets: int) -> DataFrame:
    """Write ``df`` bucketed and sorted by ride_id as a new version and return it as a table.

    Two tables bucketed the same way are joined on ride_id, and grouped by
    it, without shuffling either side.  The table is registered in the
    session catalog as ``name``, pointing at the version folder.
    """
    path = f"{table_root}/{new_version_name()}"
    # Hash-partitioning on ride_id into as many partitions as buckets puts
    # each bucket in one task, so the write makes one file per bucket rather
    # than one per bucket and task.
    (
        df.repartition(buckets, "ride_id")
        .write.format("parquet")
        .bucketBy(buckets, "ride_id")
        .sortBy("ride_id")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return spark.table(name)


def refresh_all_reports(spark: SparkSession, tables: Tables, output_root: str, buckets: int | None = None) -> DataFrame:
    """Check the roster, then build and write the six reports; returns (report, path, rows).

    The inputs are prepared once: the event log is reduced
    (:func:`report_event_log`), and it and the rides are written bucketed by
    ride_id (``buckets`` defaults to the session's shuffle partitions).  All
    six reports read those tables, so the full log is scanned and shuffled
    once instead of once per report, the rides-to-log join needs no shuffle,
    and a lost executor only recomputes from the written tables.  Each
    report is written as a new version of its table; the row counts are
    read back from the written files.
    """
    require_unique_roster(tables.drivers)
    run = uuid.uuid4().hex[:12]
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    reduced = write_bucketed(spark, report_event_log(tables.ride_events), f"{output_root}/report_event_log", f"report_events_{run}", n)
    rides = write_bucketed(spark, tables.rides, f"{output_root}/report_rides", f"report_rides_{run}", n)
    written = []
    for name, build in REPORTS.items():
        df = build(tables.drivers, rides, reduced)
        path = write_version(df, f"{output_root}/{name}")
        rows = spark.read.parquet(path).count()
        written.append((name, path, rows))
    for name in (f"report_events_{run}", f"report_rides_{run}"):
        spark.sql(f"DROP TABLE {name}")  # out of the catalog; the files of an external table stay
    return spark.createDataFrame(written, "report string, path string, rows bigint").withColumn(
        "refreshed_at", F.current_timestamp()
    )
