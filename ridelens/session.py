"""Spark session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, skew-join splitting handles a
# hot driver, and wall-clock timestamps are read without a zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.filterPushdown": "true",
    # Target shuffle partitions of about 256 MB after adaptive coalescing, and
    # split any partition five times the median and above 256 MB (hot driver).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (one entry per ride) lives in RocksDB on local disk
    # rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "ridelens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is only set when given, so a cluster launcher keeps control
    of it.  Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    When the session names ``spark.checkpoint.dir`` but the context has no
    checkpoint folder yet, the context is pointed at it, so that
    ``DataFrame.checkpoint`` writes there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps read it instead of computing it again.

    Where no folder is set, a local session gets a temporary one; a cluster has
    to name one.
    """
    context = df.sparkSession.sparkContext
    if not checkpoint_dir(df.sparkSession):
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ridelens-checkpoints-"))
    return df.checkpoint()


def checkpointed_round(df: DataFrame) -> DataFrame:
    """``checkpointed`` for what a loop joins again in its next round.

    A checkpoint keeps the estimated size of its table, and a join's is the
    product of its sides'.  Carried through a loop, the estimate gets more than
    twice as many digits each round, until planning takes longer than the job.
    So the table is made anew from its stored rows, without an estimate.
    """
    stored, session = checkpointed(df)._jdf, df.sparkSession
    return DataFrame(session._jsparkSession.createDataFrame(stored.toJavaRDD(), stored.schema()), session)
