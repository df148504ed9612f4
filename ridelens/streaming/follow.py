"""Following an event log: every new part of it updates a table, once.

Spark does the work: a streaming aggregation keeps one value per key in its
checkpointed state, and each micro-batch hands over the keys whose value changed.
These are appended to a table of changes.  Values here only ever move one way (latest
times and counts grow), so the largest value of a key is the current one, and a
micro-batch that is repeated after a failure changes nothing.

Progress, state and changes belong to the log as it was read.  If files that were
read are replaced or gone, what they said can't be taken back, so everything
is built anew from the log as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.sources.storage import file_digests, is_file, latest_version, list_files, path_exists, write_marker, write_version
from ridelens.sources.tables import RIDE_EVENTS_SCHEMA, read_ride_events


class FollowedLog:
    """The log at ``source``, read as a stream whose progress lies under ``root``.

    ``source`` is a folder that new files arrive in, at any depth, of which
    ``files_per_batch`` are read at a time, or a single file.  A single file is first
    copied in ``parts`` parts, in storage order, which are read one after the other.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, files_per_batch: int = 1000, parts: int = 4):
        self.spark, self.source, self.parts = spark, source.rstrip("/"), parts
        self.seen = f"{root.rstrip('/')}/_seen"
        self.single = is_file(spark, source)
        self.files_per_batch = files_per_batch
        generation, files, digest = self._last_seen()
        now = file_digests(spark, self.source, ".parquet")
        if files and (len(now) < files or now[files - 1] != digest):
            generation += 1
        self.generation = generation
        self.root = f"{root.rstrip('/')}/generation={generation}"
        self._remember()

    def _last_seen(self) -> tuple[int, int, str]:
        """Number of the last build, and how many files it had seen with their digest."""
        names = [path.rsplit("/", 1)[-1].split("-") for path in list_files(self.spark, self.seen)]
        return max(((int(g), int(n), d) for g, n, d in names), default=(0, 0, ""))

    def _remember(self) -> None:
        now = file_digests(self.spark, self.source, ".parquet")
        if now:
            write_marker(self.spark, f"{self.seen}/{self.generation:06d}-{len(now):09d}-{now[-1]}", self.source)

    def _folder(self) -> tuple[str, int]:
        """The folder that the stream reads, and how many of its files at a time."""
        if not self.single:
            return self.source, self.files_per_batch
        copies = f"{self.root}/log"
        if not latest_version(self.spark, copies):
            rows = self.spark.read.schema(RIDE_EVENTS_SCHEMA).parquet(self.source).select("*", F.col("_metadata.row_index").alias("row"))
            write_version(rows.repartitionByRange(self.parts, "row").sortWithinPartitions("row").drop("row"), copies)
        folder = latest_version(self.spark, copies)
        return folder, max(1, -(-len(list_files(self.spark, folder, ".parquet")) // self.parts))

    def events(self) -> DataFrame:
        """The log as a stream of rows with the declared schema."""
        read_ride_events(self.spark, self.source)  # fails if a column is missing
        folder, files = self._folder()
        reader = self.spark.readStream.schema(RIDE_EVENTS_SCHEMA).option("maxFilesPerTrigger", files)
        return reader.option("recursiveFileLookup", "true").parquet(folder)

    def run(self, changed: DataFrame, apply: Callable[[DataFrame, int], None], available_now: bool = True):
        """Hand the rows of a streaming aggregation that changed to ``apply``, with the number of their micro-batch.

        ``apply`` has to bear being called again with the same batch.  With ``available_now``
        everything that has arrived is processed before this returns; otherwise the
        returned query goes on and the caller owns it.
        """
        writer = changed.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/progress").foreachBatch(apply)
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
        if available_now:
            query.awaitTermination()
            self._remember()
        return query

    def append(self, rows: DataFrame, name: str, batch: int) -> None:
        """Add rows to a table of changes, with the number of their batch."""
        rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{self.root}/{name}")

    def changes(self, name: str, schema: StructType) -> DataFrame:
        """All rows ever appended to a table of changes; those of a repeated batch may occur twice."""
        schema = StructType([*schema.fields]).add("batch", "long")
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def keep(self, changed: DataFrame, keys: list[str], combine: Callable[[str], Column] = F.max) -> DataFrame:
        """Follow the log to its end, appending what changes; returns one row per key.

        ``combine`` makes the current value of all that a key ever had: the largest by default.
        """
        self.run(changed, lambda rows, batch: self.append(rows, "changes", batch))
        values = [combine(c).alias(c) for c in changed.columns if c not in keys]
        return self.changes("changes", changed.schema).groupBy(*keys).agg(*values)
