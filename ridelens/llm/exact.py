"""Exact duplicates: texts that are identical after lower-casing A-Z."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import ascii_lower, unused
from ridelens.session import checkpointed as saved

#: Runs merged into one per round: four binomial rounds at a time.
FAN_IN = 16


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Find groups of equal texts and the row of each group that stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex, of the
    normalised text in UTF-8).  ``keep`` is "smallest" or "largest": which id
    of a group stays.

    Every partition is reduced to a sorted run of its distinct digests with
    the best id so far.  Runs then merge in rounds, ``FAN_IN`` at a time, the
    last round merging whatever is left.  A merge compares SHA-256, length and
    a second hash.  Each run stays spread over many tasks by digest, and a text
    that fills a third of the table is one row per run before anything is
    shuffled.

    A null text counts as empty, and all empty texts are equal.  A null id
    stays only if its group has no other.  Of rows that repeat both id and
    text, exactly one is kept.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = ascii_lower(F.col(text_col))
    digests = saved(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.sha2("text", 256).alias("sha"),
            F.octet_length("text").alias("bytes"),
            F.xxhash64("text").alias("check"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    same = ["sha", "bytes", "check"]
    if keep == "smallest":
        best, candidate = F.min, F.struct(F.col("id").isNull(), "id", "row")
    else:
        best, candidate = F.max, F.struct(F.col("id").isNotNull(), "id", "row")
    runs = (
        digests.withColumn("run", F.spark_partition_id())
        .groupBy("run", *same)
        .agg(best(candidate).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    for _ in range(2):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *same)
            .agg(best("best").alias("best"), F.sum("n").alias("n"))
        )
    groups = saved(
        runs.groupBy(*same)
        .agg(best("best").alias("best"), F.sum("n").alias("n"))
        .select(*same, F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "n")
    )
    return digests.join(groups, same).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Of rows that repeat both id and text any one stays; see ``exact_duplicates``.
    """
    sha, kept_id, kept_sha = unused(docs, "sha", "kept_id", "kept_sha")
    kept = exact_duplicates(docs, id_col, text_col, keep).where("kept").select(
        F.col(id_col).alias(kept_id), F.col("text_sha256").alias(kept_sha)
    )
    digest = F.sha2(ascii_lower(F.col(text_col)), 256)
    stays = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(sha) == F.col(kept_sha))
    return docs.withColumn(sha, digest).join(kept, stays, "left_semi").dropDuplicates([id_col, sha]).drop(sha)
