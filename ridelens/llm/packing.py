"""Packing texts into batches of bounded size with as little padding as possible."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import WORD
from ridelens.session import checkpointed as saved

#: Parts of a bucket that are numbered separately.
SLICES = 256


def bucket_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The widths of at most ``buckets`` buckets for which padding is least.

    ``lengths`` are distinct and ascending, ``counts`` say how often each
    occurs.  Every sequence is padded to the width of its bucket, which is
    always one of the lengths.
    """
    if not len(lengths):
        return []
    rows, tokens = np.r_[0, np.cumsum(counts)].astype(float), np.r_[0, np.cumsum(lengths * counts)].astype(float)
    # padding[i, j]: of one bucket holding lengths i to j
    padding = lengths * (rows[1:] - rows[:-1, None]) - (tokens[1:] - tokens[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    least, cuts = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.r_[np.inf, least[:-1]][:, None] + padding
        cut = np.where(total.min(0) < least, total.argmin(0), 0)
        cuts.append(cut)
        least = np.minimum(least, total.min(0))
    widths, end = [], len(lengths) - 1
    for cut in [*reversed(cuts), None]:
        if cut is None or cut[end]:
            widths.append(int(lengths[end]))
            end = end if cut is None else cut[end] - 1
    return widths[::-1]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str | None = "text",
    length_col: str | None = None,
    max_length: int = 2048,
    buckets: int = 12,
    batch_tokens: int = 16384,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cut texts into sequences and gather those of similar length into batches.

    Returns the rows of the packed corpus, one per sequence: the id,
    ``first_token``, ``length``, ``width`` (its padded length), ``batch`` (numbered
    per width) and ``slot`` (its place in the batch), and the columns named in ``keep``.  No batch holds more than
    ``batch_tokens`` tokens, padding included, and only the last of each width
    may be smaller than it could be.

    Lengths come from ``length_col``, such as the token counts of ``count_tokens``;
    the table then needs no texts, and ``text_col`` may be None.  Without lengths,
    words are counted, which are fewer than a tokenizer's tokens.  Longer
    texts than ``max_length`` become several sequences, all but the last full, so
    nothing is lost.  The widths are the best possible for the lengths of the
    whole table, whose histogram has ``max_length`` rows at most.

    A text without words, null included, keeps one row of length 0 with null
    width, batch and slot.  Repeated rows and null ids are packed row by row.
    All other columns are ignored.  Reruns agree.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError("max_length must be positive and no more than batch_tokens")
    if not (text_col or length_col):
        raise ValueError("either text_col or length_col is needed")
    text = F.coalesce(F.col(text_col), F.lit("")) if text_col else F.lit("")
    length = F.coalesce(F.col(length_col), F.lit(0)) if length_col else F.regexp_count(text, F.lit(WORD))
    kept = F.struct(*keep) if keep else F.lit(None).cast("int")
    order = F.xxhash64(F.lit(seed), F.col(id_col), text, length, *keep)
    whole = docs.select(F.col(id_col).alias("id"), length.cast("long").alias("all"), order.alias("doc_order"), kept.alias("kept"))
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.col("all") - 1, F.lit(0)), F.lit(max_length)))
    sequences = saved(
        whole.withColumn("first_token", first).select(
            "id",
            "first_token",
            F.least(F.col("all") - F.col("first_token"), F.lit(max_length)).alias("length"),
            F.xxhash64("doc_order", "first_token").alias("order"),
            "kept",
        )
    )
    histogram = sequences.where("length > 0").groupBy("length").count().toPandas().sort_values("length")
    widths = bucket_widths(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    fits = F.array(*(F.lit(w) for w in widths)) if widths else F.array().cast("array<int>")
    placed = sequences.withColumn("width", F.get(F.filter(fits, lambda w: w >= F.col("length")), F.lit(0)))
    packed = placed.where("length > 0").withColumn("slice", F.pmod("order", F.lit(SLICES)))

    slices = packed.groupBy("width", "slice").count()
    ahead = F.sum("count").over(Window.partitionBy("width").orderBy("slice")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("width", "slice").orderBy("order", "id", "first_token", "length"))
    per_batch = F.floor(F.lit(batch_tokens) / F.col("width"))
    numbered = (
        packed.withColumn("number", number)
        .join(slices.select("width", "slice", ahead.alias("ahead")), ["width", "slice"])
        .withColumn("number", F.col("ahead") + F.col("number") - 1)
        .withColumn("batch", F.floor(F.col("number") / per_batch))
        .withColumn("slot", (F.col("number") % per_batch).cast("int"))
    )
    empty = placed.where("length <= 0").select("*", F.lit(None).cast("long").alias("batch"), F.lit(None).cast("int").alias("slot"))
    columns = ["id", "first_token", "length", "width", "batch", "slot", *(F.col("kept")[c].alias(c) for c in keep)]
    without = empty.withColumn("width", F.lit(None).cast("int")).select(columns)
    return numbered.select(columns).union(without).withColumnRenamed("id", id_col)
