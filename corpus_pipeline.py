"""From raw documents to training batches, stage by stage.

Each stage takes the session, the documents that the stage before kept and
the folder of the input tables.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.exact import drop_exact_duplicates
from ridelens.llm.mixing import mix_sources, take_mixture
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality import drop_low_quality, train_quality_model
from ridelens.llm.simhash import drop_near_duplicates
from ridelens.llm.tokens import count_tokens, vocabulary_file
from ridelens.sources.storage import new_version_name, output_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the limits or that the model learned from ``labels`` rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return drop_low_quality(docs, train_quality_model(docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document, with the largest id, of each group of equal texts."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 3 bits."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source fills its target."""
    mixture = take_mixture(docs, mix_sources(docs))
    return mixture.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2,048 tokens in batches of similar length.

    The mixture may hold several pieces of a document: ``text_hash``, the XXH64 of
    the text, tells which of them a sequence belongs to.
    """
    counts = count_tokens(docs.withColumn("text_hash", F.xxhash64("text")), vocabulary_file(), keep=["text_hash"])
    return pack_documents(counts, text_col=None, length_col="n_tokens", keep=["text_hash"])


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next stage."""
    folder = f"{output_root(spark)}/corpus_pipeline/{new_version_name()}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
