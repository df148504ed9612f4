"""The operators applied to the tables of one folder: ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.exact import exact_duplicates
from ridelens.llm.html import extract_text
from ridelens.llm.licenses import scan_licences
from ridelens.llm.lines import drop_repeated_lines
from ridelens.llm.mixing import mix_sources
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality import judge_quality, train_quality_model
from ridelens.llm.sequences import pack_pieces, token_pieces
from ridelens.llm.simhash import near_duplicates
from ridelens.llm.tokens import count_tokens, vocabulary_file
from ridelens.llm.warc import assemble_captures, read_records, write_archive
from ridelens.sources.storage import new_version_name, output_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, folder, "documents"), vocabulary_file(), limit=512)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the newest, with the largest id, stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most 3 bits."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 2,048 tokens in batches of 16,384 tokens, padding included."""
    counts = count_tokens(_table(spark, folder, "documents"), vocabulary_file())
    return pack_documents(counts, text_col=None, length_col="n_tokens")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each ended by token 1, in as few sequences of 4,096 tokens as possible; the tokens show as a checksum."""
    pieces = token_pieces(_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), capacity=4096, end_id=1)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity=4096)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 3, 1, 2 in turn."""
    return mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by limits and a model learned from ``labels``."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, train_quality_model(docs, _table(spark, folder, "labels")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licences(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a web archive under the output folder, and list its captures as read back."""
    path = f"{output_root(spark)}/page_archive/{new_version_name()}"
    pages = _table(spark, folder, "pages")
    write_archive(pages, path)
    response = F.col("response")
    metadata = F.col("metadata")
    page_id = lambda urn: F.regexp_extract(urn, r":(-?\d+)>$", 1).cast(pages.schema["page_id"].dataType)
    revisit = response["type"] == "revisit"
    return assemble_captures(read_records(spark, path, payloads=False)).select(
        page_id(F.col("record_id")).alias("page_id"),
        F.when(revisit, response["http_length"]).otherwise(response["payload_bytes"]).alias("payload_bytes"),
        F.when(revisit, F.substring_index(response["payload_digest"], ":", -1)).otherwise(response["payload_sha256"]).alias("payload_digest"),
        response["type"].alias("record_type"),
        page_id(response["refers_to"]).alias("refers_to"),
        F.col("request.target_uri").alias("url"),
        metadata["payload_bytes"].alias("metadata_bytes"),
    )


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that earlier ones repeat, at a similarity of 0.8 of their 5-word runs, and what was removed."""
    return drop_repeated_lines(_table(spark, folder, "documents"), shingle=5, similarity=0.8, report=True)
