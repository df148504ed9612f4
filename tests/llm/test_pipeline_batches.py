"""Batches of the last stage hold the texts that the stage before handed over."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.tokens import vocabulary_file

pipeline = pytest.importorskip("corpus_pipeline")


def test_texts_are_rebuilt_from_their_sequences(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = pipeline.source_mix(spark, docs, sf001).persist()
    tokenizer, texts = Tokenizer.from_file(vocabulary_file()), defaultdict(list)
    for row in mixed.select("doc_id", F.xxhash64("text").alias("hash"), "text").collect():
        texts[row.doc_id, row.hash].append(row.text)
    tokens = {key: tokenizer.encode(same[0], add_special_tokens=False).ids for key, same in texts.items()}
    rebuilt, places = defaultdict(lambda: defaultdict(list)), set()
    for row in pipeline.packing(spark, mixed, sf001).collect():
        ids = tokens[row.doc_id, row.text_hash][row.first_token : row.first_token + row.length]
        assert len(ids) == row.length <= 2048
        rebuilt[row.doc_id, row.text_hash][row.first_token].append(ids)
        places.add((row.width, row.batch, row.slot))
    assert rebuilt.keys() == texts.keys() and len(places) > len(texts) / 2
    for key, parts in rebuilt.items():
        assert {len(p) for p in parts.values()} == {len(texts[key])}
        assert tokenizer.decode([t for first in sorted(parts) for t in parts[first][0]], skip_special_tokens=False) == texts[key][0]
    mixed.unpersist()
