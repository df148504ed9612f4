"""Token counts of whole texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices
from ridelens.llm.wordwise import encoder

#: A word character before a blank or line feed: byte-level tokenizers always start a new token there.
_BOUNDARY = re.compile(r"\w(?=[ \n])")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def can_split(spec: str) -> bool:
    """Whether texts may be cut before white space without changing their number of tokens.

    True for byte-level tokenizers that split words by pattern, change no
    text beforehand and have no special string that contains or absorbs
    white space.
    """
    parts = json.loads(spec)
    before = parts.get("pre_tokenizer") or {}
    return (
        before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not parts.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts.get("added_tokens", []))
    )


def pieces(text: str, size: int) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose token counts add up to that of the whole."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size - 1)
        if not cut:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def batches(texts: list[str], piece_chars: int | None, batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of the texts, with the index of each one's text, in batches of about ``batch_bytes`` in UTF-8."""
    rows, batch, filled = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text, piece_chars) if piece_chars else [text]:
            rows.append(row)
            batch.append(piece)
            filled += len(piece) if piece.isascii() else len(piece.encode(errors="surrogatepass"))
            if filled >= batch_bytes:
                yield rows, batch
                rows, batch, filled = [], [], 0
    if batch:
        yield rows, batch


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
    piece_chars: int = 1 << 15,
    batch_bytes: int = 1 << 18,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Number of tokens of every text, without begin, end or padding tokens.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    ``over_limit`` (more than ``limit`` tokens) and the columns named in ``keep``.  Only the counts leave the
    tokenizer.  Texts are encoded in batches of about ``batch_bytes``; those
    longer than ``piece_chars`` are cut where the tokenizer starts a new token
    anyway, so one long text costs no more memory than a short one.  Where the
    tokenizer allows it, the tokens of repeated words are remembered.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, read on
    the driver and sent to the executors.  A null or empty text has no tokens.
    Null or repeated ids are kept row by row; all other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    piece = piece_chars if can_split(spec.value) or encoder(spec.value).wordwise else None

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = encoder(spec.value).counts
        for part in slices(parts):
            totals = np.zeros(part.num_rows, dtype=np.int64)
            for rows, batch in batches(part.column(1).to_pylist(), piece, batch_bytes):
                np.add.at(totals, rows, counts(batch))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(totals), part.column(3)], ["id", "n_bytes", "n", "kept"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.struct(*keep) if keep else F.lit(None).cast("int")
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), kept.alias("kept")
    )
    kind, kept_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "kept"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n long, kept {kept_kind}").select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.col("n").alias("n_tokens"),
        (F.col("n") > limit).alias("over_limit"),
        *(F.col("kept")[c].alias(c) for c in keep),
    )
