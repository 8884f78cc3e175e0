"""Training sequences that never cross documents.

A document's ids are cut into pieces whose lengths are powers of two: as many of the
full context as fit, then one for each binary digit of the rest, longest first. Every
piece is a sequence of its own, and ``bucket`` names its length, so a batch drawn from
one bucket needs no padding and no attention mask between documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import Encoder, read_tokenizer, slices, small_batches

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def binary_pieces(tokens: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document index, start and length of each piece; ``context`` is a power of two."""
    digits = 2 ** np.arange(context.bit_length() - 2, -1, -1)
    whole = tokens // context
    counts = np.column_stack([whole, (tokens[:, None] & digits) > 0]).astype(np.int64)
    kinds = np.tile(np.concatenate([[context], digits]), len(tokens))
    lengths = np.repeat(kinds, counts.ravel())
    doc = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    before = np.cumsum(lengths) - lengths
    first = np.cumsum(tokens) - tokens
    return doc, before - first[doc], lengths


def pack_documents(
    docs: DataFrame, tokenizer_path: str, context: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text).

    Columns: ``doc_id``; ``start``, the ids of its document before it; ``length``;
    ``ids``, little-endian unsigned 32-bit numbers; ``doc_tokens``, the document's ids
    with ``end_id``, which closes every document; ``bucket``, the sequence's length;
    ``sequence_id``; ``offset``, the piece's place in its sequence. A null or empty text
    has only its end. Repeated rows are packed once each; other columns are not read.
    """
    if context < 2 or context & (context - 1):
        raise ValueError("the context length must be a power of two")
    small_batches(docs)
    spec = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.texts(part.column("text"))
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                tokens = np.diff(ends) + 1
                doc, start, length = binary_pieces(tokens, context)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                blobs = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                ).cast(pa.binary())
                columns = [part.column("doc_id").take(pa.array(doc)), start, length, blobs, tokens[doc]]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(pack, PIECES).select(
        "*",
        F.col("length").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
