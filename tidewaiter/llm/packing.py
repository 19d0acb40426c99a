"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A 4,500-token document is split into pieces of 2048, 2048, 256, 128, 16 and 4 tokens. Each piece is
a separate training sequence, so there is no cross-document attention and no padding. Sequences are
bucketed by length, and each bucket is divided into batches with a fixed token count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewaiter.llm.hashing import text_chunks
from tidewaiter.llm.rows import (
    explode_copies,
    group_identical_rows,
    slice_count,
    with_exclusive_prefix_sum,
)
from tidewaiter.llm.tokenizer import Encoder
from tidewaiter.sinks.scratch import checkpoint

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lot": pa.struct(dict.fromkeys(["key", "first", "last"], pa.int64())),
        **dict.fromkeys(["start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
    }
)
# Low bits of a sequence id that hold its position in the bucket. The high bits hold the bucket.
POSITION_BITS = 48
BATCH_TOKENS = 1 << 19


def pack(docs: DataFrame, *, batch_tokens: int = BATCH_TOKENS, **options) -> DataFrame:
    """Pack documents into length-bucketed sequences of token `ids`, passing `options` to `decompose`.

    Token ids dominate checkpoint and shuffle size, so they are only widened to 32 bits at the end.
    """
    sequences = bucket_by_length(
        decompose(docs, narrow=True, **options), batch_tokens=batch_tokens
    )
    return sequences.withColumn(
        "ids", F.arrow_udf(_widen_token_ids, "binary")("ids", "length")
    )


def decompose(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    seed: int = 0,
    narrow: bool = False,
) -> DataFrame:
    """Tokenize rows of `doc_id` and `text`, append `end_id` and split the token ids into pieces.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens`, `ids` encoded as little-endian uint32,
    and `draw`, a random key per input row that distinguishes duplicates. With `narrow`, ids are
    encoded in 8 or 16 bits instead whenever all of a document's ids fit.

    Every token belongs to exactly one piece; texts are never truncated. A null or empty text yields
    only `end_id`. Rows with null or duplicate ids are all packed, but identical rows are tokenized
    only once. Empty input produces no pieces. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = Encoder(tokenizer_file)
    end_token = np.array([end_id], np.uint32)

    def split_document(
        doc_id: int | None, copy_range: dict, text: str | None
    ) -> Iterator[tuple]:
        tokens = np.concatenate([encoder.encode(text or ""), end_token])
        width = np.min_scalar_type(tokens.max()).itemsize if narrow else 4
        ids = tokens.astype(f"<u{width}", copy=False).tobytes()
        start = 0
        total = len(tokens)
        for length in binary_lengths(total, max_length):
            yield doc_id, copy_range, start, length, total, ids[
                width * start : width * (start + length)
            ]
            start += length

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                rows = zip(*batch[chunk].to_pydict().values())
                pieces = [piece for row in rows for piece in split_document(*row)]
                yield pa.record_batch(
                    [list(column) for column in zip(*pieces)], schema=PIECES_SCHEMA
                )

    grouped = group_identical_rows(docs.select(F.col("doc_id").cast("long"), "text"))
    pieces = grouped.select("doc.doc_id", "lot", "doc.text").mapInArrow(
        decompose_batches, from_arrow_schema(PIECES_SCHEMA)
    )
    return explode_copies(pieces, f"pack {seed}").select(
        "doc_id", "draw", *PIECES_SCHEMA.names[2:]
    )


def binary_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return piece lengths, longest first: full pieces, then one per set bit of the remainder."""
    num_full, remainder = divmod(num_tokens, max_length)
    powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
    return [max_length] * num_full + [power for power in powers if remainder & power]


def bucket_by_length(
    pieces: DataFrame, *, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Bucket pieces by length, one sequence per piece, in a deterministic pseudorandom order.

    Adds `bucket`, the log2 of the length; `sequence_id`, consecutive within a bucket; `offset`,
    always 0; and `batch`, numbered from 0 within a bucket. Every batch except the last in a bucket
    holds `batch_tokens` tokens, provided that is a multiple of the longest length.
    """
    keyed = checkpoint(pieces).withColumn("order", F.xxhash64("draw", "start"))
    slice_id = F.shiftright("order", 64 - slice_count(pieces).bit_length())
    ordered = with_exclusive_prefix_sum(
        keyed, F.lit(1), ["length"], ["order", "draw", "start"], slice_id
    )
    bucket = F.bit_count(F.col("length") - 1)
    return ordered.select(
        *(name for name in pieces.columns if name != "draw"),
        (F.shiftleft(bucket.cast("long"), POSITION_BITS) + F.col("before")).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
        F.expr(f"before * length div {batch_tokens:d}").alias("batch"),
    )


def _widen_token_ids(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    pieces = zip(ids.to_pylist(), lengths.to_pylist())
    token_arrays = (
        np.frombuffer(buffer, f"<u{len(buffer) // length}") for buffer, length in pieces
    )
    return pa.array(
        [tokens.astype("<u4").tobytes() for tokens in token_arrays], pa.binary()
    )
