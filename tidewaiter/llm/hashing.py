"""Vectorized hashing of words and word n-grams, for use in Python workers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays take about 30x the size of the input text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 19
ROW_BYTES = 64


def text_chunks(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about `CHUNK_BYTES` each. Longer texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def map_texts(
    text: Column, func: Callable[[pa.Array], object], return_type: pa.DataType
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF. It must return one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts):
                yield pa.array(func(texts[chunk]), return_type)

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(text)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Words are delimited by ASCII whitespace."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, fold_case: bool) -> Self:
        """Tokenize and hash `texts`. `fold_case` lowercases A-Z only. Null texts have no words."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        joined = b" ".join([b"", *encoded, b" " * 8])
        joined = joined.lower() if fold_case else joined
        data = np.frombuffer(joined, np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(
            _hash_ranges(joined, starts, ends), data[starts], data[ends - 1], counts
        )


def ngrams(
    tokens: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's n-grams and the number of n-grams per text.

    A text with at least one but fewer than `n` tokens produces a single n-gram.
    """
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
    ends = np.cumsum(counts)
    starts = np.repeat(ends - counts, ngram_counts) + concat_ranges(ngram_counts)
    limits = np.repeat(ends, ngram_counts)
    hashes = np.full(len(starts), n, np.uint64)
    for offset in range(n):
        positions = starts + offset
        hashes = mix(
            hashes + tokens.take(positions, mode="clip") * (positions < limits)
        )
    return hashes, ngram_counts


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. `data` needs 8 bytes of padding after the last range."""
    lengths = ends - starts
    n_blocks = (lengths + 7) // 8
    block_idx = concat_ranges(n_blocks)
    offsets = np.repeat(starts, n_blocks) + 8 * block_idx
    excess_bytes = np.maximum(offsets + 8 - np.repeat(ends, n_blocks), 0).astype(
        np.uint64
    )
    values = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets] << (
        8 * excess_bytes
    )
    hashes = mix(mix(values) + block_idx.astype(np.uint64))
    return mix(
        np.add.reduceat(hashes, np.cumsum(n_blocks) - n_blocks)
        + lengths.astype(np.uint64)
    )


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
