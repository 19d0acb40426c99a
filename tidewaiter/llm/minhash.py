"""Shingling, circulant MinHash sketches and exact intersection sizes, for use in Python workers."""

import math
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidewaiter.llm.hashing import Words, distinct, mix, ngrams

# Domain size of the two permutations. Shingle hashes are reduced modulo this only for sketching.
UNIVERSE_SIZE = 1 << 20
SHINGLE_BATCH_SIZE = 1024

SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, ignoring ASCII case."""
    words = Words.of(texts, fold_case=True)
    hashes, counts = ngrams(words.hashes, words.counts, shingle_words)
    return [distinct(shingles) for shingles in np.split(hashes, np.cumsum(counts)[:-1])]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2021), which derives a full signature from two permutations.

    The first permutation removes any structure in a set. Coordinate k is the set's minimum under
    the second permutation, circularly shifted by k positions. An element's shifts are therefore
    contiguous in memory, and a signature costs one short read per shingle.

    Uses the fewest LSH bands such that two sets with the given `similarity` share no band with
    probability at most `miss_rate`.
    """

    def __init__(self, similarity: float, band_width: int, miss_rate: float, seed: int):
        band_miss_rate = 1 - similarity**band_width
        self.bands = (
            math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
        )
        self.coordinates = self.bands * band_width
        self.seed = seed

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        return tuple(rng.permutation(UNIVERSE_SIZE).astype(np.uint32) for _ in range(2))

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Row i holds the second permutation at indices i - `coordinates` through i - 1."""
        permutation = self.permutations[1]
        wrapped = np.concatenate([permutation[-self.coordinates :], permutation])
        return sliding_window_view(wrapped, self.coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.permutations[0][shingles % UNIVERSE_SIZE]
        min_hashes = np.full(self.coordinates, UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
            batch = positions[start : start + SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, self._shifts[batch].min(axis=0), out=min_hashes)
        return min_hashes[::-1]

    def sketches(self, sets: list[np.ndarray]) -> list[tuple]:
        """Return each set's size, 128-bit fingerprint (None if empty) and LSH band keys."""
        banded = np.stack([self.signature(s) for s in sets]).reshape(
            len(sets), self.bands, -1
        )
        band_keys = mix(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinate in np.moveaxis(banded, 2, 0):
            band_keys = mix(band_keys + coordinate)
        return [
            (len(s), blake2b(s, digest_size=16).digest() if len(s) else None, bands)
            for s, bands in zip(sets, band_keys.view(np.int64))
        ]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes.

    Multiplies an incidence matrix by its transpose, using only shingles found in multiple sets.
    """
    sizes = [len(s) for s in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.zeros(len(shingles), bool)
    is_duplicate[1:] = np.diff(shingles[order]) == 0
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    ends = np.flatnonzero(np.diff(columns // SHINGLE_BATCH_SIZE)) + 1
    for rows, cols in zip(
        np.split(set_ids, ends), np.split(columns % SHINGLE_BATCH_SIZE, ends)
    ):
        incidence = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
