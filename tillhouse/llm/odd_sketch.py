"""Word shingling, MinHash sampling and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a sketch. Samples shared by two sets cancel out when their sketches are XORed, so
the remaining bits reflect only the differences, and the estimate becomes more precise as similarity increases.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    byte_lengths,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 256


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are deterministic across tasks."""

    def hash_words(words: pa.Array) -> np.ndarray:
        return pd.util.hash_array(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
        )

    return _build_shingle_sets(
        texts, shingle_words, hash_words, lambda prefix, word: mix64(prefix) + word
    )


def encode_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as small integer codes that are collision-free within `texts`."""
    return _build_shingle_sets(
        texts,
        shingle_words,
        lambda words: np.arange(1, len(words) + 1),
        lambda prefix, word: pd.factorize((prefix << 32) | word)[0],
    )


def _build_shingle_sets(
    texts: pa.Array,
    shingle_words: int,
    encode_words: Callable[[pa.Array], np.ndarray],
    extend_shingles: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Build each text's shingle set. Word codes are zero-padded, so a text shorter than a shingle yields one."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = byte_lengths(words) > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[offsets])
    words = words.dictionary_encode()
    codes = encode_words(words.dictionary)[words.indices.to_numpy()[is_word]]
    starts = lengths_to_offsets(word_counts + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, codes.dtype)
    padded[concat_ranges(starts[:-1], word_counts)] = codes
    shingles = padded
    for shift in range(1, shingle_words):
        shingles = extend_shingles(shingles[:-1], padded[shift:])
    ends = starts[:-1] + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a hash of (permutation index, minimum permuted value) for each set and permutation."""
    min_hashes = np.full((len(shingle_sets), NUM_PERMUTATIONS), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, shingle_sets, strict=True):
        keys = mix64(shingles).astype(np.uint32)[:, None] | 1
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (keys[start : start + _SHINGLES_PER_BATCH] * _MULTIPLIERS).min(axis=0),
                out=row,
            )
    return mix64((np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32) | min_hashes)


def compute_band_keys(
    samples: np.ndarray, threshold: float, false_negative_rate: float = 1e-6
) -> np.ndarray:
    """Hash samples into LSH band keys.

    Bands are sized so that two sets with similarity `threshold` share no key with probability at most
    `false_negative_rate`.
    """
    for band_size in range(5, 0, -1):
        n_bands = math.ceil(
            math.log(false_negative_rate)
            / math.log(max(1 - threshold**band_size, false_negative_rate))
        )
        if band_size * n_bands <= NUM_PERMUTATIONS:
            return (
                samples[:, : band_size * n_bands]
                .reshape(len(samples), n_bands, band_size)
                .sum(axis=2)
                .view(np.int64)
            )
    raise ValueError(
        f"{NUM_PERMUTATIONS} samples are too few for a similarity of {threshold}"
    )


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return each set's odd sketch: the parity of the sample count at each bit, packed into 64-bit words."""
    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + np.arange(len(samples))[
        :, None
    ] * SKETCH_BITS
    parities = (
        np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    )
    return np.packbits(parities.astype(bool)).view("<i8").reshape(-1, SKETCH_WORDS)


def pairwise_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance (popcount of the XOR) between every pair of sketches."""
    distances = np.zeros((len(sketches), len(sketches)), np.int16)
    for words in np.ascontiguousarray(sketches.T).view(np.uint64):
        distances += np.bitwise_count(words[:, None] ^ words)
    return distances


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    parity_bias = np.maximum(1 - 2 * np.asarray(distances) / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def max_sketch_distance(threshold: float, n_stddevs: float = 5) -> int:
    """Return the largest distance whose similarity estimate is within `n_stddevs` standard deviations of `threshold`."""
    load_factor = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
    collision_variance = (
        SKETCH_BITS
        * (math.exp(4 * load_factor) - 1 - 4 * load_factor)
        / (4 * NUM_PERMUTATIONS) ** 2
    )
    min_similarity = threshold - n_stddevs * math.sqrt(
        sampling_variance + collision_variance
    )
    return int(
        np.flatnonzero(
            estimate_similarity(np.arange(SKETCH_BITS + 1)) >= min_similarity
        )[-1]
    )
