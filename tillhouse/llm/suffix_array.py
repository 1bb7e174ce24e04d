"""Suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999), exact up to a given depth."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

_ROWS_PER_BATCH = 2**12


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of non-empty `data`, sorted by their first `depth` bytes (zero-padded).

    Only S-type suffixes (smaller than their successor) are sorted directly; they fill the tails of their first-byte
    buckets. L-type suffixes (larger than their successor) are placed by induced sorting: a left-to-right scan of
    the buckets reaches the successor first and inserts the suffix into the next free slot of its own bucket.
    """
    run_starts = find_run_starts(data)
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    s_type_suffixes = np.flatnonzero(
        np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))
    )
    s_type_suffixes = _sort_by_prefix(data, s_type_suffixes, depth)

    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    counts = np.bincount(data[s_type_suffixes], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bucket_offsets[1:] - counts, counts)] = s_type_suffixes

    next_free = bucket_offsets[:-1].copy()
    suffixes[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1
    previous_bytes = np.concatenate([[-1], data[:-1]], dtype=np.int16)
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        # Within a run of identical bytes, suffixes are induced into the bucket currently being scanned.
        frontier = suffixes[bucket_offsets[byte] : next_free[byte]]
        while len(frontier := frontier[previous_bytes[frontier] == byte] - 1):
            suffixes[next_free[byte] : next_free[byte] + len(frontier)] = frontier
            next_free[byte] += len(frontier)
        bucket = suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induced = bucket[previous_bytes[bucket] > byte] - 1
        counts = np.bincount(data[induced], minlength=256)
        suffixes[concat_ranges(next_free, counts)] = induced[
            np.argsort(data[induced], kind="stable")
        ]
        next_free += counts
    return suffixes


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at `depth` (0 for the first)."""
    num_words = depth // 8 + 1
    prefixes = _prefix_view(data, 8 * num_words)
    lengths = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _ROWS_PER_BATCH):
        prefix_words = prefixes[suffixes[start - 1 : start + _ROWS_PER_BATCH]].view(
            "<u8"
        )
        differences = prefix_words[num_words:] ^ prefix_words[:-num_words]
        # Set a sentinel bit in the last byte, which lies beyond `depth`, so every comparison finds a mismatch.
        differences[num_words - 1 :: num_words] |= 1 << 63
        mismatch_word = (differences != 0).reshape(-1, num_words).argmax(axis=1)
        diff_bits = differences[
            np.arange(0, len(differences), num_words) + mismatch_word
        ]
        lengths[start : start + _ROWS_PER_BATCH] = (
            8 * mismatch_word + np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
        )
    return np.minimum(lengths, depth)


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes.

    Duplicate prefixes are common and the most expensive to compare, so only the distinct prefixes are ranked.
    """
    prefixes = pa.py_buffer(_prefix_view(data, depth)[suffixes])
    encoded = pa.Array.from_buffers(
        pa.binary(depth), len(suffixes), [None, prefixes]
    ).dictionary_encode()
    ranks = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )
    return np.sort((ranks << 32) | suffixes) & (2**32 - 1)


def _prefix_view(data: np.ndarray, length: int) -> np.ndarray:
    return np.ndarray(len(data), f"V{length}", np.pad(data, (0, length)), strides=1)
