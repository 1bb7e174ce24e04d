"""Hashed character n-gram features for the text classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    SPACE,
    normalize_texts,
    lengths_to_offsets,
    concat_ranges,
)

_CHARS_AT_ONCE = 2**18


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR matrix with one row per text.

    Row i's column indices (`buckets`) and `values` are stored in the range offsets[i]:offsets[i + 1].
    """

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseFeatures:
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseFeatures(
            lengths_to_offsets(lengths), self.buckets[indices], self.values[indices]
        )

    def columns(self, selected_buckets: np.ndarray, num_buckets: int) -> SparseFeatures:
        """Keep only `selected_buckets` of the `num_buckets` columns, reindexed from 0."""
        column_map = np.full(num_buckets, -1, np.int32)
        column_map[selected_buckets] = np.arange(len(selected_buckets))
        indices = np.flatnonzero(column_map[self.buckets] >= 0)
        return SparseFeatures(
            np.searchsorted(indices, self.offsets),
            column_map[self.buckets[indices]],
            self.values[indices],
        )

    def shares(self) -> SparseFeatures:
        """Normalise each row to sum to 1."""
        return SparseFeatures(
            self.offsets,
            self.buckets,
            self.values / self._per_entry(self._row_sums(self.values)),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per bucket."""
        return self._row_sums(weights[self.buckets] * self.values)

    def transposed_dot(self, row_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(
            self.buckets, self._per_entry(row_values) * self.values, num_buckets
        )

    def _per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values.astype(np.float32), np.diff(self.offsets))

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(entries, self.offsets[:-1][is_nonempty])
        return sums


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes character n-grams of the given `lengths` into 2^`bits` buckets.

    N-grams are taken from lower-cased words padded with a space at each end. Words consist of characters in the
    given major Unicode `categories`.
    """

    lengths: range
    bits: int
    categories: str

    def counted(self, texts: Sequence[str]) -> SparseFeatures:
        """Return the n-gram count per bucket for each text. Long texts are processed in chunks, not truncated."""
        code_points, offsets = normalize_texts(texts, self.categories)
        chunk_results = []
        pending_keys = np.zeros(0, np.int64)
        pending_counts = np.zeros(0, np.int64)
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            keys, counts = np.unique(
                self._keys(code_points, offsets, start), return_counts=True
            )
            # Texts can span chunks: merge pending counts into the first text, and carry the last text's counts forward.
            row_bounds = np.searchsorted(
                offsets, [start, start + _CHARS_AT_ONCE], "right"
            )
            first_row_end = np.searchsorted(keys, row_bounds[0] << self.bits)
            merged_keys, inverse = np.unique(
                np.concatenate([pending_keys, keys[:first_row_end]]),
                return_inverse=True,
            )
            merged_counts = np.bincount(
                inverse, np.concatenate([pending_counts, counts[:first_row_end]])
            )
            keys = np.concatenate([merged_keys, keys[first_row_end:]])
            counts = np.concatenate([merged_counts, counts[first_row_end:]])
            pending_start = np.searchsorted(keys, (row_bounds[1] - 1) << self.bits)
            pending_keys = keys[pending_start:]
            pending_counts = counts[pending_start:]
            keys = keys[:pending_start]
            lengths = np.diff(
                np.searchsorted(
                    keys, np.arange(row_bounds[0] - 1, row_bounds[1]) << self.bits
                )
            )
            chunk_results.append(
                (
                    lengths,
                    (keys & (2**self.bits - 1)).astype(np.int32),
                    counts[:pending_start].astype(np.float32),
                )
            )
        lengths, buckets, counts = map(np.concatenate, zip(*chunk_results, strict=True))
        return SparseFeatures(lengths_to_offsets(lengths), buckets, counts)

    def _keys(
        self, code_points: np.ndarray, offsets: np.ndarray, start: int
    ) -> np.ndarray:
        """Return a packed (row, bucket) key for each n-gram that begins in the chunk at `start`."""
        chunk = code_points[start : start + _CHARS_AT_ONCE + self.lengths[-1]].view(
            np.uint32
        )
        rows = np.repeat(
            np.arange(len(offsets) - 1) << self.bits,
            np.diff(offsets.clip(start, start + _CHARS_AT_ONCE)),
        )
        chunk = np.pad(chunk, (0, self.lengths[-1]), constant_values=SPACE)
        in_word = chunk != SPACE
        hashes, keys = np.zeros(len(rows), np.uint32), []
        for length in range(1, self.lengths[-1] + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + chunk[length - 1 :][: len(rows)]
            ) * 0x9E3779B1
            if length <= 2:
                is_valid = in_word[: len(rows)] | in_word[length - 1 :][: len(rows)]
            else:
                is_valid = is_valid & in_word[length - 2 :][: len(rows)]
            if length in self.lengths:
                keys.append((rows | (hashes >> (32 - self.bits)))[is_valid])
        return np.concatenate(keys)
