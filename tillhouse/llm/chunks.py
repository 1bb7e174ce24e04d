"""Cached tokenisation: split texts at boundaries that no token can cross, and cache each chunk's token ids."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    mix64,
)

_KEY_BYTES = 24
_SLOT_BITS = 22
_MEMORY_CHUNKS = 3 * 2**19
_MEMORY_IDS = 2**23
_MULTIPLIERS = mix64(np.arange(1, 5, dtype=np.uint64)) | 1
# Row n is the bitmask that keeps the first n bytes of a cache key.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, 32, -1, np.uint8) * 255).view(np.uint64)


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pair_cuts(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up `table[a, b]` for each pair of adjacent bytes a and b."""
    return table.ravel().take(
        (data[:-1].astype(np.uint16) << 8) | data[1:], mode="clip"
    )


class ChunkEncoder:
    """Tokenises UTF-8 texts by splitting them into chunks and caching the token ids that `encode` returns.

    `find_boundaries` takes bytes and flags the adjacent pairs that may be split. `encode` takes chunks as a binary
    array and returns their token ids and offsets. The cache is direct-mapped: a short chunk hashes to a single slot
    and is compared on all its bytes. The whole cache is cleared when it is full.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        self._cuts, self._encode = find_boundaries, encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        spans = self._spans(data, chunk_offsets)
        counts = spans & (2**32 - 1)
        id_offsets = lengths_to_offsets(counts)
        id_indices = np.repeat((spans >> 32) - id_offsets[:-1], counts)
        id_indices += np.arange(len(id_indices))
        return build_list_array(
            self._ids.take(id_indices),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each chunk's span of cached token ids, packed as start * 2^32 + count, encoding any cache misses."""
        if self._n_entries > _MEMORY_CHUNKS or self._n_ids > _MEMORY_IDS:
            self._forget()
        lengths = np.diff(offsets)
        # Byte 255 never occurs in UTF-8, so adding one frees up 0 as the key terminator.
        windows = np.ndarray(len(data), "V32", np.pad(data + 1, (0, 32)), strides=1)
        keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 4)
        keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
        slots = ((keys @ _MULTIPLIERS) >> (64 - _SLOT_BITS)).view(np.int64)

        diff0, diff1, diff2, spans = (
            (self._entries.take(self._slots.take(slots), axis=0) ^ keys)
            .view(np.int64)
            .T
        )
        misses = np.flatnonzero(
            ((diff0 | diff1 | diff2) != 0) | (lengths >= _KEY_BYTES)
        )
        if len(misses):
            uncached = (
                build_binary_array(data, offsets).take(misses).dictionary_encode()
            )
            dict_indices = uncached.indices.to_numpy()
            source_rows = np.empty(len(uncached.dictionary), np.int64)
            source_rows[dict_indices] = misses
            spans[misses] = self._remember(
                uncached.dictionary, keys.take(source_rows, axis=0), slots[source_rows]
            )[dict_indices]
        return spans

    def _remember(
        self, chunks: pa.Array, entries: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Encode distinct chunks, fill in their entries and insert them into the cache. Returns their spans."""
        ids, offsets = self._encode(chunks)
        entries[:, 3] = spans = ((self._n_ids + offsets[:-1]) << 32) | np.diff(offsets)
        self._slots[slots] = self._n_entries + np.arange(len(chunks))
        self._entries = _written(self._entries, self._n_entries, entries)
        self._ids = _written(self._ids, self._n_ids, ids)
        self._n_entries, self._n_ids = self._n_entries + len(chunks), self._n_ids + len(
            ids
        )
        return spans

    def _forget(self) -> None:
        """Clear the cache. An entry is three 64-bit key words and a span; entry 0 is a sentinel that never matches."""
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._entries, self._n_entries = np.zeros((2 * _MEMORY_CHUNKS, 4), np.uint64), 1
        self._ids, self._n_ids = np.zeros(2 * _MEMORY_IDS, np.int32), 0


def _written(buffer: np.ndarray, start: int, rows: np.ndarray) -> np.ndarray:
    """Write `rows` to `buffer` at `start` and return it, reallocating to twice the required size if they don't fit."""
    if start + len(rows) > len(buffer):
        resized = np.empty((2 * (start + len(rows)), *buffer.shape[1:]), buffer.dtype)
        resized[:start] = buffer[:start]
        buffer = resized
    buffer[start : start + len(rows)] = rows
    return buffer
