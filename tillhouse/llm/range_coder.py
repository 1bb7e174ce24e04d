"""An adaptive context-mixing range coder for blocks of token ids.

An id's probability is a weighted sum of three predictions: its frequency so far (order 0), the id that last followed
the same one-id context (order 1), and the id that last followed the same two-id context (order 2). The weights adapt
to the hit rate of earlier predictions in the same state. The model is reset for each block, so blocks decode
independently.

A block is split into equal-length lanes. Each lane has its own coder, and all lanes share one model and advance in
lockstep, vectorised with NumPy. All arithmetic is integer, so the output is deterministic across machines.

Block format (little-endian): a header of four 32-bit integers (CRC-32 of the rest of the block, id count, vocabulary
size, CRC-32 of the ids), a 16-bit word count per lane, then each lane's 32-bit words.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

MAX_IDS_PER_BLOCK = 2**21

_IDS_PER_LANE = 512
_MAX_VOCABULARY_SIZE = 2**19
_SLOT_BITS = 16
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# The range stays between 2^30 and 2^62. When it drops below 2^30, the coder renormalises and emits a 32-bit word.
_LOW_BITS, _WORD_BITS = 30, 32
# The order-0 frequency table is rebuilt before each frequency step; the weights are updated after each weight step.
_FREQUENCY_UPDATE_STEPS = (0, 1, 4, 16, 96)
_WEIGHT_UPDATE_STEPS = frozenset([*range(8), *range(8, _IDS_PER_LANE, 7)])
# Context state: the previous prediction in this context was a miss or a hit, or the context is new.
_FAILED, _CAME_TRUE, _NEW = range(3)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of non-negative ids serialised as little-endian 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode between 1 and MAX_IDS_PER_BLOCK token ids, each less than `vocab_size`."""
    if not (0 <= ids.min() and ids.max() < vocab_size <= _MAX_VOCABULARY_SIZE):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {_MAX_VOCABULARY_SIZE}"
        )
    n_steps, n_lanes = _get_block_shape(len(ids))
    ids_by_step = _blocked_transpose(
        np.pad(
            ids.astype(np.int32, copy=False), (0, n_steps * n_lanes - len(ids))
        ).reshape(n_lanes, n_steps)
    )
    model = _ProbabilityModel(ids_by_step, vocab_size)
    encoder = _RangeEncoder(n_steps, n_lanes)
    for step in range(n_steps):
        model.predict(step)
        encoder.narrow(*model.learn(step))
    body = struct.pack("<3I", len(ids), vocab_size, ids_crc32(ids)) + encoder.finish()
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ValueError on a checksum mismatch."""
    if len(block) < 16 or block[:4] != struct.pack("<I", zlib.crc32(block[4:])):
        raise ValueError(
            "a block of token ids is damaged: its bytes don't match their checksum"
        )
    n_ids, vocab_size, checksum = struct.unpack("<3I", block[4:16])
    ids_by_step = np.empty(_get_block_shape(n_ids), np.int32)
    model = _ProbabilityModel(ids_by_step, vocab_size)
    decoder = _RangeDecoder(block[16:], ids_by_step.shape[1])
    for step in range(len(ids_by_step)):
        model.predict(step)
        ids_by_step[step] = model.identify(decoder.targets())
        decoder.narrow(*model.learn(step))
    ids = _blocked_transpose(ids_by_step).ravel()[:n_ids]
    if ids_crc32(ids) != checksum:
        raise ValueError(
            "a block of token ids is damaged: its ids don't match their checksum"
        )
    return ids


class _ProbabilityModel:
    """Adaptive model of each lane's next id, conditioned on the preceding rows of `ids_by_step`.

    Order 0 assigns each id, in id order, a cumulative frequency interval out of 2^20. Mixing scales these intervals
    by the order-0 weight, then widens the intervals of the ids predicted by orders 1 and 2 by their weights. Two-row
    arrays hold order 1 in the first row and order 2 in the second. Conditions are bitmasks of all ones or all zeros.
    """

    def __init__(self, ids_by_step: np.ndarray, vocab_size: int) -> None:
        self._by_step = ids_by_step
        self._counts = np.zeros(vocab_size, np.int64)
        self._counted = 0
        # One context hash table per order. Each entry packs hash check bits, the context state, and the interval
        # start of the id that last followed the context.
        self._contexts = np.zeros(2 << _SLOT_BITS, np.int32)
        self._hashes = np.zeros((2, ids_by_step.shape[1]), np.int32)
        # For each pair of context states: the hit counts (neither, order 1 only, order 2 only, both) and the
        # resulting mixing weights for orders 1, 2 and 0.
        self._outcomes = np.tile([2, 0, 0, 0], (9, 1))
        self._weights = np.tile(np.int16([0, 0, 1 << _WEIGHT_BITS, 0]), (9, 1))

    def predict(self, step: int) -> None:
        if step in _FREQUENCY_UPDATE_STEPS:
            self._recount(step)
        slots = self._hashes.view(np.uint32) >> (32 - _SLOT_BITS)
        slots[1] += 1 << _SLOT_BITS
        self._slots, self._checks = slots.ravel().astype(np.intp), self._hashes << (
            _FREQUENCY_BITS + 2
        )
        entries = self._contexts.take(self._slots).reshape(slots.shape) ^ self._checks
        entries = np.minimum(entries.view(np.uint32), _NEW << _FREQUENCY_BITS).view(
            np.int32
        )
        context_states, self._predicted = entries >> _FREQUENCY_BITS, entries & (
            (1 << _FREQUENCY_BITS) - 1
        )
        self._states = 3 * context_states[0] + context_states[1]
        weights = (
            self._weights.take(self._states, axis=0).T[:3].astype(np.int32, order="C")
        )
        self._widenings, self._stretch = weights[:2] << _FREQUENCY_BITS, weights[2]

    def identify(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose mixed interval contains each lane's target."""
        predicted_starts = self._predicted * self._stretch
        order2_is_lower = (self._predicted[1] - self._predicted[0]) >> 31
        predicted_starts[0] += self._widenings[1] & order2_is_lower
        predicted_starts[1] += self._widenings[0] & ~order2_is_lower
        offsets = np.minimum(
            np.maximum(targets, predicted_starts) - predicted_starts, self._widenings
        )
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._intervals[:, 1])
        return self._id_at.take(
            (targets - offsets[0] - offsets[1]).view(np.uint32)
            // self._stretch.view(np.uint32)
        )

    def learn(self, step: int) -> np.ndarray:
        """Update the model with a step's ids, and return their mixed interval starts and widths before the update."""
        ids = self._by_step[step]
        base_intervals = np.ascontiguousarray(self._intervals.take(ids, axis=0).T)
        hit_mask = ((self._predicted ^ base_intervals[0]) - 1) >> 31
        start_offsets = self._widenings & ((self._predicted - base_intervals[0]) >> 31)
        extra_widths = self._widenings & hit_mask
        mixed_intervals = base_intervals * self._stretch
        mixed_intervals[0] += start_offsets[0] + start_offsets[1]
        mixed_intervals[1] += extra_widths[0] + extra_widths[1]

        if step in _WEIGHT_UPDATE_STEPS:
            self._reweigh(4 * self._states - hit_mask[0] - 2 * hit_mask[1])
        # When several lanes write to the same context slot, the last write wins.
        self._contexts[self._slots] = (
            self._checks
            | (hit_mask & (_CAME_TRUE << _FREQUENCY_BITS))
            | base_intervals[0]
        ).ravel()
        np.multiply(self._hashes[0] + ids, 0x2C1B3C6D, out=self._hashes[1])
        np.multiply(ids, 0x61C88647, out=self._hashes[0])
        return mixed_intervals.astype(np.int64)

    def _reweigh(self, outcomes: np.ndarray) -> None:
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            self._outcomes.shape
        )
        _, order1_only, order2_only, both = (
            self._outcomes.T << _WEIGHT_BITS
        ) // self._outcomes.sum(axis=1)
        self._weights.T[:3] = (
            order1_only,
            order2_only + both,
            (1 << _WEIGHT_BITS) - order1_only - order2_only - both,
        )

    def _recount(self, step: int) -> None:
        """Rebuild the order-0 intervals from the counts so far, spreading the mass for unseen ids evenly over all ids.

        The context tables are cleared because their entries refer to the old intervals.
        """
        self._counts += np.bincount(
            self._by_step[self._counted : step].ravel(), minlength=len(self._counts)
        )
        scale = 1 << _FREQUENCY_BITS
        total = int(self._counts.sum())
        n_singletons = np.count_nonzero(self._counts == 1)
        min_width = max(
            1,
            scale
            * (n_singletons + 1)
            // (total + n_singletons + 1)
            // len(self._counts),
        )
        widths = min_width + self._counts * (
            scale - min_width * len(self._counts)
        ) // max(total, 1)
        self._intervals = np.stack(
            [lengths_to_offsets(widths)[:-1], widths], axis=1, dtype=np.int32
        )
        self._contexts[:] = _NEW << _FREQUENCY_BITS
        self._counted, self._id_at = step, None


class _RangeEncoder:
    """Vectorised range encoder with independent state for each lane."""

    def __init__(self, n_steps: int, n_lanes: int) -> None:
        self._low = np.zeros(n_lanes, np.int64)
        self._range = np.full(n_lanes, 1 << (_LOW_BITS + _WORD_BITS))
        # Row i holds word i of every lane, since lanes emit words at roughly the same rate.
        self._words = np.zeros((n_steps + 1, n_lanes), np.int64)
        self._cursor = np.arange(n_lanes)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._range >>= _TOTAL_BITS
        self._low += self._range * start
        self._range *= width
        renorm_mask = (self._range - (1 << _LOW_BITS)) >> 63
        self._words.ravel()[self._cursor] = self._low >> _LOW_BITS
        self._cursor += renorm_mask & len(self._cursor)
        self._low &= ~(renorm_mask << _LOW_BITS)
        self._low <<= (shift := renorm_mask & _WORD_BITS)
        self._range <<= shift

    def finish(self) -> bytes:
        """Flush each lane with a final word inside its range, propagate carries, and return the encoded bytes."""
        self._words.put(self._cursor, -(-self._low >> _LOW_BITS))
        word_counts = self._cursor // len(self._cursor) + 1
        words = self._words[: word_counts.max()]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> _WORD_BITS
        words_by_lane = _blocked_transpose(words.astype("<u4"))
        return (
            word_counts.astype("<u2").tobytes()
            + words_by_lane[np.arange(len(words)) < word_counts[:, None]].tobytes()
        )


class _RangeDecoder:
    """Vectorised range decoder with independent state for each lane."""

    def __init__(self, payload: bytes, n_lanes: int) -> None:
        offsets = lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes))
        # The decoder reads one word ahead, so pad each lane with a trailing zero word.
        words = np.insert(np.frombuffer(payload[2 * n_lanes :], "<u4"), offsets[1:], 0)
        self._cursor = offsets[:-1] + np.arange(n_lanes)
        self._refills = (words[:-1] << _LOW_BITS) | (
            words[1:] >> (_WORD_BITS - _LOW_BITS)
        )
        self._code = (
            words[self._cursor].astype(np.int64) << _LOW_BITS
        ) | self._refills[self._cursor]
        self._range = np.full(n_lanes, 1 << (_LOW_BITS + _WORD_BITS))

    def targets(self) -> np.ndarray:
        self._range >>= _TOTAL_BITS
        return (self._code.view(np.uint64) // self._range.view(np.uint64)).astype(
            np.int32
        )

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._range * start
        self._range *= width
        renorm_mask = (self._range - (1 << _LOW_BITS)) >> 63
        self._cursor -= renorm_mask
        self._code <<= (shift := renorm_mask & _WORD_BITS)
        self._code |= self._refills.take(self._cursor) & renorm_mask
        self._range <<= shift


def _get_block_shape(n_ids: int) -> tuple[int, int]:
    """Return the (steps, lanes) shape of a block of `n_ids` ids."""
    return min(n_ids, _IDS_PER_LANE), math.ceil(n_ids / _IDS_PER_LANE)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy of `matrix`, copying in blocks that fit the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        transposed[:, start : start + 64] = matrix[start : start + 64].T
    return transposed
