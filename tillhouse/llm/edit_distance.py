"""Bit-parallel approximate string matching (Myers, JACM 1999), vectorised over many text windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

WORD_BITS = 64
_CODE_POINT_BITS = 21


class BitPatterns:
    """Non-empty patterns, each encoded as one bitmask per character that marks its positions in the pattern.

    Masks are uint64 if every pattern fits in a machine word, and arbitrary-precision Python integers otherwise.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        masks: dict[int, int] = defaultdict(int)
        for pattern_id, pattern in enumerate(patterns):
            for position, character in enumerate(pattern):
                masks[(pattern_id << _CODE_POINT_BITS) | ord(character)] |= (
                    1 << position
                )
        self.lengths = np.array([len(pattern) for pattern in patterns])
        dtype = np.uint64 if self.lengths.max() <= WORD_BITS else object
        self._keys = pd.Index(list(masks))
        self._masks = np.array([*masks.values(), 0], dtype)
        self._last_bits = np.array(
            [1 << (len(pattern) - 1) for pattern in patterns], dtype
        )

    def least_distances(
        self,
        pattern_ids: np.ndarray,
        points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance between each given pattern and any substring of its window in `points`."""
        order = np.argsort(starts - ends, kind="stable")
        pattern_ids, starts, widths = (
            pattern_ids[order],
            starts[order],
            (ends - starts)[order],
        )
        last_bit = self._last_bits[pattern_ids]
        all_bits = last_bit | (last_bit - 1)
        # Bit vectors of the distance matrix's current column: vp and vn mark vertical deltas of +1 and -1,
        # hp and hn the same for horizontal deltas, and d0 diagonal deltas of 0.
        vp, vn = all_bits, all_bits & 0
        distance = self.lengths[pattern_ids]
        min_distance = distance.copy()
        for column, n in enumerate(
            np.searchsorted(-widths, -np.arange(widths.max(initial=0))).tolist()
        ):
            match_mask = self._masks[
                self._keys.get_indexer(
                    (pattern_ids[:n] << _CODE_POINT_BITS) | points[starts[:n] + column]
                )
            ]
            vp, vn = vp[:n], vn[:n]
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            distance = (
                distance[:n] + ((hp & last_bit[:n]) != 0) - ((hn & last_bit[:n]) != 0)
            )
            np.minimum(min_distance[:n], distance, out=min_distance[:n])
            hp, hn = hp << 1, hn << 1
            vp = (hn | ~(d0 | hp)) & all_bits[:n]
            vn = hp & d0 & all_bits[:n]
        return min_distance[np.argsort(order)]
