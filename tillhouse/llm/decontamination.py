"""Benchmark decontamination by approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece unchanged.
An Aho-Corasick automaton finds exact hits of all pieces, and bit-parallel edit distance verifies the surrounding text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    as_text,
    byte_lengths,
    normalize_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tillhouse.llm.edit_distance import WORD_BITS, BitPatterns
from tillhouse.llm.tables import temp_column_name, sanitize_text
from tillhouse.session import materialize

_MATCHES_SCHEMA = "doc_id BIGINT, item_id BIGINT, distance BIGINT"
_SCAN_CHARS = 2**21
_WINDOWS_PER_BATCH = 2**16


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_item_chars: int = 20,
    block_chars: int = 2**21,
) -> DataFrame:
    """Find exact and fuzzy occurrences of `benchmark` items (item_id, text) in `documents` (doc_id, text).

    Both are normalised to lower-case words with single spaces, so case, punctuation and layout are ignored. A
    document matches an item of n characters if one of its substrings is within a Levenshtein distance of
    floor(n * `error_rate`). Returns one row per matching doc_id and item_id, with the minimum distance.

    Null texts never match. Items shorter than `min_item_chars` are skipped because they would match by chance. Rows
    that share an id, including null, count as one document or item. Other columns are ignored.

    The documents aren't shuffled. Items are sent to the tasks in blocks that are flushed once they reach
    `block_chars` characters, and the documents are scanned once per block.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    block_matches = [
        materialize(
            texts.mapInArrow(partial(_scan, items, error_rate), _MATCHES_SCHEMA),
            "benchmark-matches",
        )
        for items in _iter_item_blocks(benchmark, max(min_item_chars, 1), block_chars)
    ]
    matches = (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else documents.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    )
    return matches.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents that match any benchmark item. `match_options` are passed to `benchmark_matches`."""
    join_key = temp_column_name()
    matches = benchmark_matches(documents, benchmark, **match_options).select(
        F.col("doc_id").alias(join_key)
    )
    return documents.join(
        matches, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def expand_benchmark_fragments(
    benchmark: DataFrame, *, min_chars: int = 40
) -> DataFrame:
    """Return each item along with the fragments of it that could survive line deduplication, under the same item_id.

    A fragment is any single line, or the first and last lines joined, with at least `min_chars` characters.
    """
    lines = F.split(sanitize_text(), "\n")
    first_and_last = F.array_join(
        F.array_distinct(F.array(lines[0], F.element_at(lines, -1))), "\n"
    )
    fragments = F.filter(
        F.array_append(lines, first_and_last),
        lambda fragment: F.length(fragment) >= min_chars,
    )
    texts = F.array_distinct(F.array_append(fragments, sanitize_text()))
    return benchmark.select("item_id", F.explode(texts).alias("text"))


def _iter_item_blocks(
    benchmark: DataFrame, min_chars: int, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("long"), sanitize_text()
    ).toLocalIterator():
        normalized = as_text(normalize_texts([text])[0]).strip()
        if len(normalized) >= min_chars:
            block.append((item_id, normalized))
            size += len(normalized)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scan(
    items: Sequence[tuple[int | None, str]],
    error_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
    matcher = _FuzzyMatcher([text for _, text in items], error_rate)
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), _SCAN_CHARS):
            for rows, item_indices, distances in matcher.matches(
                *normalize_texts(batch["text"][row_slice].to_pylist())
            ):
                columns = [
                    batch["doc_id"][row_slice].take(rows),
                    item_ids.take(item_indices),
                    pa.array(distances),
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "distance"])


class _FuzzyMatcher:
    """Approximate matcher that indexes the pieces of one block of benchmark items.

    Most hits are false positives, so verification has two stages (Navarro and Baeza-Yates, 1999). Adjacent pieces are
    grouped into sections that fit in a machine word. A match has fewer edits than pieces, so the same holds for at
    least one of its sections. Only hits whose section passes that cheap check are verified against the full item.
    """

    def __init__(self, items: Sequence[str], error_rate: float) -> None:
        self._budgets = np.array([int(len(item) * error_rate + 1e-9) for item in items])
        pieces, sections = [], []
        for item_index, item in enumerate(items):
            n_pieces = self._budgets[item_index] + 1
            piece_offsets = np.arange(n_pieces + 1) * len(item) // n_pieces
            for section in slice_by_size(np.diff(piece_offsets), WORD_BITS):
                bounds = piece_offsets[section.start : section.stop + 1].tolist()
                pieces += [
                    (item[start:end], len(sections), end)
                    for start, end in itertools.pairwise(bounds)
                ]
                sections.append(
                    (
                        item[bounds[0] : bounds[-1]],
                        item_index,
                        bounds[0],
                        len(bounds) - 2,
                    )
                )

        texts, self._section_items, self._section_starts, self._section_budgets = (
            _columns(sections)
        )
        self._sections = BitPatterns(texts)
        self._items = BitPatterns(items)
        texts, self._piece_sections, self._piece_ends = _columns(sorted(pieces))
        self._longest_piece = max(map(len, texts))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        counts = []
        for text, duplicates in itertools.groupby(texts):
            self._automaton.add_word(text, len(counts))
            counts.append(len(list(duplicates)))
        self._automaton.make_automaton()
        self._equal_counts = np.array(counts)
        self._equal_offsets = lengths_to_offsets(counts)

    def matches(
        self, points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the rows, item indices and distances of matches in normalised texts. May contain duplicates."""

        def compute_distances(
            patterns: BitPatterns,
            indices: np.ndarray,
            rows: np.ndarray,
            starts: np.ndarray,
            padding,
        ):
            ends = np.minimum(
                starts + patterns.lengths[indices] + padding, offsets[rows + 1]
            )
            return patterns.least_distances(
                indices, points, np.maximum(starts - padding, offsets[rows]), ends
            )

        for pieces, hit_ends in self._hits(points):
            rows = np.searchsorted(offsets, hit_ends) - 1
            sections = self._piece_sections[pieces]
            item_starts = hit_ends - self._piece_ends[pieces]
            max_edits, starts = (
                self._section_budgets[sections],
                item_starts + self._section_starts[sections],
            )
            is_match = (
                compute_distances(self._sections, sections, rows, starts, max_edits)
                <= max_edits
            )
            candidates = np.stack([rows, self._section_items[sections], item_starts])[
                :, is_match
            ]
            rows, items, starts = np.unique(candidates, axis=1)
            distances = compute_distances(
                self._items, items, rows, starts, self._budgets[items]
            )
            is_match = distances <= self._budgets[items]
            yield rows[is_match], items[is_match], distances[is_match]

    def _hits(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece index and end offset of every exact hit, in batches of bounded size."""
        for start in range(0, len(points), _SCAN_CHARS):
            text = as_text(points[start : start + _SCAN_CHARS + self._longest_piece])
            hits = np.fromiter(
                itertools.chain.from_iterable(self._automaton.iter(text)), np.int64
            )
            ends = start + hits[::2] + 1
            pattern_ids = hits[1::2]
            counts = self._equal_counts[pattern_ids]
            for batch in slice_by_size(counts, _WINDOWS_PER_BATCH):
                yield concat_ranges(
                    self._equal_offsets[pattern_ids[batch]], counts[batch]
                ), np.repeat(ends[batch], counts[batch])


def _columns(rows: Sequence[tuple]) -> tuple:
    """Transpose (text, *numbers) rows into a tuple of texts and one array per numeric column."""
    texts, *numeric_columns = zip(*rows, strict=True)
    return texts, *map(np.array, numeric_columns)
