"""Exact substring deduplication with suffix arrays.

A window is a substring of `min_bytes` bytes. A corpus is too large for a single suffix array, so equal windows are
first co-located. Each window selects a content-defined anchor (a minimizer); a window with a unique anchor cannot be
a duplicate. The rest are shuffled by their anchor's `home`, a partition key that identifies a block of one document
containing the anchor. Adjacent windows usually share this key, so a repeated passage is shuffled as one piece of
text. A suffix array over each group's pieces then determines, by exact byte comparison, which windows occur earlier.

A group too large for one task is split into parts. Each part is deduplicated locally, and the remaining windows go
through another pass with the whole window as the anchor, until no group needs splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    build_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_by_size,
)
from tillhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tillhouse.llm.tables import deduplicate_by_id, temp_column_name, with_struct_fields
from tillhouse.operators.joins import join_lookup
from tillhouse.session import ScratchSpace, materialize

_ANCHOR_BYTES = 40
_SCAN_BYTES = 2**16
_RUNS_SCHEMA = "doc_id BIGINT, piece INT, start INT, windows INT, anchor BIGINT"
_MATCH_RESULT_SCHEMA = (
    "doc_id BIGINT, start INT, windows INT, is_repeat BOOLEAN, bytes BINARY"
)


def repeated_spans(
    documents: DataFrame, *, min_bytes: int = 100, group_bytes: int = 2**18
) -> DataFrame:
    """Find the byte spans of `documents` (unique doc_id, text) covered by windows that also occur earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Windows may overlap
    but never cross documents. Returns maximal spans as doc_id, start and end (zero-based, end-exclusive).
    `group_bytes` is an approximate limit on the input size of each suffix array and doesn't affect the result.
    """
    if not 8 <= min_bytes <= group_bytes // 8:
        raise ValueError(
            "min_bytes must be at least 8, and at most an eighth of group_bytes"
        )
    pieces = _split_into_pieces(documents, min_bytes, group_bytes // 4)
    anchor_bytes = min(_ANCHOR_BYTES, min_bytes)
    duplicate_dfs = []
    with ScratchSpace(documents.sparkSession, "repeats") as scratch:
        while True:
            candidate_runs = _route_candidate_runs(
                pieces, scratch, min_bytes, anchor_bytes, group_bytes
            )
            match_results = scratch.store(
                _find_duplicate_runs(pieces, candidate_runs, min_bytes, group_bytes)
            )
            duplicate_dfs.append(match_results.where("is_repeat"))
            pieces = match_results.where("NOT is_repeat").select(
                "doc_id", F.col("start").alias("piece"), "bytes"
            )
            if pieces.isEmpty():
                return materialize(
                    _merge_runs_into_spans(
                        reduce(DataFrame.union, duplicate_dfs), min_bytes
                    ),
                    "repeated-spans",
                )
            anchor_bytes = min_bytes


def remove_duplicate_substrings(
    documents: DataFrame, **match_options: int
) -> DataFrame:
    """Remove the spans found by `repeated_spans`, called with `match_options`, from each text's UTF-8 bytes.

    Adds or replaces the columns removed_spans (sorted start and end offsets) and kept_bytes. A span boundary may
    fall inside a multi-byte character. Null text is treated as empty. Rows with a null doc_id are dropped, and rows
    sharing a doc_id are deduplicated, keeping the one with the maximum text.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    spans_column = temp_column_name()
    spans_by_doc = repeated_spans(documents, **match_options).groupBy("doc_id")
    joined_df = documents.join(
        spans_by_doc.agg(F.collect_list(F.struct("start", "end")).alias(spans_column)),
        "doc_id",
        "left",
    )
    removed_spans = F.sort_array(F.coalesce(spans_column, F.array()))
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    kept_bytes = F.coalesce(
        F.arrow_udf(_remove_spans, "binary")(
            F.when(F.isnotnull(spans_column), text_bytes), removed_spans
        ),
        text_bytes,
    )
    return with_struct_fields(
        joined_df,
        F.struct(removed_spans.alias("removed_spans"), kept_bytes.alias("kept_bytes")),
    ).drop(spans_column)


def _split_into_pieces(
    documents: DataFrame, min_bytes: int, windows_per_piece: int
) -> DataFrame:
    """Split texts into overlapping pieces, keyed by start offset, so that every window is in exactly one piece."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes")
    )
    last_start = F.length("bytes") - min_bytes
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(windows_per_piece))
    )
    piece = F.substr(
        "bytes", F.col("piece") + 1, F.lit(windows_per_piece + min_bytes - 1)
    )
    return texts.withColumn("piece", F.explode(starts)).select(
        "doc_id", "piece", piece.alias("bytes")
    )


def _route_candidate_runs(
    pieces: DataFrame,
    scratch: ScratchSpace,
    min_bytes: int,
    anchor_bytes: int,
    group_bytes: int,
) -> DataFrame:
    """Return runs of candidate duplicate windows with their partition key (`home`) and its split count (`parts`)."""
    # Sort so that a retried task sees the same batches and sends its runs to the same partitions.
    runs = pieces.sortWithinPartitions("doc_id", "piece").mapInArrow(
        partial(_salt_anchor_runs, min_bytes, anchor_bytes), f"{_RUNS_SCHEMA}, salt INT"
    )
    runs_by_anchor = runs.repartition(
        "anchor", F.zeroifnull("salt")
    ).sortWithinPartitions("anchor")
    runs = scratch.store(
        runs_by_anchor.mapInArrow(_filter_recurring_runs, _RUNS_SCHEMA)
    )

    # Once the whole window is the anchor, a group has at most `block_bytes` distinct windows. Small blocks then
    # limit each deduplicated part to half of `group_bytes`, which guarantees that the passes terminate.
    block_bytes = group_bytes // (2 * min_bytes if anchor_bytes == min_bytes else 32)
    block_hash = F.xxhash64("doc_id", F.floor(F.col("start") / block_bytes))
    anchor_partitions = runs.groupBy("anchor").agg(F.min(block_hash).alias("home"))
    group_keys = ["doc_id", "piece", "home"]
    cumulative_gap = (
        F.col("start")
        + F.col("windows")
        - F.sum("windows").over(Window.partitionBy(group_keys).orderBy("start"))
    )
    merged_runs = scratch.store(
        join_lookup(runs, anchor_partitions, ["anchor"], "inner")
        .withColumn("skipped", cumulative_gap)
        .groupBy(*group_keys, "skipped")
        .agg(
            F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows")
        )
        .drop("skipped")
    )
    num_parts = F.ceil(F.sum(F.col("windows") + min_bytes - 1) / group_bytes).alias(
        "parts"
    )
    return join_lookup(
        merged_runs, merged_runs.groupBy("home").agg(num_parts), ["home"], "inner"
    )


def _find_duplicate_runs(
    pieces: DataFrame, candidate_runs: DataFrame, min_bytes: int, group_bytes: int
) -> DataFrame:
    """Return the runs of duplicate windows, plus the unresolved runs of split groups with their bytes."""
    run_bytes = F.substr(
        "bytes", F.col("start") - F.col("piece") + 1, F.col("windows") + min_bytes - 1
    )
    run = F.struct(
        "doc_id",
        "start",
        run_bytes.alias("bytes"),
        (F.col("parts") > 1).alias("is_split"),
    )
    groups = (
        pieces.join(candidate_runs, ["doc_id", "piece"])
        .select(
            "home",
            F.pmod(F.xxhash64("doc_id", "start", "parts"), "parts").alias("part"),
            run.alias("run"),
        )
        .repartition("home", "part")
        .groupBy("home", "part")
        .agg(
            F.collect_list("run").alias("runs"),
            F.sum(F.length("run.bytes")).alias("size"),
        )
    )
    return groups.mapInArrow(
        partial(_match_windows, min_bytes, group_bytes), _MATCH_RESULT_SCHEMA
    )


def _merge_runs_into_spans(duplicate_runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge runs of windows into the maximal byte spans they cover."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    return (
        duplicate_runs.select(
            "doc_id",
            "start",
            (F.col("start") + F.col("windows") + min_bytes - 1).alias("end"),
        )
        .withColumn("after_gap", F.col("start") > F.lag("end").over(window_spec))
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _salt_anchor_runs(
    min_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find anchor runs and salt them to avoid skew. The salt is null unless the anchor recurs within the batch.

    A recurring anchor's first run gets salt 0, which co-locates it with runs from other batches, and its other runs
    get distinct salts. However frequent an anchor is, each shuffle key gets only one of its runs per batch.
    """
    for batch in batches:
        batch_slices = slice_by_size(byte_lengths(batch["bytes"]), _SCAN_BYTES)
        runs = pa.concat_batches(
            [
                _find_anchor_runs(batch[batch_slice], min_bytes, anchor_bytes)
                for batch_slice in batch_slices
            ]
        )
        anchor_codes, _ = pd.factorize(runs["anchor"].to_numpy())
        is_first = np.diff(np.maximum.accumulate(anchor_codes), prepend=-1) > 0
        is_unique = (
            np.bincount(anchor_codes, runs["places"].to_numpy())[anchor_codes] == 1
        )
        salts = pa.array(
            np.arange(len(runs), dtype=np.int32) * ~is_first, mask=is_unique
        )
        yield runs.drop_columns("places").append_column("salt", salts)


def _filter_recurring_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep runs that are salted or share their anchor with an adjacent run. Input must be sorted by anchor.

    The first and last runs of a batch are always kept, as their match may be in an adjacent batch.
    """
    for runs in batches:
        is_equal = np.pad(
            np.diff(runs["anchor"].to_numpy()) == 0, 1, constant_values=True
        )
        has_salt = runs["salt"].is_valid().to_numpy(zero_copy_only=False)
        yield runs.drop_columns("salt").filter(has_salt | is_equal[:-1] | is_equal[1:])


def _find_anchor_runs(
    pieces: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return runs of consecutive windows with equal anchors, with each run's number of anchor positions (`places`).

    A window's anchor is its substring of `anchor_bytes` whose first eight bytes have the lowest hash. Ties go to
    the leftmost one.
    """
    data, offsets = flatten_bytes(pieces["bytes"])
    byte_ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    keys = ((byte_ngrams * 0x9E3779B97F4A7C15) & 0xFFFFFFFF00000000) | np.arange(
        len(byte_ngrams), dtype=np.uint64
    )
    rows, starts = _enumerate_windows(offsets, min_bytes)
    minimizer_positions = _sliding_min(keys, min_bytes - anchor_bytes + 1).astype(
        np.uint32
    )[starts]
    run_starts = find_run_starts(minimizer_positions)
    anchor_positions = minimizer_positions[run_starts].astype(np.intp)
    anchor_hashes = np.zeros(len(run_starts), np.uint64)
    for shift in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        anchor_hashes = mix64(anchor_hashes + byte_ngrams[anchor_positions + shift])
    merged_starts = find_run_starts(anchor_hashes, rows[run_starts])
    runs = _locate_runs(
        pieces, "piece", offsets, rows, starts, run_starts[merged_starts]
    )
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"],
            "piece": pieces["piece"].take(rows[run_starts[merged_starts]]),
            "start": runs["start"],
            "windows": runs["windows"],
            "anchor": anchor_hashes[merged_starts].view(np.int64),
            "places": np.diff(merged_starts, append=len(run_starts)).astype(np.int32),
        }
    )


def _match_windows(
    min_bytes: int, group_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate windows, building one suffix array per slice of groups.

    Equal windows are adjacent in the suffix array, and all but the earliest occurrence are flagged.
    """
    for batch in batches:
        for batch_slice in slice_by_size(batch["size"].to_numpy(), group_bytes // 4):
            pieces = pa.RecordBatch.from_struct_array(
                batch["runs"][batch_slice].flatten()
            )
            pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            data, offsets = flatten_bytes(pieces["bytes"])
            rows, starts = _enumerate_windows(offsets, min_bytes)
            is_repeat = np.zeros(len(data), bool)
            is_repeat[starts] = True
            suffixes = build_suffix_array(data, min_bytes)
            suffixes = suffixes[is_repeat[suffixes]]
            distinct_starts = np.flatnonzero(
                compute_lcp_array(data, suffixes, min_bytes) < min_bytes
            )
            is_repeat[np.minimum.reduceat(suffixes, distinct_starts)] = False

            run_starts = find_run_starts(is_repeat[starts], rows)
            runs = _locate_runs(pieces, "start", offsets, rows, starts, run_starts)
            is_repeat_run = is_repeat[starts[run_starts]]
            is_unresolved = (
                ~is_repeat_run
                & pieces["is_split"].to_numpy(zero_copy_only=False)[rows[run_starts]]
            )
            lengths = (runs["windows"] + min_bytes - 1) * is_unresolved
            run_bytes = build_binary_array(
                data[concat_ranges(starts[run_starts], lengths)],
                lengths_to_offsets(lengths),
            ).cast(pa.binary())
            yield pa.record_batch(
                runs | {"is_repeat": is_repeat_run, "bytes": run_bytes}
            ).filter(is_repeat_run | is_unresolved)


def _enumerate_windows(
    offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of every window in the concatenated pieces."""
    counts = np.diff(offsets) - min_bytes + 1
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts), concat_ranges(
        offsets[:-1], counts
    )


def _locate_runs(
    pieces: pa.RecordBatch,
    start_column: str,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    run_starts: np.ndarray,
) -> dict:
    """Return the doc_id, document offset and window count of each run.

    `run_starts` holds the index of each run's first window, and `start_column` names the column with each piece's
    offset in its document.
    """
    run_rows = rows[run_starts]
    return {
        "doc_id": pieces["doc_id"].take(run_rows),
        "start": (
            pieces[start_column].to_numpy()[run_rows]
            + starts[run_starts]
            - offsets[run_rows]
        ).astype(np.int32),
        "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. Nulls pass through, so callers can avoid sending texts that have no spans."""

    def remove_from_text(
        text: bytes | None, removed_spans: list[dict[str, int]]
    ) -> bytes | None:
        if text is None:
            return None
        bounds = [
            0,
            *(
                bound
                for span in removed_spans
                for bound in (span["start"], span["end"])
            ),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    return pa.array(
        (
            remove_from_text(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans, strict=True)
        ),
        pa.binary(),
    )
