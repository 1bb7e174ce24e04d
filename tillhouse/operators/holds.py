"""Fixed-length hold windows: an event opens a hold unless its key has an active one. Holds are never extended."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import window_start
from tillhouse.operators.joins import join_lookup

Batches = Iterator[pa.RecordBatch]


def with_hold_start(
    events: DataFrame, key: str, time_column: str, hold_ms: int, output_column: str
) -> DataFrame:
    """Add `output_column` with the start time of each event's hold window. `events` is read twice.

    Each hold's start depends on the previous hold, so every key must be scanned sequentially. To limit skew,
    the scan runs over time slots of `hold_ms`, each with its distinct event times, rather than over individual
    events. Even a hot key contributes at most one row per slot.
    """
    slotted = events.withColumn("_slot", window_start(time_column, hold_ms))
    offsets = F.sort_array(
        F.collect_set((F.col(time_column) - F.col("_slot")).cast("int"))
    )
    key_type = events.schema[key].dataType.simpleString()
    holds = (
        slotted.dropna(subset=[key, time_column])
        .groupBy(key, "_slot")
        .agg(offsets.alias("offsets"))
        .repartition(key)
        .sortWithinPartitions(key, "_slot")
        .mapInArrow(
            _make_slot_scanner(hold_ms),
            f"{key} {key_type}, _slot BIGINT, _earlier BIGINT, _latest BIGINT",
        )
    )
    hold_start = F.when(
        F.col(time_column) >= F.col("_latest"), F.col("_latest")
    ).otherwise(F.col("_earlier"))
    return join_lookup(slotted, holds, [key, "_slot"], "inner").select(
        *events.columns, hold_start.alias(output_column)
    )


def _make_slot_scanner(hold_ms: int) -> Callable[[Batches], Batches]:
    """Build a scanner for the key's latest hold start before and after each slot. A slot opens at most one hold."""

    def scan_slots(batches: Batches) -> Batches:
        last_key = last_start = None
        for batch in batches:
            keys, slots, offset_lists = batch.columns
            slots = slots.to_numpy()
            offsets = offset_lists.values.to_numpy()
            bounds = offset_lists.offsets.to_numpy()
            # The first event in a key's first slot always opens a hold. Most keys have only that slot.
            latest_starts = slots + offsets[bounds[:-1]]
            previous_starts = latest_starts.copy()
            previous_keys = pa.concat_arrays(
                [pa.array([last_key], keys.type), keys[:-1]]
            )
            for row in pc.indices_nonzero(pc.equal(keys, previous_keys)).to_pylist():
                previous_starts[row] = latest_starts[row - 1] if row else last_start
                start_index = bisect_left(
                    offsets,
                    previous_starts[row] + hold_ms - slots[row],
                    bounds[row],
                    bounds[row + 1],
                )
                latest_starts[row] = (
                    slots[row] + offsets[start_index]
                    if start_index < bounds[row + 1]
                    else previous_starts[row]
                )
            last_key = keys[-1].as_py()
            last_start = latest_starts[-1]
            yield pa.record_batch(
                [keys, slots, previous_starts, latest_starts],
                [*batch.schema.names[:2], "_earlier", "_latest"],
            )

    return scan_slots
