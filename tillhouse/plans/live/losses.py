"""Track the data a live job drops, in two audit tables alongside its output.

`<name>_ahead` quarantines messages whose event time is too far ahead of their arrival time to be trusted.
`<name>_late` has one row per batch in which the watermark dropped data. Spark counts late rows that share a key,
task and window as a single row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import with_trigger
from tillhouse.streaming.watermarks import exceeds_clock_skew

RAW_MESSAGE_COLUMNS = ["append_ms", "payload"]

_REPORT_INTERVAL_SECONDS = 5

_log = logging.getLogger(__name__)


def quarantine_future_messages(
    warehouse: Warehouse,
    name: str,
    messages: DataFrame,
    time_column: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start a query that quarantines parsed `messages` whose `time_column` exceeds the allowed clock skew.

    `messages` must include `RAW_MESSAGE_COLUMNS`.
    """
    future_messages = messages.filter(exceeds_clock_skew(time_column)).select(
        "msg_seq", *RAW_MESSAGE_COLUMNS
    )
    checkpoint = warehouse.path("jobs", f"{name}_ahead", "checkpoint")
    return with_trigger(future_messages.writeStream, trigger).start(
        warehouse.path(f"{name}_ahead"), checkpointLocation=checkpoint
    )


def wait_and_report_late(
    warehouse: Warehouse,
    name: str,
    query: StreamingQuery,
    *auxiliary_queries: StreamingQuery,
) -> None:
    """Block until all queries terminate or one fails, recording how many rows the watermark of `query` drops."""
    last_reported_batch_id, active_queries = -1, [query, *auxiliary_queries]
    try:
        while active_queries:
            active_queries = [
                q
                for q in active_queries
                if not q.awaitTermination(_REPORT_INTERVAL_SECONDS)
            ]
            for progress in query.recentProgress:
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped_count and progress.batchId > last_reported_batch_id:
                    last_reported_batch_id = progress.batchId
                    _write_late_report(
                        warehouse,
                        name,
                        last_reported_batch_id,
                        progress.eventTime["watermark"],
                        dropped_count,
                    )
    finally:
        for q in active_queries:
            q.stop()


def _write_late_report(
    warehouse: Warehouse, name: str, batch_id: int, watermark: str, dropped_count: int
) -> None:
    _log.warning("%s dropped %d late rows in batch %d", name, dropped_count, batch_id)
    columns = {
        "batch_id": F.lit(batch_id),
        "watermark": F.lit(watermark),
        "dropped": F.lit(dropped_count),
    }
    report = warehouse.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
    report.write.json(warehouse.path(f"{name}_late"), mode="append")
