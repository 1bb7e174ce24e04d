"""Helpers for building small source datasets in tests."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import discover_jobs
from tillhouse.sources.tables import SCHEMAS

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
# 2025-03-01 00:00:00 in the shop's time zone.
MIDNIGHT_MS = 1_740_758_400_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(6,1)": pa.decimal128(6, 1),
    "DECIMAL(16,2)": pa.decimal128(16, 2),
}


def write_inputs(source: Path, **rows_by_table: list[tuple]) -> str:
    """Append one Parquet file to each given input table to simulate new data. Other tables start out empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = Path(source, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in rows_by_table:
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in re.findall(r"(\w+) (\S+[^, ])", ddl)
            )
            rows = [
                dict(zip(schema.names, row, strict=True)) for row in rows_by_table[name]
            ]
            # Write then rename so a running stream never reads a partial file; Spark skips underscore-prefixed names.
            staging_path = table_dir / "_arriving"
            pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
            staging_path.rename(
                table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
            )
    return str(source)


def to_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def change(
    table: str,
    op: str,
    offset_ms: int,
    after: dict | None = None,
    before: dict | None = None,
) -> str:
    """Build a CDC event for the shop database, committed and captured at `MIDNIGHT_MS + offset_ms`."""
    source = {"db": "shop", "table": table, "ts_ms": MIDNIGHT_MS + offset_ms}
    return to_json(
        {
            "before": before,
            "after": after,
            "source": source,
            "op": op,
            "ts_ms": MIDNIGHT_MS + offset_ms,
        }
    )


def event(
    mid: str, offset_ms: int, is_new: str = "0", uid: str | None = None, **page: object
) -> str:
    """Build a page view event with event time `MIDNIGHT_MS + offset_ms`."""
    return to_json(
        {
            "common": {"mid": mid, "uid": uid, "is_new": is_new},
            "page": page,
            "ts": MIDNIGHT_MS + offset_ms,
        }
    )


def search(query: str, offset_ms: int = 0) -> str:
    return event(
        "phone",
        offset_ms,
        page_id="good_list",
        last_page_id="search",
        item_type="keyword",
        item=query,
    )


class ShopHarness:
    """Test harness with a source directory that receives messages incrementally and a warehouse for job output."""

    def __init__(self, folder: Path) -> None:
        self.source = write_inputs(folder / "source")
        self.output = str(folder / "warehouse")
        self._last_seq = 0

    def runner(self, spark: SparkSession) -> Callable[..., DataFrame]:
        """Return a function that runs a job by name against this harness's source and warehouse."""
        return lambda name, **kwargs: discover_jobs()[name](
            spark, self.source, self.output, **kwargs
        )

    def add(self, **rows_by_table: list[tuple]) -> None:
        write_inputs(Path(self.source), **rows_by_table)

    def send(self, topic: str, *payloads: str | None, arrival: int = 0) -> list[int]:
        """Publish messages to a topic with arrival time `MIDNIGHT_MS + arrival`, and return their sequence numbers."""
        seq_numbers = [self._last_seq + i for i, _ in enumerate(payloads, 1)]
        self._last_seq += len(payloads)
        key = [None] if topic == "topic_log" else []
        rows = [
            (seq, MIDNIGHT_MS + arrival, *key, payload)
            for seq, payload in zip(seq_numbers, payloads, strict=True)
        ]
        self.add(**{topic: rows})
        return seq_numbers
