"""Extract typed records from the CDC changes of the shop's trade tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import time_field
from tillhouse.functions.values import money, whole_number
from tillhouse.operators.folds import keep_latest_change
from tillhouse.session import materialize
from tillhouse.sources.changes import (
    ALL_OPS,
    parse_changes,
    field,
    fields,
    may_be_change,
)

# Status codes of orders, payments and refund requests in the shop's database.
ORDER_UNPAID = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_RECEIVED = "1004"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_APPROVED = "0705"


@dataclass(frozen=True)
class CdcExtract:
    """A filtered view of the changes to `table`, projected to `columns`. `keys` is the deduplication key.

    A change matches if its op is in `ops`, it satisfies the SQL predicate `condition`, and it has the given
    `status`, an optional (field name, status code) pair.
    """

    table: str
    ops: str
    keys: Sequence[str]
    columns: Callable[[], list[Column | str]]
    status: tuple[str, str] | None = None
    condition: str = "true"

    @property
    def name(self) -> str:
        return f"{self.table}_{self.status[1]}" if self.status else self.table

    def may_take(self) -> Column:
        """Build a prefilter that rejects raw messages that can't match, so they aren't parsed."""
        return may_be_change(
            [self.table], self.ops, self.status[1] if self.status else None
        )

    def takes(self) -> Column:
        """Check whether a parsed change matches this extract."""
        is_match = (
            (F.col("source_table") == self.table)
            & F.col("op").isin(*self.ops)
            & F.expr(self.condition)
        )
        return (
            is_match & (F.col(self.status[0]) == self.status[1])
            if self.status
            else is_match
        )

    def every(self, topic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return all matching records of a batch or streaming topic with their `position`, dropping null keys."""
        changes = parse_changes(topic.filter(self.may_take()), keep=keep).filter(
            self.takes()
        )
        return changes.select(*self.columns(), "position", *keep).dropna(
            subset=list(self.keys)
        )

    def among(self, records: DataFrame) -> DataFrame:
        """Select this extract's records from the output of `extract_records`."""
        return records.select(f"{self.name}.*").dropna(subset=list(self.keys))

    def latest(self, topic: DataFrame) -> DataFrame:
        """Return the latest record for each key in a topic."""
        return self.latest_of(self.every(topic))

    def latest_of(self, records: DataFrame) -> DataFrame:
        return keep_latest_change(records, self.keys)


def extract_records(
    topic: DataFrame, *extracts: CdcExtract, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply several extracts in one pass, returning a struct column for each that is null in non-matching rows."""
    candidates = topic.filter(reduce(or_, (extract.may_take() for extract in extracts)))
    structs = [
        F.when(extract.takes(), F.struct(*extract.columns(), "position")).alias(
            extract.name
        )
        for extract in extracts
    ]
    return parse_changes(candidates, keep=keep).select(*structs, *keep)


def materialize_records(topic: DataFrame, *extracts: CdcExtract) -> DataFrame:
    """Materialize `extract_records` for a batch job, so each extract reads its columns without rescanning the topic."""
    return materialize(extract_records(topic, *extracts), "records")


def amount_fields(*names: str) -> list[Column]:
    """Parse fields of the row image as monetary amounts."""
    return [money(field(name)).alias(name) for name in names]


def quantity_field(name: str) -> Column:
    """Parse a field of the row image as an int."""
    return whole_number(field(name), "int").alias(name)


ORDERS = CdcExtract(
    "order_info",
    "c",
    ["order_id"],
    lambda: [
        field("id").alias("order_id"),
        *fields("user_id", "province_id"),
        *amount_fields("total_amount"),
    ],
)
ORDER_LINES = CdcExtract(
    "order_detail",
    "c",
    ["id"],
    lambda: [
        *fields("id", "order_id", "sku_id", "sku_name"),
        time_field(field("create_time")).alias("create_ms"),
        quantity_field("sku_num"),
        *amount_fields(
            "order_price",
            "split_activity_amount",
            "split_coupon_amount",
            "split_total_amount",
        ),
        "commit_ms",
    ],
)
ORDER_LINE_ACTIVITIES = CdcExtract(
    "order_detail_activity",
    "c",
    ["id"],
    lambda: [
        field("order_detail_id").alias("id"),
        *fields("activity_id", "activity_rule_id"),
    ],
)
ORDER_LINE_COUPONS = CdcExtract(
    "order_detail_coupon",
    "c",
    ["id"],
    lambda: [field("order_detail_id").alias("id"), field("coupon_id")],
)
CANCELLATIONS = CdcExtract(
    "order_info",
    "u",
    ["order_id"],
    lambda: [
        field("id").alias("order_id"),
        time_field(field("operate_time")).alias("cancel_ms"),
        "commit_ms",
    ],
    status=("after.order_status", ORDER_CANCELLED),
    condition=f"before.order_status = '{ORDER_UNPAID}'",
)
PAYMENTS = CdcExtract(
    "payment_info",
    "u",
    ["order_id"],
    lambda: [
        field("order_id"),
        field("payment_type").alias("payment_type_code"),
        time_field(field("callback_time")).alias("callback_ms"),
        "commit_ms",
    ],
    status=("after.payment_status", PAYMENT_SUCCEEDED),
    condition="before.payment_status IS NOT NULL",
)
REFUND_REQUESTS = CdcExtract(
    "order_refund_info",
    "c",
    ["id"],
    lambda: [
        *fields("id", "user_id", "order_id", "sku_id", "refund_reason_txt"),
        field("refund_type").alias("refund_type_code"),
        field("refund_reason_type").alias("refund_reason_type_code"),
        time_field(field("create_time")).alias("create_ms"),
        quantity_field("refund_num"),
        *amount_fields("refund_amount"),
        "commit_ms",
    ],
)
REFUNDING_ORDERS = CdcExtract(
    "order_info",
    "u",
    ["order_id"],
    lambda: [field("id").alias("order_id"), field("province_id")],
    status=("after.order_status", ORDER_REFUND_REQUESTED),
    condition="before.order_status IS NOT NULL",
)
COMMENTS = CdcExtract(
    "comment_info",
    ALL_OPS,
    ["id"],
    lambda: [
        *fields("id", "user_id", "sku_id", "appraise", "comment_txt"),
        (F.col("op") == "d").alias("is_deleted"),
        "commit_ms",
    ],
)
