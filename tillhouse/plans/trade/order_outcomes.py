"""Order outcome jobs: cancelled order lines, paid order lines and payment timeout alerts."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    format_shop_date,
    format_shop_time,
)
from tillhouse.operators.folds import aggregate_columns, keep_latest_change
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.plans.trade.order_lines import (
    LINE_PRICING_COLUMNS,
    LINE_DIMENSION_COLUMNS,
    maintained_order_lines,
)
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.changes import (
    parse_changes,
    field,
    may_be_change,
    add_change_header,
)
from tillhouse.sources.dimensions import Loader, inner_join_code_name
from tillhouse.sources.extracts import (
    CANCELLATIONS,
    ORDER_LINES,
    ORDER_CANCELLED,
    PAYMENT_SUCCEEDED,
    PAYMENTS,
    CdcExtract,
    amount_fields,
    extract_records,
)
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.joins import IncrementalIntervalJoin, refresh_fact
from tillhouse.streaming.tables import (
    AppendTable,
    FactTable,
    SnapshotTable,
    UpsertTable,
)

# Time allowed to pay for an order, and the clock skew tolerated between two services.
PAYMENT_TIMEOUT_MS = 30 * MINUTE_MS
CLOCK_SKEW_TOLERANCE_MS = 5 * SECOND_MS


def cancelled_lines(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the lines of cancelled orders, with `date_id` derived from the cancellation time."""
    return join_lookup(lines, cancellations, ["order_id"], "inner").select(
        "id",
        *LINE_DIMENSION_COLUMNS,
        format_shop_date("cancel_ms").alias("date_id"),
        format_shop_time("cancel_ms").alias("cancel_time"),
        *LINE_PRICING_COLUMNS,
        "split_total_amount",
        F.col("commit_ms").alias("ts_ms"),
    )


def join_payment_type(payments: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add the payment type name, dropping payments whose type is not in the dictionary table."""
    return inner_join_code_name(
        payments, dim_store, "payment_type_code", "payment_type_name"
    )


def paid_lines(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the lines of paid orders. `payments` must have at most one row per order."""
    return join_lookup(lines, payments, ["order_id"], "inner").select(
        F.col("id").alias("order_detail_id"),
        *LINE_DIMENSION_COLUMNS,
        "payment_type_code",
        "payment_type_name",
        format_shop_time("callback_ms").alias("callback_time"),
        *LINE_PRICING_COLUMNS,
        F.col("split_total_amount").alias("split_payment_amount"),
        F.col("commit_ms").alias("ts_ms"),
    )


class _LineOutcome(StreamJob):
    """Base job that incrementally joins the order-line fact table with order outcomes from the CDC stream."""

    outcome: ClassVar[CdcExtract]
    fact_key: ClassVar[str]
    reuses_batch = True

    def __init__(self, warehouse: Warehouse, lines: FactTable) -> None:
        super().__init__(warehouse)
        self._lines = lines
        self._outcomes = self.state("outcomes", self.outcome.keys, keep_latest_change)
        self.fact = FactTable(self.spark, self.output_path(), [self.fact_key])

    @abstractmethod
    def assemble(self, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Build the fact rows for the lines whose order has an outcome."""

    def admit(self, outcomes: DataFrame) -> DataFrame:
        """Filter or enrich a batch's outcomes before they are deduplicated to the latest per order."""
        return outcomes

    def decode(self, stream: DataFrame) -> DataFrame:
        """Union the outcomes with the `id` of each row upserted into or deleted from the order-line fact table."""
        return self.outcome.every(stream).unionByName(
            self._lines.stream().select("id"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self._outcomes.merge(version, self.admit(batch.filter("id IS NULL").drop("id")))
        refresh_fact(
            self.fact,
            version,
            self.assemble,
            self._lines,
            [self._outcomes],
            batch.filter("id IS NOT NULL"),
        )

    def result(self) -> DataFrame:
        return self.fact.read()


class CancelledLines(_LineOutcome):
    """Maintains the fact table of lines whose order status changed from unpaid to cancelled."""

    name = "dwd_trade_order_cancel"
    outcome = CANCELLATIONS
    fact_key = "id"

    def assemble(self, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
        return cancelled_lines(lines, outcomes)


class PaidLines(_LineOutcome):
    """Maintains the fact table of paid lines with a known payment type; the join has no time bound."""

    name = "dwd_trade_order_payment_success"
    outcome = PAYMENTS
    fact_key = "order_detail_id"

    def __init__(
        self, warehouse: Warehouse, lines: FactTable, store_loader: Loader
    ) -> None:
        super().__init__(warehouse, lines)
        self._store = store_loader

    def admit(self, outcomes: DataFrame) -> DataFrame:
        return join_payment_type(outcomes, self._store())

    def assemble(self, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
        return paid_lines(lines, outcomes)


def dwd_trade_order_cancel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Maintain the fact table of order lines that were cancelled before payment."""
    warehouse = Warehouse(spark, output)
    job = CancelledLines(warehouse, maintained_order_lines(warehouse, source, lines))
    return job.catch_up(stream_topic(spark, source, "topic_db"))


def dwd_trade_order_payment_success(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Maintain the fact table of paid order lines, enriched with the payment type name."""
    warehouse = Warehouse(spark, output)
    store_loader = create_store_loader(warehouse, source, dimensions)
    job = PaidLines(
        warehouse, maintained_order_lines(warehouse, source, lines), store_loader
    )
    return job.catch_up(stream_topic(spark, source, "topic_db"))


class PaymentIntervalJoin(StreamJob):
    """Interval-joins payment and order-line messages on `order_id` and commit time, and appends the matches."""

    name = "dwd_trade_timely_payment"
    reuses_batch = True

    def __init__(
        self,
        warehouse: Warehouse,
        before_ms: int = PAYMENT_TIMEOUT_MS,
        after_ms: int = CLOCK_SKEW_TOLERANCE_MS,
    ) -> None:
        super().__init__(warehouse)
        join_state_path = self.state_path("sides")
        self._join = IncrementalIntervalJoin(
            self.spark,
            join_state_path,
            ["order_id"],
            "pay_ms",
            "line_ms",
            before_ms,
            after_ms,
        )
        self.pairs = AppendTable(self.spark, self.output_path())

    def decode(self, stream: DataFrame) -> DataFrame:
        return extract_records(stream, PAYMENTS, ORDER_LINES)

    def process(self, batch: DataFrame, version: int) -> None:
        payments = PAYMENTS.among(batch).selectExpr(
            "position.msg_seq AS payment_seq",
            "order_id",
            "payment_type_code",
            "commit_ms AS pay_ms",
        )
        # The join key is order_id, so lines with a null id are kept here.
        lines = batch.select(f"{ORDER_LINES.name}.*").filter("order_id IS NOT NULL")
        lines = lines.selectExpr(
            "position.msg_seq AS line_seq",
            "order_id",
            "id AS order_detail_id",
            "commit_ms AS line_ms",
            "split_total_amount AS split_payment_amount",
        )
        self.pairs.append(version, self._join.new_pairs(version, payments, lines))

    def result(self) -> DataFrame:
        return self.pairs.read().select(
            "payment_seq",
            "line_seq",
            "order_id",
            "order_detail_id",
            "payment_type_code",
            "pay_ms",
            "line_ms",
            "split_payment_amount",
        )


def payment_order_interval_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    before_ms: int = PAYMENT_TIMEOUT_MS,
    after_ms: int = CLOCK_SKEW_TOLERANCE_MS,
) -> DataFrame:
    """Join successful payments to their order's lines, by default from 30 minutes before to 5 seconds after payment."""
    job = PaymentIntervalJoin(Warehouse(spark, output), before_ms, after_ms)
    return job.catch_up(stream_topic(spark, source, "topic_db"))


class UnpaidOrderAlerts(StreamJob):
    """Maintains an alert for each order that was neither paid nor cancelled by its deadline.

    The watermark is the maximum capture time across all CDC events. A late-arriving payment or cancellation
    that occurred by the deadline retracts the alert; one that occurred after the deadline does not.
    """

    name = "ads_unpaid_order_alert"
    reuses_batch = True

    def __init__(
        self,
        warehouse: Warehouse,
        timeout_ms: int = PAYMENT_TIMEOUT_MS + CLOCK_SKEW_TOLERANCE_MS,
    ) -> None:
        super().__init__(warehouse)
        self._timeout_ms = timeout_ms
        merge_fn = aggregate_columns(placed=F.min, deadline_ms=F.min, settled_ms=F.min)
        self._orders = self.state("orders", ["order_id"], merge_fn)
        self._clock = SnapshotTable(self.spark, self.state_path("clock"))
        self.alerts = UpsertTable(self.spark, self.output_path(), ["order_id"])

    def decode(self, stream: DataFrame) -> DataFrame:
        capture_ms = F.col("ts_ms")
        is_new_order = F.expr("source_table = 'order_info' AND op = 'c'")
        is_cancellation = F.expr(
            f"source_table = 'order_info' AND op = 'u' AND image.order_status = '{ORDER_CANCELLED}'"
        )
        is_payment = F.expr(
            f"source_table = 'payment_info' AND op = 'u' AND image.payment_status = '{PAYMENT_SUCCEEDED}'"
        )
        may_affect_orders = may_be_change(["order_info", "payment_info"])
        order_changes = parse_changes(stream.filter(may_affect_orders)).select(
            F.when(is_new_order | is_cancellation, field("id"))
            .when(is_payment, field("order_id"))
            .alias("order_id"),
            F.when(
                is_new_order,
                F.struct("position", field("user_id"), *amount_fields("total_amount")),
            ).alias("placed"),
            F.when(is_new_order, capture_ms + self._timeout_ms).alias("deadline_ms"),
            F.when(is_cancellation | is_payment, capture_ms).alias("settled_ms"),
            "ts_ms",
        )
        # All other changes only advance the watermark, so only their timestamp is needed.
        other_timestamps = add_change_header(stream.filter(~may_affect_orders)).select(
            "ts_ms"
        )
        return order_changes.unionByName(other_timestamps, allowMissingColumns=True)

    def process(self, batch: DataFrame, version: int) -> None:
        has_history = self._clock.has_history(version)
        prev_watermark_ms = (
            self._clock.read(version).first().now_ms if has_history else None
        )
        watermark_df = batch.agg(
            F.greatest(F.max("ts_ms"), F.lit(prev_watermark_ms)).alias("now_ms")
        )
        run_concurrently(
            self.spark,
            partial(self._orders.merge, version, batch.filter("order_id IS NOT NULL")),
            partial(self._clock.replace, version, watermark_df),
        )
        watermark_ms = self._clock.written_by(version).first().now_ms
        if not has_history:
            self.alerts.upsert(
                version, _get_overdue_orders(self._orders.read(), watermark_ms)
            )
            return
        newly_due = self._orders.past_rows(before=version).filter(
            F.col("deadline_ms").between(prev_watermark_ms, watermark_ms)
        )
        with cached(
            newly_due.unionByName(self._orders.written_by(version)).select("order_id")
        ) as affected_keys:
            self.alerts.upsert(
                version,
                _get_overdue_orders(self._orders.lookup(affected_keys), watermark_ms),
                replacing=affected_keys,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _get_overdue_orders(orders: DataFrame, watermark_ms: int | None) -> DataFrame:
    unsettled = orders.filter("settled_ms IS NULL OR settled_ms > deadline_ms")
    overdue = unsettled.filter(F.col("deadline_ms") < watermark_ms)
    return overdue.select(
        "order_id", "placed.user_id", "placed.total_amount", "deadline_ms"
    )


def unpaid_order_timeouts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each order neither paid nor cancelled within 30 minutes and 5 seconds."""
    return UnpaidOrderAlerts(Warehouse(spark, output)).catch_up(
        stream_topic(spark, source, "topic_db")
    )
