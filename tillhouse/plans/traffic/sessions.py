"""Sessionize each device's page views, starting a new session at every entry page and after an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import MINUTE_MS
from tillhouse.functions.text import fingerprint
from tillhouse.functions.values import total
from tillhouse.operators.folds import aggregate_columns, keep_first_by
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import SLICE_COLUMN, lane, sliced_by_time
from tillhouse.session import cached
from tillhouse.sources.events import EVENT_ORDER, is_entry, page_views
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import UpsertTable

SESSION_GAP_MS = 30 * MINUTE_MS
# Must not exceed the session gap, so that only entry pages can start a session within a slice.
_SLICE_MS = MINUTE_MS


def sessionize(views: DataFrame) -> DataFrame:
    """Group deduplicated page views into sessions.

    Views are first aggregated into partial sessions within time slices. Only the partial sessions at a slice
    boundary are then merged per device, which limits skew from devices with very many views.
    """
    aggregate_sessions = aggregate_columns(
        first=F.min,
        last=F.max,
        signed_in=F.max,
        page_count=total,
        dur_sum=total,
        closes_slice=F.max,
    )
    slice_window = Window.partitionBy("mid", SLICE_COLUMN).orderBy(*EVENT_ORDER)
    sliced_views = sliced_by_time(views, "ts", _SLICE_MS).select(
        "mid",
        SLICE_COLUMN,
        F.count_if("is_entry").over(slice_window).alias("piece_no"),
        F.lead("ts").over(slice_window).isNull().alias("closes_slice"),
        F.struct(*EVENT_ORDER, "page_id", "ch").alias("first"),
        F.struct(*EVENT_ORDER, "page_id").alias("last"),
        F.when(F.col("uid") != "", F.struct(*EVENT_ORDER, "uid")).alias("signed_in"),
        F.lit(1).alias("page_count"),
        F.col("during_time").alias("dur_sum"),
    )
    partial_sessions = aggregate_sessions(
        sliced_views, ["mid", SLICE_COLUMN, "piece_no"]
    )

    cross_slice_window = Window.partitionBy("mid", "lane").orderBy(
        SLICE_COLUMN, "piece_no"
    )
    exceeds_gap = (
        F.col("first.ts") - F.lag("last.ts").over(cross_slice_window) > SESSION_GAP_MS
    )
    numbered_partials = (
        partial_sessions.withColumn(
            "lane", lane(F.expr("piece_no = 0 OR closes_slice"))
        )
        .withColumn("starts", (F.col("piece_no") > 0) | exceeds_gap)
        .withColumn("session_no", F.count_if("starts").over(cross_slice_window))
    )
    return aggregate_sessions(
        numbered_partials, ["mid", "lane", "session_no"]
    ).selectExpr(
        "first.msg_seq AS first_seq",
        "mid",
        "first.ts AS start_ts",
        "last.ts AS end_ts",
        "page_count",
        "dur_sum",
        "first.page_id AS entry_page",
        "last.page_id AS exit_page",
        "first.ch AS ch",
        "signed_in.uid AS uid",
        "last.msg_seq AS last_seq",
    )


class Sessionizer(StreamJob):
    """Maintains the session table incrementally, recomputing only the stored sessions close in time to new views."""

    name = "dwd_traffic_session"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._views = self.state(
            "page_views", ["mid", "ts", "delivery"], keep_first_by("msg_seq")
        )
        # `first_seq` alone identifies a session. Prefixing the key with `mid` co-locates each device's sessions.
        self.table = UpsertTable(
            self.spark, self.output_path(), ["mid", "first_seq"], internal=["last_seq"]
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        views = page_views(
            stream, "uid", "ch", "page_id", "last_page_id", "during_time", "payload"
        )
        derived_columns = {"delivery": fingerprint("payload"), "is_entry": is_entry()}
        return views.withColumns(derived_columns).drop("payload", "last_page_id")

    def process(self, batch: DataFrame, version: int) -> None:
        self._views.merge(version, batch)
        new_views = self._views.written_by(version)
        if not self.table.has_history(version):
            self.table.upsert(version, sessionize(new_views))
            return
        with cached(self._sessions_near(new_views, version)) as stale_sessions:
            self.table.upsert(
                version,
                sessionize(self._views_to_cut(new_views, stale_sessions)),
                stale_sessions.select(self.table.keys),
            )

    def _sessions_near(self, new_views: DataFrame, version: int) -> DataFrame:
        affected_ranges = new_views.groupBy("mid").agg(
            (F.min("ts") - SESSION_GAP_MS).alias("from_ts"),
            (F.max("ts") + SESSION_GAP_MS).alias("to_ts"),
        )

        def filter_overlapping(sessions: DataFrame) -> DataFrame:
            return join_lookup(sessions, affected_ranges, ["mid"], "inner").filter(
                "end_ts >= from_ts AND start_ts <= to_ts"
            )

        recent_sessions = self.table.past_rows(new_views.select("mid"), version).filter(
            F.col("end_ts") >= affected_ranges.agg(F.min("from_ts")).first()[0]
        )
        return filter_overlapping(
            self.table.lookup(
                filter_overlapping(recent_sessions).select(self.table.keys), version
            )
        )

    def _views_to_cut(
        self, new_views: DataFrame, stale_sessions: DataFrame
    ) -> DataFrame:
        """Return the views to re-sessionize: per device, all views in the range spanning its new views and stale sessions."""
        boundaries = (
            new_views.select("mid", *EVENT_ORDER)
            .union(stale_sessions.select("mid", "start_ts", "first_seq"))
            .union(stale_sessions.select("mid", "end_ts", "last_seq"))
        )
        sort_key = F.struct(*EVENT_ORDER)
        spans = boundaries.groupBy("mid").agg(
            F.min(sort_key).alias("span_start"), F.max(sort_key).alias("span_end")
        )
        min_ts, max_ts = boundaries.agg(F.min("ts"), F.max("ts")).first()
        views = self._views.lookup(new_views.select("mid")).filter(
            F.col("ts").between(min_ts, max_ts)
        )
        views_with_spans = join_lookup(views, spans, ["mid"], "inner")
        return views_with_spans.filter(
            sort_key.between(F.col("span_start"), F.col("span_end"))
        )

    def result(self) -> DataFrame:
        return self.table.read()


def visit_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate page views and group them into sessions with entry page, exit page, length and dwell time."""
    return Sessionizer(Warehouse(spark, output)).catch_up(
        stream_topic(spark, source, "topic_log")
    )
