"""Traffic aggregates over 10-second windows. A visitor or user is counted in the window of their first daily visit.

Each job streams either the raw log or, to avoid parsing it again, the page fact table in the `pages` directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND_MS
from tillhouse.operators.folds import aggregate_columns, keep_first_by
from tillhouse.plans.traffic.facts import add_event_date, read_page_stream
from tillhouse.plans.traffic.new_visitors import NewVisitorRepair
from tillhouse.sources.events import (
    EVENT_ORDER,
    events,
    is_entry,
    is_page_fact,
    get_login_events,
    get_page_views,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.summaries import (
    DailyDistinctCountJob,
    SummaryJob,
    WindowSummarySpec,
    as_additions,
)

WINDOW_MS = 10 * SECOND_MS
RETURN_AFTER_DAYS = 8

_AUDIENCE_COLUMNS = ("vc", "ch", "ar", "is_new")
_AUDIENCE_WINDOWS = WindowSummarySpec(
    WINDOW_MS,
    _AUDIENCE_COLUMNS,
    dict.fromkeys(["uv_ct", "sv_ct", "pv_ct", "dur_sum"], "bigint"),
)
_DEVICE_DAY_KEYS = ["cur_date", "mid"]


def aggregate_audience_windows(page_facts: DataFrame) -> DataFrame:
    """Compute the output of `AudienceSummary` in batch mode, from page facts that have a `cur_date` column."""
    first_views = keep_first_by(*EVENT_ORDER)(
        page_facts.select(*_DEVICE_DAY_KEYS, *EVENT_ORDER, *_AUDIENCE_COLUMNS),
        _DEVICE_DAY_KEYS,
    )
    return _AUDIENCE_WINDOWS.summarise(
        _build_audience_counts(as_additions(page_facts), as_additions(first_views))
    ).drop("input_ct")


def _build_audience_counts(views: DataFrame, first_views: DataFrame) -> DataFrame:
    common_columns = ["sign", "ts", *_AUDIENCE_COLUMNS]
    view_counts = views.select(
        *common_columns,
        is_entry().cast("int").alias("sv_ct"),
        F.lit(1).alias("pv_ct"),
        F.col("during_time").alias("dur_sum"),
    )
    return view_counts.unionByName(
        first_views.select(*common_columns, F.lit(1).alias("uv_ct")),
        allowMissingColumns=True,
    )


class AudienceSummary(SummaryJob):
    """Aggregate visitors, sessions, page views and dwell time by app version, channel, area and new-visitor flag."""

    name = "dws_traffic_vc_ch_ar_is_new_window"
    windows = _AUDIENCE_WINDOWS
    reuses_batch = True

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._repair = NewVisitorRepair(self)
        # A view is re-emitted when its `is_new` flag is corrected; `staleness` breaks the tie in favour of the newer row.
        reducer = keep_first_by(*EVENT_ORDER, "staleness")
        self._first_views = self.state("first_views", _DEVICE_DAY_KEYS, reducer)

    def decode(self, stream: DataFrame) -> DataFrame:
        """Select page views. For the raw log, also keep app starts: `is_new` repair needs each device's first event."""
        required_columns = [*_AUDIENCE_COLUMNS, "last_page_id", "during_time"]
        if is_page_fact(stream):
            return stream.select(
                *_DEVICE_DAY_KEYS,
                *EVENT_ORDER,
                *required_columns,
                "is_correction",
                "version",
            )
        return add_event_date(events(stream, *required_columns, "is_start"))

    def process(self, batch: DataFrame, version: int) -> None:
        if is_page_fact(batch):
            self._count(version, batch)
            return
        with self._repair.applied(version, batch) as repaired:
            self._count(
                version,
                repaired.filter("NOT is_start").withColumn("version", F.lit(version)),
            )

    def _count(self, version: int, views: DataFrame) -> None:
        candidates = views.select(
            *_DEVICE_DAY_KEYS,
            *EVENT_ORDER,
            *_AUDIENCE_COLUMNS,
            (-F.col("version")).alias("staleness"),
        )
        self._first_views.merge(version, candidates)
        retraction_columns = {
            "sign": F.lit(-1),
            "is_new": F.when(F.col("is_new") == "1", "0").otherwise("1"),
        }
        view_deltas = as_additions(views).unionByName(
            views.filter("is_correction").withColumns(retraction_columns)
        )
        self.add(
            version,
            _build_audience_counts(view_deltas, self._first_views.revisions(version)),
        )


class HomeDetailSummary(DailyDistinctCountJob):
    """Count daily unique visitors separately for the home page and for product detail pages."""

    name = "dws_traffic_home_detail_window"
    pages = ("home", "good_detail")
    keys = ("mid", "page_id")
    windows = WindowSummarySpec(
        WINDOW_MS, (), {f"{page}_uv_ct": "bigint" for page in pages}
    )

    def occurrences(self, stream: DataFrame) -> DataFrame:
        return get_page_views(stream, *self.pages, columns=["append_ms"])

    def counts(self) -> dict[str, Column]:
        return {
            f"{page}_uv_ct": (F.col("page_id") == page).cast("int")
            for page in self.pages
        }


class LoginSummary(SummaryJob):
    """Count daily unique logged-in users, and returning users whose previous login was at least eight days earlier.

    All login dates are kept in state, because a late-arriving login can change whether the next one is a return.
    """

    name = "dws_user_login_window"
    windows = WindowSummarySpec(WINDOW_MS, (), {"back_ct": "bigint", "uu_ct": "bigint"})

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._first_logins = self.state(
            "first_logins", ["uid", "cur_date"], aggregate_columns(ts=F.min)
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return add_event_date(get_login_events(stream)).select("uid", "cur_date", "ts")

    def process(self, batch: DataFrame, version: int) -> None:
        self._first_logins.merge(version, batch)
        previous_date = F.lag("cur_date").over(
            Window.partitionBy("uid", "sign").orderBy("cur_date")
        )
        is_returning = F.date_diff("cur_date", previous_date) >= RETURN_AFTER_DAYS
        login_deltas = self._first_logins.revisions(version, group=["uid"])
        self.add(
            version,
            login_deltas.withColumns(
                {"back_ct": is_returning.cast("int"), "uu_ct": F.lit(1)}
            ),
        )


def dws_traffic_vc_ch_ar_is_new_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pages: str | None = None,
) -> DataFrame:
    """Aggregate traffic by 10-second window, app version, channel, area and new-visitor flag."""
    return AudienceSummary(Warehouse(spark, output)).catch_up(
        read_page_stream(spark, source, pages)
    )


def dws_traffic_home_detail_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pages: str | None = None,
) -> DataFrame:
    """Count daily unique visitors to the home page and to product detail pages, by 10-second window."""
    return HomeDetailSummary(Warehouse(spark, output)).catch_up(
        read_page_stream(spark, source, pages)
    )


def dws_user_login_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pages: str | None = None,
) -> DataFrame:
    """Count daily unique logged-in users and those returning after eight or more days, by 10-second window."""
    return LoginSummary(Warehouse(spark, output)).catch_up(
        read_page_stream(spark, source, pages)
    )
