"""Repair the new-visitor flag.

An app that has lost its local data reports its device as new again. `is_new` = '1' is therefore valid only on the
date of the device's first event, and only if that event was also flagged '1'; otherwise it is reset to '0'.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_shop_date, to_shop_date
from tillhouse.operators.folds import keep_first_by
from tillhouse.operators.joins import join_lookup
from tillhouse.session import cached
from tillhouse.sources.events import EVENT_ORDER
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import AppendTable

FIRST_EVENT_COLUMNS = ("mid", *EVENT_ORDER, "is_new")


def first_events(events: DataFrame) -> DataFrame:
    """Return the earliest event for each device."""
    return keep_first_by(*EVENT_ORDER)(events.select(*FIRST_EVENT_COLUMNS), ["mid"])


def repair_new_visitor_flag(events: DataFrame, earliest_events: DataFrame) -> DataFrame:
    """Repair `is_new` in `events` using `earliest_events`, the first event of each device."""
    extra_columns = [
        column
        for column in earliest_events.columns
        if column not in FIRST_EVENT_COLUMNS
    ]
    new_visitor_dates = earliest_events.select(
        "mid",
        F.when(F.col("is_new") == "1", to_shop_date("ts")).alias("_new_on"),
        *extra_columns,
    )
    is_false_positive = (F.col("is_new") == "1") & ~to_shop_date("ts").eqNullSafe(
        F.col("_new_on")
    )
    joined = join_lookup(events, new_visitor_dates, ["mid"], "inner")
    return joined.withColumn(
        "is_new", F.when(is_false_positive, "0").otherwise(F.col("is_new"))
    ).drop("_new_on")


class NewVisitorRepair:
    """Repairs `is_new` in a streaming job, where a late event can become its device's first event.

    This can only affect events that reported `is_new` = '1' on the device's previous first-seen date.
    Those events are kept in state; all others are final on arrival.
    """

    def __init__(self, job: StreamJob) -> None:
        self._firsts = job.state("first_events", ["mid"], keep_first_by(*EVENT_ORDER))
        self._claims = AppendTable(
            job.spark, job.state_path("new_visitor_claims"), partition_by="cur_date"
        )

    @contextmanager
    def applied(self, version: int, events: DataFrame) -> Iterator[DataFrame]:
        """Yield the repaired batch, computing the repair once for all actions in the block. Requires `cur_date`.

        The result also includes earlier events whose flag now flips between '0' and '1', marked by `is_correction`.
        Only a '1' can be wrong, so all other events bypass the join and are not cached again.
        """
        self._firsts.merge(version, events.select(*FIRST_EVENT_COLUMNS))
        incoming = events.withColumn("is_correction", F.lit(False))
        is_flagged_new = F.col("is_new").eqNullSafe("1")
        with cached(self._firsts.revisions(version)) as revisions:
            earliest_events = (
                revisions.filter("sign = 1")
                .drop("sign")
                .withColumn("first_day", to_shop_date("ts"))
            )
            repaired = repair_new_visitor_flag(
                incoming.filter(is_flagged_new), earliest_events
            )
            if self._claims.has_history(version):
                corrections = self._flipped(version, revisions).withColumn(
                    "is_correction", F.lit(True)
                )
                repaired = repaired.unionByName(corrections, allowMissingColumns=True)
            with cached(repaired):
                # Store these events with their original flag. The write also warms the cache for the caller's actions.
                first_day_events = repaired.filter(
                    to_shop_date("ts") == F.col("first_day")
                ).withColumn("is_new", F.lit("1"))
                self._claims.append(version, first_day_events.select(events.columns))
                yield incoming.filter(~is_flagged_new).unionByName(
                    repaired.drop("first_day")
                )

    def _flipped(self, version: int, revisions: DataFrame) -> DataFrame:
        net_revisions = revisions.groupBy(*FIRST_EVENT_COLUMNS).agg(
            F.sum("sign").alias("sign")
        )
        retracted_keys = net_revisions.filter("sign = -1").select(
            "mid", format_shop_date("ts").alias("cur_date")
        )
        before_and_after = repair_new_visitor_flag(
            self._claims.lookup(retracted_keys, version), revisions
        )
        net_changes = before_and_after.groupBy(
            before_and_after.drop("sign").columns
        ).agg(F.sum("sign").alias("sign"))
        return net_changes.filter("sign = 1").drop("sign")
