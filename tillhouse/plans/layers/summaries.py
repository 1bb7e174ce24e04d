"""Summaries built from shared fact tables, so that each topic is parsed only once."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import MONEY_TOTAL_TYPE
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.plans.search.keywords import KeywordSummary
from tillhouse.plans.trade.carts import CartAdditions, CartUserSummary
from tillhouse.plans.trade.order_lines import maintained_order_lines
from tillhouse.plans.trade.windows import ProvinceSummary, SkuSummary
from tillhouse.plans.traffic.facts import PAGES, LogSplitter
from tillhouse.plans.traffic.windows import (
    AudienceSummary,
    HomeDetailSummary,
    LoginSummary,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.dimensions import make_table_loader
from tillhouse.sources.tables import stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.summaries import SummaryJob

_WINDOW_COLUMNS = ["stt", "edt", "cur_date"]
_GROUP_COLUMNS = [*KeywordSummary.windows.groups, *AudienceSummary.windows.groups]


def warehouse_summaries_from_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Materialize the page and cart facts once, then stream them into the four traffic summaries and the cart summary.

    Returns one row per stored summary row and measure. The summaries are written to the `from_facts` subdirectory,
    separate from those computed directly from the raw topics.
    """
    fact_warehouse = Warehouse(spark, output)
    log_splitter = LogSplitter(fact_warehouse)
    cart_job = CartAdditions(fact_warehouse)
    run_concurrently(
        spark,
        partial(log_splitter.run, stream_topic(spark, source, "topic_log")),
        partial(cart_job.run, stream_topic(spark, source, "topic_db")),
    )
    summary_warehouse = Warehouse(spark, fact_warehouse.path("from_facts"))
    pages = log_splitter.facts[PAGES]
    fact_by_job = {
        KeywordSummary(
            summary_warehouse, make_table_loader(spark, source, "word_files")
        ): pages,
        AudienceSummary(summary_warehouse): pages,
        HomeDetailSummary(summary_warehouse): pages,
        LoginSummary(summary_warehouse): pages,
        CartUserSummary(summary_warehouse): cart_job.log,
    }
    run_concurrently(
        spark, *(partial(job.run, fact.stream()) for job, fact in fact_by_job.items())
    )
    measures = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(_unpivot_measures, fact_by_job),
    )
    return measures.select(
        "summary_name", *_WINDOW_COLUMNS, *_GROUP_COLUMNS, "measure", "measure_value"
    )


def _unpivot_measures(job: SummaryJob) -> DataFrame:
    unpivoted = job.result().unpivot(
        [*_WINDOW_COLUMNS, *job.windows.groups],
        list(job.windows.measures),
        "measure",
        "measure_value",
    )
    return unpivoted.withColumn("summary_name", F.lit(job.name))


def trade_summary_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lines: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Update the SKU and province summaries and publish them as JSON Lines that other tools can load directly.

    Returns every record in the `published/<summary>` directories as an external consumer would read it.
    """
    warehouse = Warehouse(spark, output)
    order_lines = maintained_order_lines(warehouse, source, lines)
    dimension_loader = create_store_loader(warehouse, source, dimensions)
    jobs = [
        summary_cls(warehouse, dimension_loader).publishing()
        for summary_cls in (SkuSummary, ProvinceSummary)
    ]
    run_concurrently(
        spark, *(partial(job.run, order_lines.signed_stream()) for job in jobs)
    )
    return reduce(DataFrame.unionByName, map(_read_published_rows, jobs))


def _read_published_rows(job: SummaryJob) -> DataFrame:
    (group_column,) = job.windows.groups
    record = F.from_json(
        "value",
        f"stt STRING, {group_column} STRING, cur_date STRING, order_amount {MONEY_TOTAL_TYPE}",
    )
    return job.published().select(
        F.lit(job.name).alias("summary_name"),
        record["stt"].alias("stt"),
        record[group_column].alias("group_id"),
        record["cur_date"].alias("cur_date"),
        record["order_amount"].alias("order_amount"),
        F.array_join(F.sort_array(F.json_object_keys("value")), ",").alias(
            "field_names"
        ),
        F.col("value").alias("record_json"),
    )
