"""Comment fact tables, enriched with rating names and order details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import MINUTE_MS, format_partition_date, time_field
from tillhouse.functions.values import money, whole_number
from tillhouse.operators.folds import keep_latest_change
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.plans.dimensions.maintenance import (
    dim_hashed_key_export,
    join_exported_cell,
)
from tillhouse.sources.changes import parse_changes, field, fields
from tillhouse.sources.dimensions import (
    Loader,
    left_join_code_name,
    inner_join_code_name,
)
from tillhouse.sources.extracts import COMMENTS
from tillhouse.sources.tables import read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.joins import IncrementalIntervalJoin
from tillhouse.streaming.tables import AppendTable, UpsertTable

# Buyer rating codes: good, fair and bad.
RATING_CODES = ("1201", "1202", "1203")
GOOD_RATING_CODE = RATING_CODES[0]

# Schema of the fields that are parsed from a comment-order JSON record.
_PAIR_SCHEMA = (
    "comment_seq BIGINT, order_seq BIGINT, id BIGINT, op STRING, ts_ms BIGINT, user_id BIGINT, sku_id BIGINT, "
    "spu_id BIGINT, order_id BIGINT, appraise STRING, dic_name STRING, comment_txt STRING, create_time BIGINT, "
    "info_op STRING, info_tm_ms BIGINT, info_user_id STRING, info_province_id STRING, info_order_status STRING, "
    "info_total_amount STRING, info_trade_body STRING, ds STRING"
)


def get_current_comments(topic: DataFrame) -> DataFrame:
    """Return the latest version of each comment, excluding deleted comments."""
    return COMMENTS.latest(topic).filter("NOT is_deleted")


def join_rating_names(comment_changes: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add the rating name to comment changes, dropping deletes and ratings that are missing from the dictionary."""
    enriched = inner_join_code_name(
        comment_changes.filter("NOT is_deleted"), dim_store, "appraise", "appraise_name"
    )
    return enriched.selectExpr(
        "id",
        "user_id",
        "sku_id",
        "appraise",
        "appraise_name",
        "comment_txt",
        "commit_ms AS ts",
        "position",
    )


class CommentFacts(StreamJob):
    """Upserts each comment's latest version that has a known rating. Deletes are not propagated to the fact table."""

    name = "dwd_interaction_comment_info"

    def __init__(self, warehouse: Warehouse, store_loader: Loader) -> None:
        super().__init__(warehouse)
        self._store = store_loader
        self.fact = UpsertTable(
            self.spark, self.output_path(), COMMENTS.keys, internal=["position"]
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return COMMENTS.every(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        self.fact.merge(
            version, join_rating_names(batch, self._store()), keep_latest_change
        )

    def result(self) -> DataFrame:
        return self.fact.read()


def dwd_interaction_comment_info(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Maintain the comment fact table, enriched with rating names from the dictionary."""
    warehouse = Warehouse(spark, output)
    job = CommentFacts(warehouse, create_store_loader(warehouse, source, dimensions))
    return job.catch_up(stream_topic(spark, source, "topic_db"))


def comment_rating_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Look up each current comment's rating name by hashed key in the export of the current dictionary."""
    comments = get_current_comments(read_topic(spark, source, "topic_db")).select(
        "id", "sku_id", "appraise"
    )
    export = dim_hashed_key_export(spark, source, output)
    return join_exported_cell(comments, export, "dim_base_dic", "appraise", "dic_name")


def extract_comment_messages(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all non-delete comment changes, with the order id string as the join key `order_key`."""
    return changes.filter("source_table = 'comment_info' AND op != 'd'").select(
        field("order_id").alias("order_key"),
        F.col("msg_seq").alias("comment_seq"),
        "op",
        "ts_ms",
        *(
            whole_number(field(name)).alias(name)
            for name in ("id", "user_id", "sku_id", "spu_id", "order_id")
        ),
        *fields("nick_name", "appraise", "comment_txt"),
        time_field(field("create_time")).alias("create_time"),
        format_partition_date("ts_ms").alias("ds"),
        *extra_columns,
    )


def extract_order_messages(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all order changes with their full row image, and the order id string as the join key `order_key`."""
    return changes.filter("source_table = 'order_info'").selectExpr(
        "image.id AS order_key",
        "msg_seq AS order_seq",
        "op AS info_op",
        "ts_ms AS info_tm_ms",
        "image",
        *extra_columns,
    )


def encode_pair_records(pairs: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Serialize each pair as a JSON `record`, with the rating name and all order fields prefixed with `info_`."""
    enriched = left_join_code_name(
        pairs.drop("order_key"), dim_store, "appraise", "dic_name"
    )
    return enriched.select(
        _to_json_with_prefixed_image(enriched, "info_").alias("record")
    )


def decode_pair_records(records: DataFrame) -> DataFrame:
    """Parse the JSON records from `encode_pair_records` into typed columns."""
    pairs = records.select(F.inline(F.array(F.from_json("record", _PAIR_SCHEMA))))
    return pairs.withColumn("info_total_amount", money("info_total_amount"))


class CommentsWithOrders(StreamJob):
    """Interval-joins comment messages with the messages of their order and appends each pair as a JSON record."""

    name = "dwd_comment_order"
    reuses_batch = True

    def __init__(
        self, warehouse: Warehouse, store_loader: Loader, within_ms: int = MINUTE_MS
    ) -> None:
        super().__init__(warehouse)
        self._store = store_loader
        join_state_path = self.state_path("sides")
        self._join = IncrementalIntervalJoin(
            self.spark,
            join_state_path,
            ["order_key"],
            "ts_ms",
            "info_tm_ms",
            within_ms,
            within_ms,
        )
        self.records = AppendTable(self.spark, self.output_path(), file_format="text")

    def decode(self, stream: DataFrame) -> DataFrame:
        return parse_changes(stream, "comment_info", "order_info").select(
            "msg_seq", "source_table", "op", "ts_ms", "image"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        pairs = self._join.new_pairs(
            version, extract_comment_messages(batch), extract_order_messages(batch)
        )
        self.records.append(version, encode_pair_records(pairs, self._store()))

    def result(self) -> DataFrame:
        return decode_pair_records(self.records.read())


def _to_json_with_prefixed_image(df: DataFrame, prefix: str) -> Column:
    """Serialize each row as a flat JSON object, inlining the entries of `image` with `prefix` added to their keys."""
    columns = [column for column in df.columns if column != "image"]
    image_members = F.transform(
        F.filter(
            F.map_entries("image"),
            lambda entry: ~F.concat(F.lit(prefix), entry["key"]).isin(columns),
        ),
        lambda entry: _members(
            F.create_map(F.concat(F.lit(prefix), entry["key"]), entry["value"])
        ),
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", _members(F.struct(*columns)), image_members),
        F.lit("}"),
    )


def _members(value: Column) -> Column:
    """Serialize a struct or map as JSON without the outer braces."""
    return F.regexp_replace(F.to_json(value), r"\A\{|\}\z", "")


def comment_order_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Enrich each comment with its rating name and the changes to its order within one minute of the comment."""
    warehouse = Warehouse(spark, output)
    job = CommentsWithOrders(
        warehouse, create_store_loader(warehouse, source, dimensions)
    )
    return job.catch_up(stream_topic(spark, source, "topic_db"))
