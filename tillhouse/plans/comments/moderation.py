"""Load the sensitive-word list, and detect and mask its words in comments.

Words are matched as literal substrings, ignoring ASCII case.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.spans import covered_stretches, word_counts
from tillhouse.functions.text import lower_ascii
from tillhouse.operators.folds import keep_latest_change
from tillhouse.operators.word_search import with_word_spans
from tillhouse.plans.comments.facts import get_current_comments
from tillhouse.plans.dimensions.loader import create_store_loader
from tillhouse.session import cached
from tillhouse.sources.dimensions import Loader, make_table_loader, left_join_code_name
from tillhouse.sources.extracts import COMMENTS
from tillhouse.sources.tables import read_table, read_topic, stream_topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.words import (
    read_text_objects,
    parse_sensitive_words,
    filter_sensitive_word_files,
    sensitive_words,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.tables import UpsertTable

_log = logging.getLogger(__name__)

_HITS_TYPE = pa.list_(
    pa.struct(
        [
            ("word", pa.string()),
            ("hit_count", pa.int32()),
            ("first_position", pa.int32()),
        ]
    )
)
_MASK_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sensitive_word_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Overwrite the sensitive-word table from the source's text objects, or from the files in `bucket`.

    The counts of files read, entries kept and words stored are logged and written to a report table.
    """
    warehouse = Warehouse(spark, output)
    word_files = (
        read_text_objects(spark, bucket)
        if bucket
        else read_table(spark, source, "word_files")
    )
    stored_words = warehouse.replace("sensitive_words", sensitive_words(word_files))
    dfs_by_metric = {
        "files_read": filter_sensitive_word_files(word_files),
        "pieces_kept": parse_sensitive_words(word_files),
        "words_stored": stored_words,
    }
    counts = [
        df.agg(F.count("*")).scalar().alias(name) for name, df in dfs_by_metric.items()
    ]
    report = warehouse.replace(
        "sensitive_words_report", spark.range(1, numPartitions=1).select(counts)
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info("loaded sensitive words: %s", report.first().asDict())
    return stored_words


def _get_lowercase_words(word_files: DataFrame) -> DataFrame:
    return (
        parse_sensitive_words(word_files)
        .select(lower_ascii("word").alias("word"))
        .distinct()
    )


def sensitive_comment_hits(spark: SparkSession, source: str) -> DataFrame:
    """Find every sensitive word in the current comments, with its hit count and first position."""
    comments = get_current_comments(read_topic(spark, source, "topic_db"))
    words = _get_lowercase_words(read_table(spark, source, "word_files"))
    with_hits = with_word_spans(
        comments, lower_ascii("comment_txt"), words, word_counts, _HITS_TYPE, "hits"
    )
    hits = with_hits.select(
        F.col("id").alias("comment_id"), "user_id", F.inline("hits")
    )
    return hits.select("comment_id", "word", "user_id", "hit_count", "first_position")


def mask_sensitive_words(comments: DataFrame, word_files: DataFrame) -> DataFrame:
    """Add `masked_txt` (each character of a sensitive word replaced by '*'), `masked_count` and `flagged`."""
    text = lower_ascii("comment_txt")
    with_spans = with_word_spans(
        comments,
        text,
        _get_lowercase_words(word_files),
        covered_stretches,
        _MASK_SPANS_TYPE,
        "covered",
    )
    # For each span, emit the unmasked text before it and then its asterisks. Append the remaining text at the end.
    prev_span_end = "coalesce(get(covered, place - 1).end, 0)"
    masked_txt = F.expr(f"""array_join(transform(covered, (stretch, place) ->
                substring(comment_txt, {prev_span_end} + 1, stretch.start - {prev_span_end})
                || repeat('*', stretch.end - stretch.start)), '')
            || substring(comment_txt, coalesce(array_max(covered.end), 0) + 1)""")
    masked_count = F.expr(
        "coalesce(aggregate(covered, 0, (sum, stretch) -> sum + stretch.end - stretch.start), 0)"
    )
    mask_columns = {
        "masked_txt": masked_txt,
        "masked_count": masked_count,
        "flagged": masked_count > 0,
    }
    return with_spans.withColumns(mask_columns).drop("covered")


class CommentModeration(StreamJob):
    """Publishes masked current comments, and queues flagged ones for review with their original text.

    The word list and the code dictionary are reloaded for each micro-batch.
    """

    name = "ads_comment"

    def __init__(self, warehouse: Warehouse, word_files: Loader, store: Loader) -> None:
        super().__init__(warehouse)
        self._word_files = word_files
        self._store = store
        self._comments = self.state("comments", COMMENTS.keys, keep_latest_change)
        self.published = UpsertTable(self.spark, self.output_path(), COMMENTS.keys)
        self.review_queue = UpsertTable(
            self.spark, self.output_path("review"), COMMENTS.keys
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return COMMENTS.every(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        self._comments.merge(version, batch)
        enriched = left_join_code_name(
            self._comments.touched_by(version),
            self._store(),
            "appraise",
            "appraise_name",
        )
        changed_ids = self._comments.written_by(version).select("id")
        with cached(
            mask_sensitive_words(enriched.filter("NOT is_deleted"), self._word_files())
        ) as comments:
            public_comments = comments.select(
                "id",
                "user_id",
                "sku_id",
                "appraise_name",
                "masked_txt",
                "masked_count",
                "flagged",
            )
            self.published.upsert(version, public_comments, replacing=changed_ids)
            flagged = comments.filter("flagged").select(
                "id", "user_id", "sku_id", "comment_txt", "masked_txt"
            )
            self.review_queue.upsert(version, flagged, replacing=changed_ids)

    def result(self) -> DataFrame:
        return self.published.read()


def comment_moderation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dimensions: str | None = None,
) -> DataFrame:
    """Publish incoming comments with sensitive words masked, and queue flagged ones for review."""
    warehouse = Warehouse(spark, output)
    word_files = make_table_loader(spark, source, "word_files")
    job = CommentModeration(
        warehouse, word_files, create_store_loader(warehouse, source, dimensions)
    )
    return job.catch_up(stream_topic(spark, source, "topic_db"))
