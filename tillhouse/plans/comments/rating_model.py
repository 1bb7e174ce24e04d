"""Text classifier that predicts comment ratings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.spans import HAN_PATTERN
from tillhouse.functions.text import fold_width_and_case, trim
from tillhouse.operators.learning import PersistedClassifier, assign_split
from tillhouse.plans.comments.facts import RATING_CODES, get_current_comments
from tillhouse.sources.tables import read_topic
from tillhouse.sources.warehouse import Warehouse

_FEATURE_COUNT = 2**17


def add_text_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add `features`, a binary hashed vector of the text's words, symbols, and Han unigrams and bigrams.

    Character bigrams approximate Han words, so no segmentation dictionary is needed.
    """
    normalized = fold_width_and_case(text_col)
    terms = F.concat(
        F.regexp_extract_all(normalized, F.lit(rf"([a-z0-9]+|{HAN_PATTERN}|\p{{So}})")),
        F.regexp_extract_all(normalized, F.lit(f"(?=({HAN_PATTERN}{{2}}))")),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")


def comment_appraise_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a rating classifier on comment text and score every non-blank comment, including auto-rated ones.

    Comments whose id ends in 0 or 5 are held out to measure accuracy.
    """
    comments = get_current_comments(read_topic(spark, source, "topic_db")).filter(
        trim("comment_txt") != ""
    )
    label = F.when(F.col("appraise").isin(*RATING_CODES), F.col("appraise"))
    split = assign_split(label, F.right("id", F.lit(1)).isin("0", "5"))
    examples = add_text_features(comments, "comment_txt").select(
        "id", split.alias("fold"), label.alias("label"), "features"
    )
    predictions = PersistedClassifier(
        Warehouse(spark, output), "comment_rating"
    ).train_and_score(examples, RATING_CODES)
    return predictions.selectExpr(
        "id", "fold", "label AS stated_appraise", "predicted AS predicted_appraise"
    )
