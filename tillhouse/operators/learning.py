"""Training, saving and scoring naive Bayes classifiers with MLlib, and building their sparse features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.functions.values import safe_divide
from tillhouse.operators.joins import join_lookup
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse


def build_feature_index(df: DataFrame, feature: str) -> DataFrame:
    """Assign each distinct value of `feature` a zero-based index, `slot`. The result has one row per model weight."""
    return (
        df.select(feature)
        .distinct()
        .withColumn("slot", F.row_number().over(Window.orderBy(feature)) - 1)
    )


def build_sparse_vectors(
    df: DataFrame, key: str, weight: str, feature_index: DataFrame
) -> DataFrame:
    """Build a sparse `features` vector of summed weights per key, using the materialized `feature_index`."""
    size = max(feature_index.count(), 1)
    indexed = join_lookup(
        df, feature_index, feature_index.drop("slot").columns, "inner"
    )
    entries = indexed.groupBy(key, "slot").agg(
        F.sum(weight).cast("double").alias("weight")
    )
    collected = entries.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("entries")
    )
    # No SQL function builds a sparse vector, but Spark can parse one from JSON, which avoids a Python UDF.
    vector_struct = F.expr(
        f"named_struct('type', 0, 'size', {size}, 'indices', entries.slot, 'values', entries.weight)"
    )
    vector = F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
    return collected.select(key, vector.alias("features"))


def assign_split(label: Column, is_held_out: Column) -> Column:
    """Return 'unlabelled' if the label is null, otherwise 'test' for held-out rows and 'train' for the rest."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


class PersistedClassifier:
    """A multinomial naive Bayes model saved under `models/<name>`. Training is single-pass and deterministic."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._folder = f"models/{name}"

    def train(self, examples: DataFrame, labels: Sequence[str]) -> None:
        """Fit a model that predicts `label` (one of `labels`) from `features`, and save it with the observed labels."""
        observed_labels = sorted(
            examples.filter(F.col("label").isin(*labels))
            .agg(F.collect_set("label"))
            .first()[0]
        )
        if observed_labels:
            indexed = examples.withColumn(
                "label", F.array_position(F.lit(observed_labels), F.col("label")) - 1
            )
            model = NaiveBayes(smoothing=_compute_smoothing(examples)).fit(
                indexed.filter("label >= 0")
            )
            model.write().overwrite().save(self._warehouse.path(self._folder, "model"))
        one_row = self._warehouse.spark.range(1, numPartitions=1)
        self._warehouse.replace(
            f"{self._folder}/labels",
            one_row.select(
                F.lit(observed_labels).cast("array<string>").alias("labels")
            ),
        )

    def vectors(self, df: DataFrame, key: str, feature: str, weight: str) -> DataFrame:
        """Index all values of `feature`, save the index with the model, and apply `build_sparse_vectors`."""
        feature_index = self._warehouse.replace(
            f"{self._folder}/slots", build_feature_index(df, feature)
        )
        return build_sparse_vectors(df, key, weight, feature_index)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `probabilities`, a map keyed by label, and `predicted`, the most likely label.

        Both are null if there was no training data.
        """
        reader = self._warehouse.spark.read.schema("labels ARRAY<STRING>")
        labels = (
            reader.parquet(self._warehouse.path(self._folder, "labels")).first().labels
        )
        passthrough_columns = [column for column in df.columns if column != "features"]
        if not labels:
            null_exprs = [
                "CAST(NULL AS MAP<STRING, DOUBLE>) AS probabilities",
                "CAST(NULL AS STRING) AS predicted",
            ]
            return df.selectExpr(*passthrough_columns, *null_exprs)
        scored = NaiveBayesModel.load(
            self._warehouse.path(self._folder, "model")
        ).transform(df)
        return scored.select(
            *passthrough_columns,
            F.map_from_arrays(
                F.lit(labels), vector_to_array(F.col("probability"))
            ).alias("probabilities"),
            F.lit(labels)[F.col("prediction").cast("int")].alias("predicted"),
        )

    def train_and_score(self, df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Train on the rows whose `fold` is 'train', then save the scores of all rows and the accuracy on 'test'."""
        df = materialize(df, "examples")
        self.train(df.filter("fold = 'train'"), labels)
        scores = self._warehouse.replace(f"{self._folder}/scores", self.score(df))
        correct_count = F.count_if(F.col("predicted") == F.col("label"))
        accuracy = scores.filter("fold = 'test'").agg(
            F.count("*").alias("test_count"),
            safe_divide(correct_count, F.count("*")).alias("accuracy"),
        )
        self._warehouse.replace(f"{self._folder}/accuracy", accuracy)
        return scores


def _compute_smoothing(examples: DataFrame) -> float:
    """Return the additive smoothing value: one pseudo-count per observed feature, spread over all features.

    Most features have a zero count, so a full pseudo-count for each would outweigh the evidence for rare labels.
    """
    feature_totals = examples.agg(Summarizer.sum(F.col("features"))).first()[0]
    return max(feature_totals.numNonzeros(), 1) / len(feature_totals)
