"""Helpers for training MLlib models and storing their evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, sum_where
from reeltally.operators.frames import count_rows
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import StoredTable

_POINTS_PER_TASK = 250_000


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as an expression.

    Identical examples are aggregated into weighted rows, which gives the same fit and scans the
    input only once.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features)).alias(
        "point"
    )
    weighted_examples = materialize(
        count_rows(examples, [feature_array, label_col], "weight")
    )
    positives, total = weighted_examples.agg(
        sum_where(F.col(label_col), "weight"), coalesce_zero(F.sum("weight"))
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    label = F.col(label_col).cast("double").alias("label")
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    model = estimator.fit(
        weighted_examples.select(
            array_to_vector("point").alias("features"), label, "weight"
        )
    )
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * coef for feature, coef in zip(features, coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def with_cluster(
    df: DataFrame, key: str, features: Column, n_clusters: int, output_col: str
) -> DataFrame:
    """Add a zero-based k-means cluster ID, computed from the numeric array ``features``.

    Random initialisation depends on partitioning and row order, so rows are partitioned and sorted
    by ``key``, with a partition count based only on the row count. This makes the clusters
    reproducible across sessions.
    """
    if not (n_rows := df.count()):
        return df.withColumn(output_col, F.lit(0))
    vectorised = df.withColumn("_point", array_to_vector(features))
    points = vectorised.select(key, "_point")
    partitioned = points.repartition(
        n_rows // _POINTS_PER_TASK + 1, key
    ).sortWithinPartitions(key)
    # The default solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(k=n_clusters, solver="row", tol=0.01, maxIter=100, seed=1)
    estimator.setFeaturesCol("_point").setPredictionCol(output_col)
    return estimator.fit(partitioned).transform(vectorised).drop("_point")


def evaluate_roc_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the row count, the positive count and the area under the ROC curve.

    The AUC is exact: the fraction of positive-negative pairs ranked correctly, with ties as half.
    """
    score_counts = predictions.groupBy(probability_col).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    by_score = OrderedGroups(score_counts, [], [probability_col])
    ranked = by_score.fold(score_counts, below=sum_before(F.col("misses")))
    n_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return ranked.withColumn("beaten", F.col("below") + F.col("misses") / 2).agg(
        coalesce_zero(F.sum(F.col("hits") + F.col("misses"))).alias("held_out"),
        coalesce_zero(F.sum("hits")).alias("positives"),
        F.try_divide(F.sum(F.col("hits") * F.col("beaten")), n_pairs).alias(
            "area_under_roc"
        ),
    )


def result_table(model_folder: Folder) -> StoredTable:
    """Return the table that stores a model's latest output."""
    return StoredTable(model_folder / "result")


def quality_table(model_folder: Folder) -> StoredTable:
    """Return the table that stores the evaluation metrics for a model's latest output."""
    return StoredTable(model_folder / "quality")
