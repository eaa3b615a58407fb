"""Cross-fitted logistic regression that gives every example an out-of-fold prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.session import run_concurrently

NUM_FOLDS = 3
# Every iteration is a Spark job, so a small training set is coalesced into few partitions.
ROWS_PER_TRAINING_TASK = 100_000


@dataclass(frozen=True)
class CrossFitResult:
    """Examples with out-of-fold class probabilities in ``chances``, and a model trained on all labelled examples."""

    scored: DataFrame
    model: LogisticRegressionModel


def cross_fit(
    examples: DataFrame,
    group_columns: Sequence[str],
    estimator: LogisticRegression,
    classes: int,
    width: int,
) -> CrossFitResult:
    """Cross-fit on (features, label) rows; rows with a null label are scored but excluded from training.

    Rows with equal ``group_columns`` values share a fold, and each fold is scored by a model trained on the others.
    """
    with_folds = materialize(
        examples.withColumn(
            "fold", F.pmod(F.xxhash64(*group_columns), F.lit(NUM_FOLDS))
        )
    )
    # Most examples are duplicates, so train on the distinct ones, weighted by their counts.
    weighted = materialize_with_metrics(
        with_folds.filter("label IS NOT NULL")
        .groupBy("fold", "features", "label")
        .count()
    )
    # One zero-vector example per class keeps the fit well defined when a class, or all labels, are missing.
    prior = examples.sparkSession.range(classes, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), width)),
        F.col("id").cast("double"),
        F.lit(1),
    )

    def fit_excluding_fold(fold: int) -> LogisticRegressionModel:
        training = weighted.frame.filter(f"fold != {fold}").drop("fold").union(prior)
        return (
            estimator.copy()
            .setWeightCol("count")
            .fit(training.coalesce(weighted.rows // ROWS_PER_TRAINING_TASK + 2))
        )

    *fold_models, final_model = run_concurrently(
        examples.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in range(NUM_FOLDS + 1)),
    )
    scored_folds = (
        with_probabilities(model, with_folds.filter(f"fold = {fold}"))
        for fold, model in enumerate(fold_models)
    )
    return CrossFitResult(
        reduce(DataFrame.union, scored_folds).drop("fold"), final_model
    )


def with_probabilities(
    model: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Replace ``features`` with ``chances``, the array of predicted class probabilities."""
    passthrough = [name for name in examples.columns if name != "features"]
    return model.transform(examples).select(
        *passthrough, vector_to_array("probability").alias("chances")
    )
