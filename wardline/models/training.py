"""Helpers for model training, persistence and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from wardline.functions.labels import alias_columns
from wardline.operators.groups import lower_median
from wardline.sources.warehouse import DraftVersion, Version

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of the number of conditions or hospitals,
# avoids collecting a vocabulary, and needs no special handling for unseen or null values.
NUM_HASHED_FEATURES = 2**14

# Each iteration scans the training data, so stop once the loss has nearly converged.
CONVERGENCE_PARAMS = {"maxIter": 300, "tol": 1e-4}


def metrics_table(model_name: str) -> str:
    """Return the name of the single-row table with the metrics of the model's latest training run."""
    return f"{model_name}_metrics"


def build_feature_hashing_pipeline(
    feature_cols: Iterable[str], estimator: Estimator
) -> Pipeline:
    """Build a pipeline that hashes `feature_cols`, treating strings and booleans as categorical and the rest as numeric."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator])


def build_kmeans_pipeline(
    feature_cols: Iterable[str], k: int, output_col: str
) -> Pipeline:
    """Build a pipeline that standardizes `feature_cols` into `point` and writes the cluster ID to `output_col`."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="traits"),
            StandardScaler(inputCol="traits", outputCol="point", withMean=True),
            # The block solver fails when there are fewer distinct points than clusters.
            KMeans(
                featuresCol="point",
                predictionCol=output_col,
                k=k,
                seed=0,
                maxIter=300,
                tol=0.01,
                solver="row",
            ),
        ]
    )


def fit_and_store(
    draft: DraftVersion, name: str, pipeline: Pipeline, train_df: DataFrame
) -> PipelineModel | None:
    """Fit the pipeline and save the model in the draft under `name`. Return None if `train_df` is empty.

    Records for `has_converged` whether the fit converged before the iteration limit, and logs a warning if not.
    """
    if train_df.isEmpty():
        logger.warning("%s has no rows to learn from", name)
        return None
    model = pipeline.fit(train_df)
    iterations = _get_iteration_count(model)
    converged = draft.progress[f"converged {name}"] = (
        iterations < model.stages[-1].getMaxIter()
    )
    if not converged:
        logger.warning("%s had not converged after %d iterations", name, iterations)
    model_dir = draft.new_folder(f"{name}_model")
    model.save(model_dir)
    draft.progress[f"model {name}"] = model_dir.removeprefix(f"{draft.root}/")
    return model


def load_model(version: Version, name: str) -> PipelineModel:
    """Load the fitted pipeline published with the given warehouse version."""
    return PipelineModel.load(f"{version.root}/{version.progress[f'model {name}']}")


def has_converged(version: Version, name: str) -> bool:
    return version.progress[f"converged {name}"]


def report(
    draft: DraftVersion, name: str, scored_df: DataFrame, metrics: Mapping[str, Column]
) -> None:
    """Compute evaluation `metrics` over `scored_df`, write them to the metrics table and log them."""
    metrics_df = draft.replace(
        metrics_table(name),
        scored_df.agg(count("*").alias("scored_rows"), *alias_columns(metrics)),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, metrics_df.first().asDict())


def mae_with_median_baseline(
    train_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, Column]:
    """Return mean absolute error expressions for the model and for a baseline that predicts the training median."""
    actual = col(label_col).cast("double")
    # Derive the upper median from the lower median of the negated values.
    signed_df = train_df.select(label_col, explode(lit([1, -1])).alias("sign"))
    medians = lower_median(
        signed_df.withColumn(label_col, col(label_col) * col("sign")),
        ["sign"],
        label_col,
        "middle",
    )
    median = medians.agg(avg(expr("double(middle * sign)"))).first()[0]
    return {
        "model_error": avg(F.abs(actual - col(prediction_col))),
        "baseline_error": avg(F.abs(actual - lit(median))),
    }


def _get_iteration_count(model: PipelineModel) -> int:
    last_stage = model.stages[-1]
    return (
        last_stage.summary.numIter
        if isinstance(last_stage, KMeansModel)
        else last_stage.summary.totalIterations
    )
