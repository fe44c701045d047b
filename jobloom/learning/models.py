"""Linear bag-of-words models trained with Spark ML.

Each takes examples with `tokens`, `label` and `is_training`, fits on the training rows and returns
predictions for the rest. Feature hashing fixes the model size regardless of row count or
vocabulary size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    size,
    zip_with,
)

from jobloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for feature hashing and model fitting.

    Attributes:
        features: number of hash buckets; increase it as the vocabulary grows.
        max_iterations, tolerance: a fit ends when its loss converges within `tolerance`; otherwise
            it stops with a warning after `max_iterations`.
        prior_strength: L2 penalty, divided by the training row count so it weakens with more data.
    """

    features: int = 1 << 15
    max_iterations: int = 60
    tolerance: float = 1e-3
    prior_strength: float = 5.0


def with_bigrams(words: Column | str) -> Column:
    """Return the words followed by their bigrams."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    return concat(words, bigrams)


class _HashedDataset:
    """Materialized hashed features, split for training and scoring, with training label stats."""

    def __init__(self, examples: DataFrame, settings: ModelSettings):
        hasher = HashingTF(
            numFeatures=settings.features,
            binary=True,
            inputCol="tokens",
            outputCol="features",
        )
        hashed_df = materialize(hasher.transform(examples).drop("tokens"), "examples")
        self.training = hashed_df.filter("is_training").selectExpr(
            "features", "double(label) AS label"
        )
        self.others = hashed_df.filter("NOT is_training")
        training_count, self.mean_label, self.labels_vary = self.training.agg(
            count("*"), avg("label"), F.min("label") < F.max("label")
        ).first()
        # Disable standardization so that rare tokens are regularized the most.
        self.solver_settings = {
            "regParam": settings.prior_strength / max(training_count, 1),
            "standardization": False,
            "maxIter": settings.max_iterations,
            "tol": settings.tolerance,
        }

    def predicted_by(self, estimator: Estimator) -> DataFrame:
        model = estimator.setParams(**self.solver_settings).fit(self.training)
        if model.summary.totalIterations >= model.getMaxIter():
            log.warning(
                "the fit stopped at its limit of %d iterations", model.getMaxIter()
            )
        return model.transform(self.others)

    def constant(self, default: float) -> Column:
        return lit(default if self.mean_label is None else self.mean_label)


def classify(
    examples: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add the `probability` that a row's boolean `label` is true."""
    dataset = _HashedDataset(examples, settings)
    if not dataset.labels_vary:
        return dataset.others.withColumn("probability", dataset.constant(0.5))
    scored_df = dataset.predicted_by(LogisticRegression())
    return scored_df.withColumn("probability", vector_to_array("probability")[1])


def regress(
    examples: DataFrame, default: float, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add a `prediction` of the numeric `label`, using `default` if there are no training rows."""
    dataset = _HashedDataset(examples, settings)
    if not dataset.labels_vary:
        return dataset.others.withColumn("prediction", dataset.constant(default))
    return dataset.predicted_by(LinearRegression(solver="l-bfgs"))
