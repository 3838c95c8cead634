"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.session import checkpoint_with_metrics

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 500
TOLERANCE = 1e-4


def _prepare_training_set(
    rows: DataFrame, label: Column, features: Sequence[Column]
) -> tuple:
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    training_df = rows.select(
        label.cast("double").alias("label"), feature_vector.alias("features")
    )
    return checkpoint_with_metrics(
        training_df.filter(F.isnotnull("label")),
        total=F.zeroifnull(F.sum("label")),
        varies=F.min("label") < F.max("label"),
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning("%s has not converged in %d iterations", model, MAX_ITERATIONS)
    terms = zip(model.coefficients.toArray().tolist(), features)
    return sum(
        (weight * x.cast("double") for weight, x in terms), F.lit(model.intercept)
    )


def _constant_prediction(value: float, num_examples: int) -> Column:
    logger.warning(
        "No model can be fitted to %d equal labels; predicting %g", num_examples, value
    )
    return F.lit(value)


def fit_probability(
    rows: DataFrame, label: Column, features: Sequence[Column], penalty: float = 1e-3
) -> Column:
    """Fit a logistic regression on non-null labels and return the predicted probability.

    Smaller training sets get stronger regularization. If either class is missing, log a
    warning and return the Laplace-smoothed positive rate.
    """
    training_df, stats = _prepare_training_set(rows, label, features)
    if not stats["varies"]:
        return _constant_prediction(
            (stats["total"] + 1) / (stats["rows"] + 2), stats["rows"]
        )
    penalty = max(penalty, 1 / stats["rows"])
    estimator = LogisticRegression(
        regParam=penalty, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    return 1 / (1 + F.exp(-_linear_predictor(estimator.fit(training_df), features)))


def fit_robustly(rows: DataFrame, label: Column, features: Sequence[Column]) -> Column:
    """Fit a Huber regression on non-null labels and return the prediction.

    Smaller training sets get stronger regularization. With fewer than two distinct labels, log a
    warning and return the constant label, or zero if the training set is empty.
    """
    training_df, stats = _prepare_training_set(rows, label, features)
    if not stats["varies"]:
        return _constant_prediction(
            stats["total"] / max(stats["rows"], 1), stats["rows"]
        )
    estimator = LinearRegression(
        loss="huber", regParam=1 / stats["rows"], maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    return _linear_predictor(estimator.fit(training_df), features)
