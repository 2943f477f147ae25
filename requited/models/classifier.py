"""Logistic regression helpers shared by the prediction jobs."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.sources.scratch import WorkingTable, scratch_scope

# Cap on the absolute predicted log odds, which also keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 9.0

log = logging.getLogger(__name__)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to the range ``[-limit, limit]``."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def count_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def smoothed_log_odds(successes: str, trials: str, prior: float = 2.0) -> Column:
    """Return the log odds of success with ``prior`` added to both outcome counts, or 0 if there is no data."""
    return F.log(
        (count_or_zero(successes) + prior)
        / (count_or_zero(trials) - count_or_zero(successes) + prior)
    )


def fit_probability(
    examples: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return a probability expression for any DataFrame with the same columns.

    If the training set is empty or has only one class, fall back to the smoothed positive rate.
    """
    feature_array = F.array(*[feature.cast("double") for feature in features])
    with scratch_scope():
        numeric_df = examples.select(
            F.col(label).cast("double").alias("label"), feature_array.alias("values")
        )
        training = WorkingTable(
            numeric_df, "examples", positives=F.count_if(F.col("label") == 1)
        )
        positives = training.measured["positives"]
        if positives in (0, training.count):
            log_odds = F.lit(
                math.log((positives + 1) / (training.count - positives + 1))
            )
        else:
            estimator = LogisticRegression(
                regParam=1e-4 + 5 / training.count, tol=1e-5, maxIter=50
            )
            model = estimator.fit(
                training.rows.select(
                    "label", array_to_vector(F.col("values")).alias("features")
                )
            )
            if model.summary.totalIterations >= estimator.getMaxIter():
                log.warning(
                    "the fit of %s has not converged in %d iterations",
                    label,
                    estimator.getMaxIter(),
                )
            terms = [
                feature.cast("double") * float(weight)
                for feature, weight in zip(features, model.coefficients)
            ]
            log_odds = sum(terms, F.lit(model.intercept))
    return logistic(clamp(log_odds, _MAX_LOG_ODDS))
