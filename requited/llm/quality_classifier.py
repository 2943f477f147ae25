"""Text quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian. High-quality text clusters tightly, while low-quality text deviates in many
directions. A linear decision boundary cannot capture this, but per-class covariances can. Fitting needs only
per-class sums and cross products, so it takes a single aggregation over all labelled rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import map_text_chunks, sum_vectors
from requited.llm.text_stats import SYMBOLS, TextStats
from requited.llm.words import Words
from requited.sources.scratch import materialize

FEATURES = (
    "length",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "stops",
    "short_words",
    "bare_signs",
    "echoes",
    "repeated_words",
    "duplicate_lines",
)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """QDA model for labels 0 and 1, storing each class's mean and the inverse Cholesky factor of its covariance.

    The factors are precomputed, so scoring costs two small matrix products. ``offsets`` holds each class's log prior
    minus half the log determinant of its covariance.
    """

    means: np.ndarray
    inverse_factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_features: int,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> "QuadraticDiscriminant":
        """Fit the model on the ``features`` and ``label`` columns of all rows.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward the diagonal
        of overall variances by ``shrinkage``, or more if the class has few rows. If either class is missing, the
        model cannot discriminate and every score is the smoothed prior of label 1.
        """
        moments = _class_moments(examples, n_features)
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(np.zeros_like(sums), np.zeros_like(products), log_priors)
        means = sums / counts[:, None]
        covariances = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        blended = (1 - pooling) * covariances + pooling * np.average(
            covariances, axis=0, weights=counts
        )
        variances = (
            products.sum(axis=0).diagonal() / counts.sum()
            - (sums.sum(axis=0) / counts.sum()) ** 2
        )
        weights = np.maximum(shrinkage, n_features / (n_features + counts))[
            :, None, None
        ]
        factors = np.linalg.cholesky(
            (1 - weights) * blended
            + weights * np.diag(variances)
            + 1e-6 * np.eye(n_features)
        )
        half_log_determinants = np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), log_priors - half_log_determinants)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior log odds of label 1 for each row."""
        whitened = (features - self.means[:, None, :]) @ self.inverse_factors.transpose(
            0, 2, 1
        )
        log_densities = self.offsets[:, None] - (whitened**2).sum(axis=2) / 2
        return log_densities[1] - log_densities[0]

    def probability(self, features: Column | str) -> Column:
        """Return the posterior probability of label 1."""

        def predict_proba(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0, -self.log_odds(_to_matrix(vectors, self.means.shape[1]))
                    )
                )
            )

        return F.arrow_udf(predict_proba, "double")(features)


def quality_features(text: Column | str = "text") -> Column:
    """Compute a text's ``FEATURES``. Lengths use a log and ratios an arcsine square root to stabilise variance."""
    return map_text_chunks(_features, "array<double>", text)


def quality_scores(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` and ``score``, the probability that its ``quality`` is 1.

    Texts are read once and never shuffled. Labels other than 0 and 1 and labels with no matching document are
    ignored. Labels are deduplicated, and a document with both labels counts toward both classes. Texts with no words
    are scored normally.
    """
    features = materialize(
        docs.select("doc_id", quality_features().alias("features")), "features"
    )
    valid_labels = (
        labels.select("doc_id", F.col("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    model = QuadraticDiscriminant.fit(
        features.join(valid_labels, "doc_id"), len(FEATURES), pooling, shrinkage
    )
    return features.select("doc_id", model.probability("features").alias("score"))


def _to_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_features)


def _class_moments(examples: DataFrame, n_features: int) -> np.ndarray:
    """Sum the outer products of the feature vectors per label, with a constant 1 prepended to each vector."""

    def compute_cross_products(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["features"], n_features)]
        )
        class_matrices = [
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        yield np.ravel([matrix.T @ matrix for matrix in class_matrices])

    dim = n_features + 1
    return sum_vectors(
        examples.select("features", "label"), compute_cross_products, 2 * dim * dim
    ).reshape(2, dim, dim)


def _features(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    stats = TextStats(words)
    n_words = words.counts
    n_chars = stats.word_chars()
    word_lengths = words.ends - words.starts

    def transform_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    starts_with_punctuation = np.isin(
        words.data[words.starts], list(string.punctuation.encode())
    )
    features = {
        "length": np.log1p(n_words),
        "word_length": np.log((n_chars + 1) / (n_words + 1)),
        "symbols": transform_ratio(stats.count_of(SYMBOLS), n_chars),
        "capitals": transform_ratio(
            stats.count_of(string.ascii_uppercase.encode()), n_chars
        ),
        "digits": transform_ratio(stats.count_of(string.digits.encode()), n_chars),
        "exclamations": transform_ratio(stats.count_of(b"!?"), n_chars),
        "stops": transform_ratio(stats.count_of(b".,;:"), n_chars),
        "short_words": transform_ratio(
            words.count_per_text((word_lengths > 1) & (word_lengths < 4)), n_words
        ),
        "bare_signs": transform_ratio(
            words.count_per_text(starts_with_punctuation), n_words
        ),
        "echoes": transform_ratio(words.count_per_text(stats.echoes()), n_words),
        "repeated_words": transform_ratio(stats.repeated_words(), n_words),
        "duplicate_lines": transform_ratio(
            stats.duplicate_lines(), stats.count_of(b"\n")
        ),
    }
    values = np.column_stack([features[name] for name in FEATURES]).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
        pa.list_(pa.float64())
    )
