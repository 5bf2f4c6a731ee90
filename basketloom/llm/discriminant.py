"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm import documents, gaussian
from basketloom.llm.distribution import skew_join, materialize_to_storage
from basketloom.llm.gaussian import Gaussian
from basketloom.llm.statistics import log_word_length, share, text_statistics

MIN_VARIANCE = 1e-6


def _feature_columns() -> list[Column]:
    return [
        F.log1p("n_words"),
        log_word_length(padding=10),
        share("n_symbols", "word_chars", padding=20),
        share("n_capitals", "word_chars", padding=20),
        share("n_stops", "word_chars", padding=20),
        share("n_exclamations", "word_chars", padding=20),
        share("n_dup_lines", "n_lines", padding=2),
        share("n_repeat_words", "n_words", padding=5),
        share("n_doubled_words", "n_words", padding=5),
    ]


def document_vectors(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id, vector`` for every row. The features depend only on the text."""
    stats_df = text_statistics(
        docs.select(F.col("doc_id").cast("long"), documents.text())
    )
    return materialize_to_storage(
        stats_df.select("doc_id", F.array(*_feature_columns()).alias("vector"))
    )


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA model: example counts and class distributions for labels 0 and 1.

    ``classes`` is None unless both labels have training examples.
    """

    examples: tuple[float, float]
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, vectors: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` with the probability of label 1, including for empty texts.

        If either label has no examples, the score is the smoothed class prior, which is 0.5 when
        there are no examples at all.
        """
        log_odds = F.lit(math.log((self.examples[1] + 1) / (self.examples[0] + 1)))
        for label, dist in enumerate(self.classes or ()):
            names = f"mean{label}", f"whitener{label}"
            vectors = vectors.withColumns(
                dict(zip(names, map(F.lit, (dist.mean, dist.whitener))))
            )
            deviance = (
                gaussian.squared_distance(len(dist.mean), *names) + dist.log_determinant
            )
            log_odds += (0.5 - label) * deviance
        return vectors.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def fit_discriminant(
    vectors: DataFrame, labels: DataFrame, pooling: float = 0.2, shrinkage: float = 0.1
) -> Discriminant:
    """Fit the model on all ``vectors`` that have a row in ``labels`` (``doc_id, label``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
    own diagonal by ``shrinkage``. Labels other than 0 and 1 are ignored, duplicate label rows are
    dropped, and a document with both labels is an example of both classes. Only two rows of
    aggregates are collected to the driver.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be from 0 to 1")
    dim = len(_feature_columns())
    labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    train_df = skew_join(vectors, labels, "doc_id", "vector")
    moments = dict(
        train_df.groupBy("label").agg(gaussian.aggregate_moments(dim)).collect()
    )
    counts = tuple(moments[label][0] if label in moments else 0 for label in (0, 1))
    if not all(counts):
        return Discriminant(counts, None)

    estimates = [
        gaussian.mean_and_covariance(np.array(moments[label]), dim) for label in (0, 1)
    ]
    pooled_cov = np.average(
        [covariance for _, covariance in estimates], axis=0, weights=counts
    )
    classes = []
    for mean, class_cov in estimates:
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + MIN_VARIANCE)
        classes.append(Gaussian.of(mean, (1 - shrinkage) * blended_cov + diagonal))
    return Discriminant(counts, tuple(classes))
