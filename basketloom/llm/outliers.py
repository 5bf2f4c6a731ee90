"""Filter out documents whose statistics are outliers for their language and source.

The baseline is a minimum covariance determinant estimate (Rousseeuw and Van Driessen, 1999): the
mean and covariance of the most tightly clustered majority, which is robust to outliers. It is
regularised (Boudt et al., 2020), since a statistic may have zero variance on clean prose.
"""

import math
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arrays import to_matrix
from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.llm import documents, gaussian
from basketloom.llm.distribution import (
    skew_join,
    materialize_to_storage,
    stores_only_result,
)
from basketloom.llm.statistics import COUNTS, log_word_length, share, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ROWS_PER_PIECE = 2_000
BINS_PER_LOG_UNIT = 24
MAX_STEPS = 30
LEAST_GAIN = 0.01


def _features_with_min_std() -> list[tuple[Column, float]]:
    """Return each feature expression with its minimum standard deviation."""
    return [
        (log_word_length(), 0.04),
        (share("n_symbols", "word_chars"), 0.025),
        (share("n_capitals", "word_chars"), 0.04),
        (share("n_exclamations", "word_chars"), 0.03),
        (share("n_dup_lines", "n_lines"), 0.2),
        (share("n_repeat_words", "n_words"), 0.12),
    ]


@stores_only_result
def quality_verdicts(
    docs: DataFrame, support: float = 0.75, tail: float = 1e-6
) -> DataFrame:
    """Return ``key, doc_id``, the text counts and ``base_failed, distance, kept`` for every row.

    A text fails the base rules if it has under 50 words (including null text) or if over half of
    its words are in repeats. The rest are stratified by ``lang`` and ``source``, with null treated
    as its own value. The estimate is fitted to the fraction ``support`` of each stratum. A document
    is kept unless the tail probability of its Mahalanobis ``distance`` under a normal distribution
    is below ``tail``. A stratum with one document, or only identical ones, is kept in full.
    """
    if not 0.5 <= support < 1 or not 0 < tail < 1:
        raise ValueError(
            "support must be from 0.5 to below 1, and tail between 0 and 1"
        )
    features, min_stds = zip(*_features_with_min_std())
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    counts = materialize_to_storage(
        text_statistics(docs.select(_document_key(), documents.text())).withColumn(
            "base_failed", base_failed
        )
    )
    points = counts.filter("NOT base_failed").withColumns(
        {"stratum": F.col("key.stratum"), "vector": F.array(*features)}
    )
    cutoff = math.sqrt(gaussian.chi_square_cutoff(tail, len(min_stds)))
    return (
        robust_distances(points, np.array(min_stds), support)
        .unionByName(counts.filter("base_failed"), allowMissingColumns=True)
        .select("key", "key.origin.doc_id", *COUNTS, "base_failed", "distance")
        .withColumn("kept", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
    )


def drop_outliers(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that ``quality_verdicts`` marks as ``kept``."""
    rejected = quality_verdicts(docs, **kwargs).filter("NOT kept").select("key")
    return (
        documents.wrap_in_struct(docs, _document_key())
        .join(rejected, "key", "left_anti")
        .select("doc.*")
    )


def robust_distances(
    points: DataFrame, min_stds: np.ndarray, support: float
) -> DataFrame:
    """Add the robust Mahalanobis ``distance`` within each stratum to ``key, stratum, vector``.

    Concentration steps refit each stratum to its nearest ``support`` fraction until the determinant
    stops decreasing. Two initialisations run in parallel, an ellipsoid and a ball around the sample
    mean, and the fit with the smaller determinant is used. Each step is one aggregation over all
    rows. No rows or estimates are collected to the driver, and the join of a large stratum with
    its estimate is salted.
    """
    n_features = len(min_stds)
    strata = materialize_to_storage(
        points.groupBy("stratum")
        .agg(F.count("*").alias("count"), gaussian.aggregate_moments(n_features))
        .withColumn("pieces", F.ceil(F.col("count") / ROWS_PER_PIECE))
    )
    points = materialize_to_storage(
        skew_join(
            points, strata.select("stratum", "pieces"), "stratum", "key", counts=strata
        )
        .withColumn("piece", hash_bucket("key", F.col("pieces")))
        .drop("pieces")
    )

    def compute_squared_distances(fits: DataFrame) -> DataFrame:
        replicated_fits = fits.withColumn("piece", explode_range(F.col("pieces")))
        joined = points.join(replicated_fits, ["stratum", "piece"])
        return joined.withColumn("squared", gaussian.squared_distance(n_features))

    initial_columns = {
        "shape": F.explode(F.lit(["ellipsoid", "ball"])),
        "bin": F.lit(0),
    }
    binned = strata.withColumns(
        initial_columns | {"log_determinant": F.lit(None).cast("double")}
    )
    finished_fits = []
    for step in range(MAX_STEPS):
        fits = materialize_to_storage(_refit(binned, min_stds, support))
        is_active = F.col("moving") & F.lit(step < MAX_STEPS - 1)
        finished_fits.append(fits.filter(~is_active))
        if fits.filter(is_active).isEmpty():
            break
        distance_bin = F.floor(
            BINS_PER_LOG_UNIT * F.log(F.col("squared") + 0.01)
        ).alias("bin")
        binned = (
            compute_squared_distances(fits.filter(is_active))
            .groupBy("stratum", "shape", "pieces", "log_determinant", distance_bin)
            .agg(gaussian.aggregate_moments(n_features))
        )

    fits = finished_fits.pop()
    for earlier_fits in finished_fits:
        fits = fits.union(earlier_fits)
    best = F.min(F.struct("log_determinant", "mean", "whitener", "pieces")).alias(
        "best"
    )
    best_fits = materialize_to_storage(
        fits.groupBy("stratum").agg(best).select("stratum", "best.*")
    )
    return compute_squared_distances(best_fits).select(
        *points.columns, F.sqrt("squared").alias("distance")
    )


def _refit(binned: DataFrame, min_stds: np.ndarray, support: float) -> DataFrame:
    """Refit each stratum and initialisation to its nearest rows, using moments per distance bin.

    Rows in the boundary bin are treated as tied and share the remaining weight.
    """
    n_features = len(min_stds)
    squared_radius = gaussian.chi_square_cutoff(1 - support, n_features)
    # Truncating a normal distribution at this radius shrinks its covariance by this factor.
    consistency_factor = (
        1 - gaussian.chi_square_tail(squared_radius, n_features + 2)
    ) / support

    def refit_group(bins: pa.Table) -> pa.Table:
        previous = bins.select(["stratum", "shape", "pieces", "log_determinant"])[
            :1
        ].to_pylist()[0]
        moments = to_matrix(bins.sort_by("bin")["moments"])
        counts = moments[:, 0]
        is_first_step = previous["log_determinant"] is None
        support_size = (
            counts.sum() if is_first_step else math.ceil(support * counts.sum())
        )
        weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        mean, covariance = gaussian.mean_and_covariance(weights @ moments, n_features)
        if is_first_step and previous["shape"] == "ball":
            covariance = np.zeros_like(covariance)
        fit = asdict(
            gaussian.Gaussian.of(
                mean, covariance / consistency_factor + np.diag(min_stds**2)
            )
        )
        if is_first_step:
            fit["log_determinant"] = math.inf
        is_improving = (
            is_first_step
            or previous["log_determinant"] - fit["log_determinant"] > LEAST_GAIN
        )
        return pa.Table.from_pylist([previous | fit | {"moving": is_improving}])

    return binned.groupBy("stratum", "shape").applyInArrow(
        refit_group,
        "stratum string, shape string, pieces long, log_determinant double, "
        "mean array<double>, whitener array<double>, moving boolean",
    )


def _document_key() -> Column:
    stratum = F.to_json(
        F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    )
    return F.struct(documents.origin_key(), stratum.alias("stratum")).alias("key")
