import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketloom.llm import gaussian, outliers, queries
from basketloom.llm.discriminant import MIN_VARIANCE, document_vectors, fit_discriminant
from basketloom.llm.outliers import drop_outliers, quality_verdicts, robust_distances
from basketloom.scratch import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    wrap_lines,
    make_edge_case_corpus,
    random_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def with_strata_columns(docs):
    return docs.withColumns(
        {
            "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
            "source": F.lit(None).cast("string"),
        }
    )


def test_counts_match_brute_force(spark):
    rows = make_edge_case_corpus() + [
        (None, "a #b\n\n\n<c>\r\na #b\n<c>"),
        (1, "x y " * 200_000),
        (1, None),
    ]
    rows += rows[-1:] + rows[20:22]
    quality_df = quality_verdicts(with_strata_columns(make_documents_df(spark, rows)))
    expected = Counter(
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in rows
    )
    assert collect_multiset(quality_df, "doc_id", *BASE_COLUMNS) == expected
    assert quality_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(0)
    prose = [wrap_lines(random_words(rng, 200)) for _ in range(40)]
    tables = [" | ".join(random_words(rng, 100)) for _ in range(30)]
    rows = [(text, "news") for text in prose + tables[:10]] + [
        (text, None) for text in tables[10:]
    ]
    docs = create_local_dataframe(
        spark,
        [(n, text, "en", source, "extra") for n, (text, source) in enumerate(rows)],
        "doc_id long, text string, lang string, source string, key string",
    )
    filtered_df = drop_outliers(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {*range(40), *range(50, 70)}


def test_robust_distances_match_exact_concentration_steps(spark, monkeypatch):
    monkeypatch.setattr(outliers, "ROWS_PER_PIECE", 100)
    monkeypatch.setattr(outliers, "LEAST_GAIN", 1e-4)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 800)
    # These outliers are in range on each axis and can only be detected using the covariance.
    points = np.vstack([inliers, rng.normal([2, -2], 0.1, (200, 2))])

    support = inliers
    for _ in range(30):
        centred = points - support.mean(axis=0)
        sq_distances = (
            centred @ np.linalg.inv(np.cov(support.T, bias=True)) * centred
        ).sum(axis=1)
        support = points[np.argsort(sq_distances)[:750]]
    consistency_factor = (
        1 - gaussian.chi_square_tail(gaussian.chi_square_cutoff(0.25, 2), 4)
    ) / 0.75

    rows = [(n, "one", point) for n, point in enumerate(points.tolist())]
    df = create_local_dataframe(
        spark, rows, "key long, stratum string, vector array<double>"
    )
    distances = (
        robust_distances(df, np.full(2, 1e-4), 0.75)
        .orderBy("key")
        .toPandas()["distance"]
    )
    assert distances.to_numpy() == pytest.approx(
        np.sqrt(sq_distances * consistency_factor), rel=0.03, abs=0.03
    )
    assert distances[800:].min() > 1.5 * distances[:800].max()


def test_chi_square_cutoffs_match_reference_values():
    cutoffs = [gaussian.chi_square_cutoff(0.025, dof) for dof in (1, 2, 5, 6)]
    assert cutoffs == pytest.approx([5.024, 7.378, 12.833, 14.449], abs=1e-3)


def test_rules_drop_low_quality_and_keep_high_quality_documents(spark, medium_shop):
    labels = queries.read_table(spark, medium_shop, "labels")
    quality_df = queries.quality_rules(spark, medium_shop).where("NOT base_failed")
    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rates = dict(
        quality_df.join(labels, "doc_id").groupBy("quality").agg(pass_rate).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


def test_scores_match_reference_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    classes = [rng.normal(0, 1.3, (40, 9)), rng.normal(0.3, 1, (80, 9))]
    points = np.vstack(classes)
    vectors = create_local_dataframe(
        spark, enumerate(points.tolist()), "doc_id long, vector array<double>"
    )
    labels = [(n, int(n >= 40)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    labels = create_local_dataframe(spark, labels, "doc_id long, label int")
    model = fit_discriminant(vectors, labels, pooling=0.3, shrinkage=0.2)

    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    densities = []
    for samples, covariance in zip(classes, class_covs):
        covariance = 0.7 * covariance + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3
        covariance = 0.8 * covariance + np.diag(
            0.2 * np.diag(covariance) + MIN_VARIANCE
        )
        centred = points - samples.mean(axis=0)
        sq_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        scale = (len(samples) + 1) / math.sqrt(np.linalg.det(covariance))
        densities.append(scale * np.exp(-sq_distances / 2))
    scores = model.score(vectors).orderBy("doc_id").toPandas()["score"].to_numpy()
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_classifier_is_accurate_on_held_out_labels(spark, medium_shop, tmp_path):
    labels = pq.read_table(f"{medium_shop}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(n).encode()) % 4 == 2 for n in labels["doc_id"]]
    )
    # Invert the held-out labels so that any leakage into training changes the scores.
    inverted = labels.assign(quality=labels["quality"] ^ held_out.astype(np.int32))
    inverted.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_shop}/documents.parquet")
    scores, inverted_label_scores = (
        queries.quality_scores(spark, source).orderBy("doc_id").toPandas()
        for source in (medium_shop, str(tmp_path))
    )
    assert inverted_label_scores["score"].to_numpy() == pytest.approx(
        scores["score"].to_numpy()
    )
    eval_set = labels[held_out].merge(scores)
    assert eval_set["held_out"].all()
    assert (eval_set["predicted"] == eval_set["quality"]).groupby(
        eval_set["quality"]
    ).mean().min() > 0.9


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)], [(1, 1), (1, 0)]])
def test_edge_case_texts_get_valid_scores_with_degenerate_labels(spark, labels):
    rows = [
        (1, "some words"),
        (2, "###"),
        (3, None),
        (3, None),
        (None, ""),
        (4, "!" * 100_000),
    ]
    vectors = document_vectors(make_documents_df(spark, rows))
    model = fit_discriminant(
        vectors, create_local_dataframe(spark, labels, "doc_id long, label int")
    )
    scores = [row.score for row in model.score(vectors).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_empty_input_produces_empty_results(spark):
    docs = with_strata_columns(make_documents_df(spark, []))
    vectors = document_vectors(docs)
    model = fit_discriminant(
        vectors, create_local_dataframe(spark, [], "doc_id long, label int")
    )
    assert quality_verdicts(docs).isEmpty() and model.score(vectors).isEmpty()
