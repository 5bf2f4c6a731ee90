"""Blend recommendation lists from several models. Each list has rows ``uid, place, pid, score``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.ranking import LIST_LENGTH, top_n
from basketloom.scratch import materialize

BLEND_REGULARISATION = 1e-4


def pool_candidates(recs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the candidates from all sources into one row per ``uid, pid``.

    Each source adds ``<name>_place`` and ``<name>_score``, which are null if it lacks the pair.
    The rows are partitioned by user, so joining or ranking them by user needs no further shuffle.
    """
    prefixed = [
        recs.select(
            "uid", "pid", *(F.col(c).alias(f"{name}_{c}") for c in ("place", "score"))
        )
        for name, recs in recs_by_source.items()
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), prefixed)
    grouped = unioned.repartition("uid").groupBy("uid", "pid")
    return grouped.agg(*(F.max(c).alias(c) for c in unioned.columns[2:]))


def rank_by_borda_count(
    pooled: DataFrame, names: Sequence[str], n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` by Borda count: ``n`` ``points`` for first place, 1 for last."""
    points = sum(F.zeroifnull(n + 1 - F.col(f"{name}_place")) for name in names)
    return top_n(
        pooled.withColumn("points", points), ["uid"], [F.desc("points"), "pid"], n
    )


def coalesce_recommendations(
    users: DataFrame,
    recs_by_source: Mapping[str, DataFrame],
    bestsellers: Sequence[tuple[str, int]],
) -> DataFrame:
    """Return each user's full list from the first ``source`` that has one, else ``bestsellers``."""
    entry = F.struct("place", "pid", "score", "source")
    for name, recs in recs_by_source.items():
        grouped = recs.withColumn("source", F.lit(name)).groupBy("uid")
        users = users.join(
            grouped.agg(F.collect_list(entry).alias(name)), "uid", "left"
        )
    fallback = F.array(
        *(
            F.struct(*map(F.lit, (rank, pid, count, "bestsellers")))
            for rank, (pid, count) in enumerate(bestsellers, start=1)
        )
    ).cast("array<struct<place: int, pid: string, score: double, source: string>>")
    return users.select("uid", F.inline(F.coalesce(*recs_by_source, fallback)))


def learn_weights(labelled: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Fit logistic regression weights and an ``intercept`` to predict ``bought`` for candidates.

    If the labels lack either class, fall back to equal weights on the reciprocal rank features.
    """
    features = _blend_features(names)
    label = F.col("bought").cast("double")
    train_df = materialize(
        labelled.withColumns(features).select(*features, label.alias("label"))
    )
    if train_df.select("label").distinct().count() < 2:
        return {"intercept": 0.0} | {
            name: float(name.endswith("_place")) for name in features
        }
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=BLEND_REGULARISATION).fit(train_df)
    coefficients = model.coefficients.toArray().tolist()
    return {"intercept": model.intercept} | dict(zip(features, coefficients))


def purchase_probability(weights: Mapping[str, float], names: Sequence[str]) -> Column:
    """Return a candidate's purchase probability, using the weights from ``learn_weights``."""
    terms = (
        weights[name] * feature for name, feature in _blend_features(names).items()
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights["intercept"]))))


def _blend_features(names: Sequence[str]) -> dict[str, Column]:
    """Build each source's presence flag, reciprocal rank and score (asinh-scaled for outliers)."""
    features = {}
    for name in names:
        rank = F.col(f"{name}_place")
        score = F.col(f"{name}_score")
        features[f"{name}_listed"] = rank.isNotNull().cast("double")
        features[f"{name}_place"] = F.zeroifnull(1 / rank)
        features[f"{name}_score"] = F.zeroifnull(F.asinh(score))
    return features
