"""Gaussian mixtures: how far each row belongs to each of k overlapping segments.

MLlib fits the mixture.  Further steps of the same kind (expectation, then
maximisation) follow until no row's probabilities change any more; each is one
scan that returns sums of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum import config

#: A fit has settled when a further step changes no probability by more than this.
SETTLED = 0.001
MAX_STEPS, MAX_REFINEMENT_STEPS = 200, 300
#: MLlib's part ends when a step raises the mean log-density by less than this.
START_GAIN = 1e-5
#: A segment this thin in some direction has collapsed onto repeated values, where
#: its density has no bound.  Such a fit starts again from other rows.
LEAST_VARIANCE = 1e-6
RESTARTS = 10

MIXTURE_SCHEMA = ("segment_id int, weight double, center array<double>, covariance array<array<double>>, "
                  "features array<string>")


class CollapsedFit(ValueError):
    """A segment of a mixture has lost its rows or its extent."""


@dataclass(frozen=True)
class Mixture:
    """Weights (k), means (k x features) and covariances (k x features x features)."""

    features: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def probabilities(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each segment for each row, and each row's log-density."""
        logs = np.empty((len(x), len(self.weights)))
        for j, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances, strict=True)):
            root = np.linalg.cholesky(covariance)
            whitened = (x - mean) @ np.linalg.inv(root).T
            logs[:, j] = (np.log(weight) - np.log(np.diag(root)).sum() - len(mean) / 2 * np.log(2 * np.pi)
                          - (whitened ** 2).sum(axis=1) / 2)
        top = logs.max(axis=1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(axis=1, keepdims=True)
        return shares / total, (top + np.log(total))[:, 0]


def _checked(mixture: Mixture) -> Mixture:
    if not (mixture.weights > 0).all() or np.linalg.eigvalsh(mixture.covariances).min() < LEAST_VARIANCE:
        raise CollapsedFit("a segment of the mixture has collapsed")
    return mixture


def _next(scaled: DataFrame, before: Mixture, mixture: Mixture) -> tuple[Mixture, float]:
    """The mixture that follows from each row's probabilities under `mixture`, and
    the most that any of these differs from the one under `before`."""
    features, k, d = list(mixture.features), len(mixture.weights), len(mixture.features)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, change = np.zeros((k, 1 + d + d * d)), 0.0
        for rows in batches:
            x = rows.to_numpy(float)
            if len(x):
                products = (x[:, :, None] * x[:, None]).reshape(len(x), d * d)
                shares = mixture.probabilities(x)[0]
                total += shares.T @ np.hstack([np.ones((len(x), 1)), x, products])
                change = max(change, np.abs(shares - before.probabilities(x)[0]).max())
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel(), "change": change})

    rows = (scaled.select(*[F.col(f"`{c}`") for c in features]).mapInPandas(sums, "place int, value double, change double")
            .groupBy("place").agg(F.sum("value").alias("value"), F.max("change").alias("change")).toPandas())
    total = rows.sort_values("place")["value"].to_numpy().reshape(k, 1 + d + d * d)
    sizes = total[:, :1]
    if not (sizes > 0).all():
        raise CollapsedFit("a segment of the mixture has no rows")
    means, squares = total[:, 1:1 + d] / sizes, (total[:, 1 + d:] / sizes).reshape(k, d, d)
    following = Mixture(mixture.features, sizes[:, 0] / sizes.sum(), means, squares - means[:, :, None] * means[:, None])
    return _checked(following), rows["change"].max()


def _fit_once(assembled: DataFrame, scaled: DataFrame, features: list[str], k: int, seed: int) -> Mixture:
    model = GaussianMixture(k=k, seed=seed, maxIter=MAX_STEPS, tol=START_GAIN * scaled.count(), featuresCol="x").fit(assembled)
    parts = model.gaussiansDF.collect()  # one row per segment
    mixture = _checked(Mixture(tuple(features), np.array(model.weights), np.array([p["mean"].toArray() for p in parts]),
                               np.array([p["cov"].toArray() for p in parts])))
    before = mixture
    for step in range(MAX_REFINEMENT_STEPS):
        following, change = _next(scaled, before, mixture)
        if step and change <= SETTLED:
            if label(scaled, features[0], mixture).select("segment_id").distinct().count() < k:
                raise CollapsedFit("a segment of the mixture is nowhere the most probable")
            return mixture
        before, mixture = mixture, following
    raise CollapsedFit("the mixture did not settle")


def fit_mixture(scaled: DataFrame, features: list[str], k: int = config.K, seed: int = config.SEED,
                restarts: int = RESTARTS) -> Mixture:
    """Fit k normal distributions with full covariances to standardised features.

    `scaled` should be a materialised table without nulls in `features`, which
    must all vary.  A fit whose segments collapse is repeated from other rows;
    after `restarts` such fits this fails.
    """
    assembled = (VectorAssembler(inputCols=list(features), outputCol="x").transform(scaled).select("x").persist())
    try:
        for attempt in range(restarts):
            try:
                return _fit_once(assembled, scaled, features, k, seed + attempt)
            except CollapsedFit as error:
                reason = error
    finally:
        assembled.unpersist()
    raise ValueError(f"no mixture of {k} segments fits these rows: {reason}")


def label(scaled: DataFrame, key: str, mixture: Mixture) -> DataFrame:
    """Each row's `key`, most probable `segment_id` (ties to the lowest) and `probabilities`."""
    features = list(mixture.features)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = mixture.probabilities(rows.iloc[:, 1:].to_numpy(float))[0]
            yield pd.DataFrame({"key": rows.iloc[:, 0], "segment_id": found.argmax(axis=1), "probabilities": list(found)})

    kind = scaled.schema[key].dataType.simpleString()
    return (scaled.select(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`") for c in features])
            .mapInPandas(score, f"key {kind}, segment_id int, probabilities array<double>")
            .withColumnRenamed("key", key))


def mixture_rows(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """A mixture as a table with one row per segment."""
    parts = zip(mixture.weights.tolist(), mixture.means.tolist(), mixture.covariances.tolist(), strict=True)
    return spark.createDataFrame([(j, *part, list(mixture.features)) for j, part in enumerate(parts)], MIXTURE_SCHEMA)


def mixture_from_rows(rows: DataFrame) -> Mixture:
    """The mixture that a table of `mixture_rows` holds."""
    held = rows.orderBy("segment_id").collect()  # one row per segment
    return Mixture(tuple(held[0]["features"]), *(np.array([r[c] for r in held]) for c in ("weight", "center", "covariance")))
