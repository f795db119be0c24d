"""Toxicity scores by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.memory import releases_memory
from segmentum.llm.words import chain, hash_terms, split_words

#: Labelled documents that the model is fitted on at most.  They are chosen by
#: a hash of their ids, and only their features reach the driver.
TRAINING_DOCUMENTS = 16_000
FEATURE_BITS = 22
EPOCHS = 4
#: Learning rate, its offset, and the strengths of the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.1
THRESHOLD = 0.3


def features(text: bytes | None) -> np.ndarray:
    """Distinct hashed words, pairs of adjacent words, and pairs that skip one.

    Feature 0 is in every text.
    """
    words = hash_terms(split_words(text))
    grams = [np.zeros(1, np.uint64), words]
    for kind, gap in ((1, 1), (2, 2)):
        if len(words) > gap:
            grams.append(chain([np.full(len(words) - gap, kind, np.uint64), words[:-gap], words[gap:]]))
    return np.unique(np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal: features with a weight, and their weights.

    Each feature has a learning rate of its own, which falls with the gradients
    it has seen; the L1 penalty keeps the weight of most features at zero.
    """
    sums = np.zeros(1 << FEATURE_BITS, np.float32)
    squares = np.zeros(1 << FEATURE_BITS, np.float32)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for own, label in examples:
            z, n = sums[own], squares[own]
            weight = weights(z, n)
            gradient = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
            longer = n + gradient * gradient
            sums[own] = z + gradient - (np.sqrt(longer) - np.sqrt(n)) / ALPHA * weight
            squares[own] = longer
    used = np.flatnonzero(np.abs(sums) > L1).astype(np.int32)
    return used, weights(sums[used], squares[used]).astype(np.float32)


@releases_memory
def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([features(x.as_py()) for x in batch["text"]], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], found], ["doc_id", "toxic", "features"])


@releases_memory
def _scores(batches: Iterator[pa.RecordBatch], used: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[used] = weights
    for batch in batches:
        total = np.array([table[features(x.as_py())].sum() for x in batch["text"]], np.float64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["held_out"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
            ["doc_id", "held_out", "score"])


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by how likely it is labelled toxic.

    `documents` has `doc_id` and `text`, `labels` has `doc_id` and `toxic` (0 or
    1); other columns are ignored.  Documents for which `held_out` (an
    expression on `doc_id`) is true take no part in the fit.  Returns `doc_id`,
    `held_out`, `score` (0 to 1) and `predicted` (1 from a score of 0.3).

    Null and empty texts get the score of a text without words.  Null labels
    are ignored.  Without any labelled document all scores are 0.5.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .where(F.col("toxic").isNotNull() & ~held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS))
    rows = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(_features, "doc_id long, toxic int, features array<int>").toArrow())
    order = np.argsort(rows["doc_id"].to_numpy() * 0x9E3779B1 % (1 << 31), kind="stable")
    found = rows["features"].combine_chunks()
    starts, values = found.offsets.to_numpy(), found.values.to_numpy()
    toxic = rows["toxic"].to_numpy()
    used, weights = fit([(values[starts[i]:starts[i + 1]], toxic[i]) for i in order])
    model = spark.sparkContext.broadcast((used, weights))
    return (texts.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .mapInArrow(lambda x: _scores(x, *model.value), "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the corpus; a quarter of the ids is held out from the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"), held_out)
