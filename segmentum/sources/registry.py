"""Published segmentation models, and which of them was current when.

The registry of a folder holds the models of its `segment_models` table and
those published later.  A release makes a model current from a point in time
on; going back to an earlier model is a release like any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.sources import models, storage, tables

RELEASE_SCHEMA = "released_at timestamp, model_id bigint"
TRAINING_SCHEMA = "training string, model_id bigint"


def _table(spark: SparkSession, base: str, schema: str) -> DataFrame:
    version = storage.current_version(spark, base)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)


def _base(spark: SparkSession, folder: str) -> str:
    return storage.job_path(spark, "model-registry", folder)


def all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved model, one row per model and segment.

    A published model gives way to one of the same id in `segment_models`.
    """
    saved = (tables.read_segment_models(spark, tables.table_path(folder, "segment_models"))
             .dropDuplicates(["model_id", "segment_id"]))
    published = f"{_base(spark, folder)}/models"
    if storage.current_version(spark, published) is None:
        return saved
    later = models.load_model_rows(spark, published).join(F.broadcast(saved.select("model_id").distinct()), "model_id", "left_anti")
    return saved.unionByName(later.select(saved.columns))


def publish_model(spark: SparkSession, folder: str, training: str, train: Callable[[int], DataFrame]) -> int:
    """Add a model to the registry under the next id, and return that id.

    `train` takes the id and returns the model's rows.  `training` describes
    what the model learns from: a model with the same description is not
    trained again, so repeating a job on unchanged data changes nothing.  The
    registry changes in one step after training, and not at all if it fails.
    """
    base = _base(spark, folder)
    trainings = _table(spark, f"{base}/trainings", TRAINING_SCHEMA)
    existing = all_models(spark, folder)
    known = (trainings.where(F.col("training") == training).join(existing, "model_id", "left_semi")
             .agg(F.max("model_id")).first()[0])
    if known is not None:
        return known
    model_id = (existing.agg(F.max("model_id")).first()[0] or 0) + 1
    new = train(model_id)
    models.save_model(existing.unionByName(new.select(existing.columns)), f"{base}/models")
    # Without this last step the next run trains the same model under a further id.
    storage.publish(trainings.unionByName(spark.createDataFrame([(training, model_id)], TRAINING_SCHEMA)).coalesce(1),
                    f"{base}/trainings")
    return model_id


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """All releases: `released_at` and `model_id`."""
    return _table(spark, f"{_base(spark, folder)}/releases", RELEASE_SCHEMA)


def release_model(spark: SparkSession, folder: str, model_id: int, at: dt.datetime | None = None) -> None:
    """Make a model current from `at` (now, unless given) on; an unknown id fails."""
    if all_models(spark, folder).where(F.col("model_id") == model_id).isEmpty():
        raise ValueError(f"unknown model_id {model_id}")
    new = spark.createDataFrame([(at or dt.datetime.now(dt.timezone.utc), model_id)], RELEASE_SCHEMA)
    storage.publish(releases(spark, folder).unionByName(new).coalesce(1), f"{_base(spark, folder)}/releases")


def current_model(spark: SparkSession, folder: str) -> int | None:
    """Id of the model released last, or None."""
    return releases(spark, folder).agg(F.max_by("model_id", "released_at")).first()[0]
