"""Saving and loading segmentation models.

A model is stored as a table with one row per segment, in the same layout as
the `segment_models` table: feature order, standardisation statistics,
centroid and spend-rank binding.  Training metrics and the name binding are
stored beside it.  Loading tries a primary location and then a fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentum.sources import storage
from segmentum.sources.tables import MODEL_COLUMNS, bind_by_name


def save_model(model_rows: DataFrame, base: str) -> None:
    """Save the model's rows below `base`, where they replace an older copy."""
    storage.publish(bind_by_name(model_rows, MODEL_COLUMNS).coalesce(1), base)


def load_model_rows(spark: SparkSession, primary: str, fallback: str | None = None) -> DataFrame:
    """Rows of the model saved below `primary`, or else below `fallback`.

    Fails if neither holds a model.  A damaged copy fails too, rather than
    giving way to an older one.
    """
    for base in filter(None, (primary, fallback)):
        path = storage.current_version(spark, base)
        if path:
            return bind_by_name(spark.read.parquet(path), MODEL_COLUMNS)
    raise FileNotFoundError(f"no saved model at {primary} or {fallback}")
