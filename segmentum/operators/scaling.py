"""Standardisation to zero mean and unit population standard deviation.

The statistics are fitted with one aggregation and then applied as literal
arithmetic, so scoring later reuses the training statistics exactly and the
applied expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and population std (0 replaced by 1), in feature order."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]
    rows: int


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and population std of each feature over all rows.

    A NULL feature value fails, as the model cannot place such a row.  A std
    of 0 counts as 1, so a constant feature scales to 0.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(features):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"m_{i}"), F.stddev_pop(x).alias(f"s_{i}"),
                 F.count_if(x.isNull()).alias(f"z_{i}")]
    row = df.agg(*aggs).first()
    nulls = {c: row[f"z_{i}"] for i, c in enumerate(features) if row[f"z_{i}"]}
    if nulls:
        raise ValueError(f"model features hold NULL values: {nulls}")
    if row["rows"] == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    means = tuple(float(row[f"m_{i}"]) for i in range(len(features)))
    stds = tuple(float(row[f"s_{i}"]) if row[f"s_{i}"] else 1.0 for i in range(len(features)))
    return ScalerStats(tuple(features), means, stds, int(row["rows"]))


def standardised_columns(features, mean, std) -> dict:
    """Expressions (x − mean) / std for each feature, std 0 taken as 1."""
    return {
        c: (F.col(f"`{c}`").cast("double") - F.lit(float(m))) / F.lit(float(s) if s else 1.0)
        for c, m, s in zip(features, mean, std)
    }


def standardise(df: DataFrame, stats: ScalerStats, key: str = "ID") -> DataFrame:
    """Key plus the standardised features under their own names."""
    cols = standardised_columns(stats.features, stats.mean, stats.std)
    return df.select(key, *[cols[c].alias(c) for c in stats.features])


def scale_audit(raw: DataFrame, scaled: DataFrame, features: list[str]) -> DataFrame:
    """Mean and sample std of each feature before ('raw') and after ('scaled') scaling."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        aggs = []
        for i, c in enumerate(features):
            x = F.col(f"`{c}`").cast("double")
            aggs += [F.avg(x).alias(f"m_{i}"), F.stddev_samp(x).alias(f"s_{i}")]
        structs = [F.struct(F.lit(c).alias("feature"), F.lit(name).alias("stage"),
                            F.col(f"m_{i}").alias("mean"), F.col(f"s_{i}").alias("std"))
                   for i, c in enumerate(features)]
        return df.agg(*aggs).select(F.inline(F.array(*structs)))

    return stage(raw, "raw").unionByName(stage(scaled, "scaled"))
