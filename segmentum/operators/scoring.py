"""Scoring with a saved segmentation model.

A model is a small table (one row per segment): feature order, standardisation
statistics, centroids and the spend-rank name binding.  Scoring compiles the
model into literal column arithmetic - standardise, squared distance to each
centroid, arg-min with ties to the lowest id - so it is a narrow projection
with no join and no shuffle of the scored rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum import config
from segmentum.operators.scaling import standardised_columns

# A saved model never holds more segments than this; it bounds what is collected.
MAX_SEGMENTS = 1000

# Request fields and the model features they feed.
REQUEST_FEATURES = {
    "income": "Income",
    "age": "Age",
    "recency": "Recency",
    "total_spend": "TotalSpend",
    "total_purchases": "TotalPurchases",
    "num_web_visits_month": "NumWebVisitsMonth",
    "num_deals_purchases": "NumDealsPurchases",
    "customer_tenure": "CustomerTenure",
}


@dataclass(frozen=True)
class SegmentModel:
    """A saved k-means segmentation model."""

    model_id: int
    k: int
    trained_at: dt.datetime | None
    as_of: dt.date
    features: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]
    centers: dict  # segment_id -> tuple of standardised coordinates
    spend_rank: dict  # segment_id -> rank by mean spend, 1 = highest

    @property
    def segment_ids(self) -> list[int]:
        return sorted(self.centers)


def load_model(models: DataFrame, model_id: int = config.DEFAULT_MODEL_ID) -> SegmentModel:
    """Read one model from a segment_models table; an unknown id fails.

    Only the model's own rows (one per segment, bounded) reach the driver.
    """
    rows = (models.where(F.col("model_id") == F.lit(model_id))
            .dropDuplicates(["segment_id"]).limit(MAX_SEGMENTS + 1).collect())
    if not rows:
        raise ValueError(f"unknown model_id {model_id}")
    if len(rows) > MAX_SEGMENTS:
        raise ValueError(f"model {model_id} has more than {MAX_SEGMENTS} segments")
    first = rows[0]
    return SegmentModel(
        model_id=int(model_id),
        k=int(first["k"]),
        trained_at=first["trained_at"],
        as_of=first["as_of"],
        features=tuple(first["features"]),
        mean=tuple(float(v) for v in first["feature_mean"]),
        std=tuple(float(v) for v in first["feature_std"]),
        centers={int(r["segment_id"]): tuple(float(v) for v in r["center"]) for r in rows},
        spend_rank={int(r["segment_id"]): int(r["spend_rank"]) for r in rows},
    )


def squared_distance(coords: list[Column], center) -> Column:
    """Squared Euclidean distance between coordinate columns and a literal point."""
    total = None
    for c, v in zip(coords, center):
        term = (c - F.lit(float(v))) * (c - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def nearest_center(coords: list[Column], centers: dict) -> Column:
    """Id of the nearest centre (squared Euclidean); ties go to the lowest id.

    NULL when any coordinate is NULL.
    """
    candidates = [F.struct(squared_distance(coords, centers[j]).alias("d"),
                           F.lit(int(j)).alias("id")) for j in sorted(centers)]
    nearest = F.array_min(F.array(*candidates)).getField("id")
    complete = None
    for c in coords:
        complete = c.isNotNull() if complete is None else complete & c.isNotNull()
    return F.when(complete, nearest).cast("int")


def nearest_center_compact(coords: list[Column], centers: dict) -> Column:
    """As nearest_center, as one array expression whose size does not grow with k.

    Used when many labellings are computed in one projection (a k sweep),
    where the unrolled form would exceed the generated-code size limit.
    """
    ids = sorted(centers)
    x = F.array(*[c.cast("double") for c in coords])
    table = F.array(*[F.array(*[F.lit(float(v)) for v in centers[j]]) for j in ids])
    id_of = F.array(*[F.lit(int(j)) for j in ids])

    def dist(center):
        return F.aggregate(F.zip_with(x, center, lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, v: acc + v)

    best = F.array_min(F.transform(table, lambda c, i: F.struct(dist(c).alias("d"), i.alias("i"))))
    return F.element_at(id_of, best.getField("i") + 1).cast("int")


def nearest_distance(coords: list[Column], centers: dict) -> Column:
    """Squared distance to the nearest centre."""
    return F.least(*[squared_distance(coords, centers[j]) for j in sorted(centers)])


def rank_lookup(segment: Column, ranks: dict) -> Column:
    """The spend rank of a segment id, from the model's binding."""
    expr = None
    for j in sorted(ranks):
        expr = (F.when(segment == F.lit(j), F.lit(ranks[j])) if expr is None
                else expr.when(segment == F.lit(j), F.lit(ranks[j])))
    return expr.cast("int")


def standardised_features(model: SegmentModel) -> list[Column]:
    """Columns z_j = (x_j − mean_j) / std_j in model feature order."""
    cols = standardised_columns(model.features, model.mean, model.std)
    return [cols[c] for c in model.features]


def assign_segments(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Add model_id, segment_id and spend_rank to rows holding the model's features."""
    # In a projection of their own, they are computed once and not for every centre.
    z = {f"_z_{i}": c for i, c in enumerate(standardised_features(model))}
    segment = nearest_center([F.col(c) for c in z], model.centers)
    return (df.withColumns(z).withColumn("segment_id", segment).drop(*z)
            .withColumns({"model_id": F.lit(model.model_id).cast("bigint"),
                          "spend_rank": rank_lookup(F.col("segment_id"), model.spend_rank)}))


def distance_to_assigned(model: SegmentModel, segment_col: str = "segment_id") -> Column:
    """Squared distance from a row's standardised features to its segment's centre."""
    z = standardised_features(model)
    expr = None
    for j in model.segment_ids:
        d = squared_distance(z, model.centers[j])
        expr = (F.when(F.col(segment_col) == F.lit(j), d) if expr is None
                else expr.when(F.col(segment_col) == F.lit(j), d))
    return expr


def catalogue_for_ranks(catalog: DataFrame, ranks) -> DataFrame:
    """Catalogue rows for the given spend ranks, marked for broadcast.

    The catalogue has one row per spend rank, so the result holds at most
    len(ranks) rows: a proven bound that makes the broadcast safe.
    """
    return F.broadcast(catalog.where(F.col("spend_rank").isin(sorted(set(ranks)))))


CATALOGUE_FIELDS = ["segment_name", "color", "icon", "description", "strategy", "traits"]


def attach_catalogue(scored: DataFrame, catalog: DataFrame, ranks) -> DataFrame:
    """Join the catalogue fields by spend rank; action defaults to REVIEW."""
    cat = catalogue_for_ranks(catalog, ranks).select("spend_rank", *CATALOGUE_FIELDS, "action")
    joined = scored.join(cat, on="spend_rank", how="left")
    return joined.withColumn("action", F.coalesce(F.col("action"), F.lit(config.DEFAULT_ACTION)))


def request_feature_columns(prefix: str = "") -> dict:
    """Map validated request fields onto model feature names."""
    return {feature: F.col(f"{prefix}{field}") for field, feature in REQUEST_FEATURES.items()}
