"""Mean silhouette within a stated error, without comparing all pairs of points.

Points are dealt into tiles of nearby points, and those of a tile and cluster
form a group.  The distances from a point to a group with mean m and variance v
(mean squared distance to m) have a mean between D and sqrt(D^2 + v), where D is
the distance to m: the norm is convex, and no mean is above the root of the mean
square.  Groups that are narrow for their distance leave room for wider ones, so
nearly all count as a whole.  Only the few that don't are compared point by
point, and halved until they are narrow enough or small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.operators.evaluation import Labelling, cluster_sizes, distances, mean_scores, point_columns
from segmentum.operators.tiles import meet, tiled_points, vectors_of
from segmentum.sources.storage import materialise, scratch_path

#: Points in a tile, unless that makes more tiles than this.  Each point is measured
#: against the groups of all tiles, so their number bounds the work for a point.
TILE_ROWS, MAX_TILES = 256, 2000
#: Groups of so many points are compared one by one.
BLOCK_ROWS = 128


def _whole_sums(x: np.ndarray, counts: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Sum of distances from each point to each group, in the middle of its bounds."""
    sums = np.empty((len(x), len(means)))
    for rows, columns, distance in distances(x, means):
        furthest = np.sqrt(np.square(distance) + variances[columns])
        sums[rows, columns] = counts[columns] * (distance + furthest) / 2
    return sums


def _narrow(low: np.ndarray, high: np.ndarray, means: np.ndarray, variances: np.ndarray, share: float) -> np.ndarray:
    """Whether groups may count as a whole for every point of a box."""
    gap = np.maximum(0, np.maximum(low - means, means - high))
    return variances <= 4 * share * (gap ** 2).sum(axis=-1)


def wide_groups(low: np.ndarray, high: np.ndarray, counts: np.ndarray, means: np.ndarray, variances: np.ndarray,
                share: float) -> np.ndarray:
    """Which groups of a cluster can't count as a whole for the points of a box.

    The sum of distances to all others is then wrong by at most `share` of it.
    """
    gap = np.sqrt((np.maximum(0, np.maximum(low - means, means - high)) ** 2).sum(axis=1))
    excess = counts * ((np.sqrt(gap ** 2 + variances) - gap) / 2 - share * gap)
    order = np.argsort(excess)
    wide = np.empty(len(gap), bool)
    wide[order] = np.cumsum(excess[order]) > 0
    return wide


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the lower and the upper half along the widest side."""
    order = np.argpartition(x[:, np.argmax(np.ptp(x, axis=0))], len(x) // 2)
    return order[:len(x) // 2], order[len(x) // 2:]


def distance_sums(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Sum of distances from each point of `a` to all of `b`, wrong by at most `share` of it."""
    if not len(a) or not len(b):
        return np.zeros(len(a))
    same = not np.ptp(b, axis=0).any()
    mean, variance = (b[0], 0.0) if same else (b.mean(axis=0), b.var(axis=0).sum())
    if _narrow(a.min(axis=0), a.max(axis=0), mean, variance, share):
        return _whole_sums(a, np.array([len(b)]), mean[None], np.array([variance]))[:, 0]
    if max(len(a), len(b)) <= BLOCK_ROWS:
        return _whole_sums(a, np.ones(len(b)), b, np.zeros(len(b))).sum(axis=1)
    if len(b) >= len(a):
        return sum(distance_sums(a, b[half], share) for half in _halves(b))
    sums = np.empty(len(a))
    for half in _halves(a):
        sums[half] = distance_sums(a[half], b, share)
    return sums


def silhouette_within(points: DataFrame, key: str, features: list[str], labelling: Labelling,
                      error: float = 0.02, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Mean Euclidean silhouette, at most `error` from the exact one; one row: points, silhouette.

    Both mean distances of a point's score are off by at most the share
    error / (2 + error), so their ratio, and with it the score, is off by at most
    `error`.  The work grows in line with the points where few features spread
    them, as with unscaled incomes.  Points that fill many dimensions evenly
    leave few narrow groups, and then it nears that of the exact score.
    Keys are unique and features are not null.  The silhouette is null when fewer
    than two clusters hold points.
    """
    share = error / (2 + error)
    prepared = materialise(point_columns(points, key, features, [labelling]),
                           scratch_path(points.sparkSession, "silhouette-points"))
    sizes = cluster_sizes(prepared, [labelling])
    count = prepared.count()
    tiled = materialise(tiled_points(prepared, count, max(tile_rows, math.ceil(count / MAX_TILES))),
                        scratch_path(points.sparkSession, "silhouette-tiles"))
    x, group = [F.col("x")[i] for i in range(len(features))], F.xxhash64("tile", "l_0")
    groups = tiled.groupBy("tile", "l_0", group.alias("group")).agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"), sum(map(F.var_pop, x)).alias("variance"),
        F.array(*map(F.min, x)).alias("low"), F.array(*map(F.max, x)).alias("high")).toPandas()
    columns = [f"s_0_{i}" for i in range(len(labelling.clusters))]
    if groups.empty:
        return points.sparkSession.createDataFrame([], "points bigint, silhouette double")
    tile, label, number, counts = (groups[c].to_numpy() for c in ("tile", "l_0", "group", "n"))
    lows, highs = vectors_of(groups, "low"), vectors_of(groups, "high")
    same = (lows == highs).all(axis=1)
    means = np.where(same[:, None], lows, vectors_of(groups, "mean"))
    variances = np.where(same, 0.0, groups["variance"].to_numpy())
    belongs = (label[:, None] == np.array(labelling.clusters)).astype(float)

    def near_groups(own: int) -> np.ndarray:
        """Which groups are too wide to count as a whole for this tile's points."""
        low, high = lows[tile == own].min(axis=0), highs[tile == own].max(axis=0)
        near = np.zeros(len(tile), bool)
        for of in belongs.T > 0:
            near[of] = wide_groups(low, high, counts[of], means[of], variances[of], share)
        return near

    def list_near(batches):
        for rows in batches:
            for own in rows["tile"]:
                yield pd.DataFrame({"tile": own, "other": number[near_groups(own)]})

    def sums_of(rows: pd.DataFrame, sums: np.ndarray) -> pd.DataFrame:
        return pd.concat([rows[["pid", "l_0"]].reset_index(drop=True), pd.DataFrame(sums, columns=columns)], axis=1)

    def add_whole(rows: pd.DataFrame) -> pd.DataFrame:
        at, far = vectors_of(rows), ~near_groups(rows["tile"].iloc[0])
        return sums_of(rows, np.concatenate([
            _whole_sums(at[i:i + BLOCK_ROWS], counts[far], means[far], variances[far]) @ belongs[far]
            for i in range(0, len(at), BLOCK_ROWS)]))

    def add_up(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return sums_of(a, np.outer(distance_sums(vectors_of(a), vectors_of(b, "o_x"), share),
                                   np.array(labelling.clusters) == b["o_l_0"].iloc[0]))

    schema = ", ".join(["pid bigint", "l_0 int", *[f"{c} double" for c in columns]])
    per_point = tiled.groupBy("tile").applyInPandas(add_whole, schema)
    near = materialise(tiled.select("tile").distinct().mapInPandas(list_near, "tile bigint, other bigint"),
                       scratch_path(points.sparkSession, "silhouette-pairs"))
    asking, asked = near.select("tile").distinct(), near.select(F.col("other").alias("tile")).distinct()
    count = asking.count()
    if count:
        # There are at most as many rows as groups.
        others = tiled.select(group.alias("tile"), "x", "l_0").join(F.broadcast(asked), "tile", "left_semi")
        compared = meet(tiled.join(F.broadcast(asking), "tile", "left_semi"), others, near, count, add_up, schema,
                        lambda found: found.groupby(["pid", "l_0"], as_index=False).sum())
        per_point = per_point.unionByName(compared).groupBy("pid", "l_0").agg(*[F.sum(c).alias(c) for c in columns])
    return mean_scores(per_point, sizes, [labelling]).select("points", "silhouette")
