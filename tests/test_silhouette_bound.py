"""The silhouette within a stated error against the exact one, and how much work it saves."""

import numpy as np
import pytest

from segmentum.operators import silhouette_bound
from segmentum.operators.silhouette_bound import distance_sums, silhouette_within
from segmentum.plans import segments


def plain_sums(a, b):
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2)).sum(axis=1)


@pytest.mark.parametrize("share", [0.2, 0.01, 0.0001])
def test_distance_sums_keep_their_bound(share):
    # Made-up points: two clouds, a line and many copies of one point.
    rng = np.random.default_rng(8)
    a = np.vstack([rng.normal(0, 1, (700, 3)), np.full((400, 3), 2.0)])
    b = np.vstack([rng.normal(5, 3, (900, 3)), np.full((500, 3), 2.0), np.outer(np.arange(300), [1, 0, 0])])
    exact = plain_sums(a, b)
    assert (np.abs(distance_sums(a, b, share) - exact) <= share * exact * (1 + 1e-9)).all()
    assert distance_sums(a[:0], b, share).size == 0 and not distance_sums(a, b[:0], share).any()


def test_work_grows_slower_than_the_pairs(monkeypatch):
    compared, whole = [], silhouette_bound._whole_sums
    monkeypatch.setattr(silhouette_bound, "_whole_sums", lambda x, counts, *more: compared.append(len(x) * len(counts))
                        or whole(x, counts, *more))
    work = []
    for count in (4000, 16000):
        x = np.random.default_rng(1).normal(0, 1, (count, 2))
        compared.clear()
        distance_sums(x, x, 0.01)
        work.append(sum(compared))
    assert work[1] < 8 * work[0]  # all pairs would be 16 times as many


def test_near_groups_count_as_a_whole_if_others_leave_room():
    # Made-up points on a line, in 200 groups of neighbours.
    x = np.sort(np.random.default_rng(3).uniform(0, 1000, 10_000))[:, None]
    groups = x.reshape(200, 50, 1)
    counts, means, variances = np.full(200, 50), groups.mean(axis=1), groups.var(axis=1).sum(axis=1)
    own = groups[100]
    wide = silhouette_bound.wide_groups(own.min(axis=0), own.max(axis=0), counts, means, variances, 0.01)
    assert not wide.any()
    sums, exact = silhouette_bound._whole_sums(own, counts, means, variances).sum(axis=1), plain_sums(own, x)
    assert (np.abs(sums - exact) <= 0.01 * exact).all()
    # By themselves, the nearest ones are too wide.
    assert silhouette_bound.wide_groups(own.min(axis=0), own.max(axis=0), counts[99:102], means[99:102],
                                        variances[99:102], 0.01).any()


def test_saved_model_is_scored_within_its_error(spark, small):
    exact, found = segments.silhouette_raw(spark, small).first(), segments.silhouette_within_error(spark, small).first()
    assert found["points"] == exact["points"]
    assert abs(found["silhouette"] - exact["silhouette"]) <= found["largest_error"]
