"""The jobs that segment customers by mixtures and by density, against their laws."""

import numpy as np
import pytest

from segmentum.operators import mixtures
from segmentum.plans import customers


def mixture_of(x, shares):
    sizes = shares.sum(axis=0)
    means = shares.T @ x / sizes[:, None]
    spreads = [((x - m) * p[:, None]).T @ (x - m) / n for m, p, n in zip(means, shares.T, sizes, strict=True)]
    return mixtures.Mixture((), sizes / len(x), means, np.array(spreads))


def test_mixture_of_equal_rows_fails(spark):
    rows = spark.createDataFrame([(float(i % 2), float(i % 2)) for i in range(20)], "a double, b double")
    with pytest.raises(ValueError, match="no mixture of 3 segments"):
        mixtures.fit_mixture(rows, ["a", "b"], restarts=1)
