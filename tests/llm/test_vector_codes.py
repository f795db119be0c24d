import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from segmentum.llm.vector_codes import compress_vectors, hilbert_keys


def slow_codes(rows, parts=16, entries=64, rounds=2):
    """The same codes, comparing every part with every entry."""
    rows = sorted((r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)),
                  key=lambda r: (r.vec_id is None, r.vec_id))
    values = np.floor(256 * np.array([r.embedding for r in rows])).astype(np.int64).reshape(len(rows), parts, -1)
    first = {r.vec_id: v for r, v in zip(rows, values, strict=True) if r.vec_id is not None}
    books = np.array(list(first.values())[:entries])

    def nearest():
        return ((values[:, None] - books) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(rounds):
        found = nearest()
        for part in range(parts):
            for entry in set(found[:, part].tolist()):
                own = values[found[:, part] == entry, part]
                books[entry, part] = own.sum(axis=0) // len(own)
    found = nearest()
    errors = ((values - books[found, np.arange(parts)]) ** 2).sum(axis=(1, 2)).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors, strict=True):
        by_label[row.label] += error
    text = ",".join(map(str, books.transpose(1, 0, 2).ravel().tolist()))
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted((r.vec_id or 0, bytes(f.astype(np.uint8)).hex(), e, by_label[r.label], digest)
                  for r, f, e in zip(rows, found, errors, strict=True))


def codes(vectors, **options):
    return sorted((r[0] or 0, *r[1:]) for r in compress_vectors(vectors, **options).collect())


def test_codes_match_full_comparison(spark, small):
    vectors = spark.read.parquet(f"{small}/embeddings.parquet")
    assert codes(vectors) == slow_codes(vectors.collect())


def test_codes_of_odd_vectors(spark):
    """Vectors made up for the test: ties, repeated rows, nulls and values that aren't numbers."""
    random = np.random.default_rng(3)
    rows = [(i, random.integers(-3, 3, 8).tolist(), i % 3 or None, "x") for i in range(500)]
    rows = [(i, [x / 256 for x in v], label, x) for i, v, label, x in rows]
    rows += [rows[5], (None, [0.25] * 8, 7, "x"), (900, None, 1, "x"), (901, [], 1, "x"), (902, [None] * 8, 1, "x"),
             (903, [math.nan] * 8, 1, "x"), (-1, [math.inf] * 8, 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, key string").repartition(3)
    assert codes(vectors, parts=2, entries=10) == slow_codes(vectors.collect(), 2, 10)
    assert codes(vectors.where("vec_id < 4"), parts=2) == slow_codes(vectors.where("vec_id < 4").collect(), 2)
    assert compress_vectors(vectors.where("vec_id > 899")).count() == 0
    other = spark.createDataFrame([(1000, [1.0] * 16, 1, "x")], vectors.schema)
    assert len(codes(vectors.union(other), parts=2)) == 502
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors, parts=3)


@pytest.mark.parametrize("dimensions", [1, 2, 3])
def test_the_curve_visits_neighbours(dimensions):
    side = 8
    points = np.stack(np.meshgrid(*[np.arange(side)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    walk = points[np.argsort(hilbert_keys(points))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
