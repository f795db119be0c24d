"""Exact quantiles of columns without holding their values in one task."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values of one quantile's surroundings that are fetched to settle it.
FETCHED_VALUES = 10_000
#: Share of the values on each side of a rank that a sketch leaves in question.
#: Sketches are exact to a ten-thousandth.
MARGIN = 0.0003


@dataclass
class _Search:
    """Bounds around the value at a place between two ranks from 0."""

    column: int
    place: float
    last: int
    below: int
    inside: int
    low: float = -math.inf
    high: float = math.inf
    margin: float = MARGIN

    @property
    def first(self) -> int:
        return math.floor(self.place)

    def within(self):
        """The column's value where it lies between the bounds."""
        value = F.col(f"x{self.column}")
        return F.when(value.between(self.low, self.high), value)

    def between(self, values: list[tuple[float, int]]) -> float:
        """The wanted value by linear interpolation, from all within the bounds and their counts."""
        found, upto = [], self.below
        for value, number in values:
            upto += number
            while len(found) < 2 and upto > (self.first, self.last)[len(found)]:
                found.append(value)
        return found[0] + self.place % 1 * (found[1] - found[0]) if self.place % 1 else found[0]


def _narrow(values: DataFrame, searches: list[_Search]) -> None:
    """Bring the bounds of all searches closer, in two scans."""
    shares = [[min(1.0, max(0.0, (rank - s.below) / s.inside + margin))
               for rank, margin in ((s.first, -s.margin), (s.last + 1, s.margin))] for s in searches]
    bounds = values.agg(*[F.percentile_approx(s.within(), share, 10_000).alias(f"b{i}")
                          for i, (s, share) in enumerate(zip(searches, shares, strict=True))]).first()
    new = [_Search(s.column, s.place, s.last, 0, 0, *b) for s, b in zip(searches, bounds, strict=True)]
    counts = values.agg(*[x for i, s in enumerate(new) for x in (
        F.count_if(F.col(f"x{s.column}") < s.low).alias(f"n{i}"), F.count(s.within()).alias(f"m{i}"))]).first()
    for i, (old, found) in enumerate(zip(searches, new, strict=True)):
        below, inside = counts[2 * i], counts[2 * i + 1]
        if below <= old.first and old.last < below + inside:
            old.low, old.high, old.below, old.inside = found.low, found.high, below, inside
        else:
            old.margin *= 4


def column_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> list[list[float] | None]:
    """Quantiles of each column with linear interpolation at share * (count - 1).

    Nulls are left out; a column without values gives None.  Sketches first
    bound each quantile, so only values close to one are ever grouped.  All
    quantiles of all columns share each scan.
    """
    # Cached, since each step of the search would else compute `df` again.
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(columns)]).persist()
    try:
        counts = values.agg(*[F.count(f"x{i}") for i in range(len(columns))]).first()
        searches = [_Search(i, share * (n - 1), min(math.floor(share * (n - 1)) + 1, n - 1), 0, n)
                    for i, n in enumerate(counts) if n for share in shares]
        while wide := [s for s in searches if s.inside > FETCHED_VALUES and s.low != s.high]:
            _narrow(values, wide)
        near = [F.struct(F.lit(i).alias("search"), s.within().alias("value")) for i, s in enumerate(searches) if s.low != s.high]
        found = {i: [(s.low, s.inside)] for i, s in enumerate(searches) if s.low == s.high}
        if near:
            for r in (values.select(F.inline(F.array(*near))).where("value is not null")
                      .groupBy("search", "value").count().collect()):
                found.setdefault(r["search"], []).append((r["value"], r["count"]))
        results = iter(s.between(sorted(found[i])) for i, s in enumerate(searches))
        return [[next(results) for _ in shares] if n else None for n in counts]
    finally:
        values.unpersist()


def exact_quantiles(df: DataFrame, column: str, shares: list[float]) -> list[float] | None:
    """Quantiles of one column, see `column_quantiles`."""
    return column_quantiles(df, [column], shares)[0]
