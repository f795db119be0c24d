"""Join rows to values of their keys when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of the rows are sent to every task, so there
#: are at most as many of them as its inverse.
FREQUENT = 1 / 20_000


def join_values(rows: DataFrame, values: DataFrame, key: str, number: str) -> DataFrame:
    """Inner join of `rows` with `values`, which has one row for each `key`.

    `number` names the column of `values` that says how many rows have the key.
    Values of frequent keys are broadcast, so that no task gets all their rows;
    the rest is joined by a shuffle.  The result has the columns of both.
    """
    total = values.agg(F.sum(number)).first()[0] or 0
    frequent = F.col(number) > total * FREQUENT
    common = rows.join(F.broadcast(values.where(frequent)), key, "left")
    return (common.where(F.col(number).isNotNull())
            .unionByName(common.where(F.col(number).isNull()).select(rows.columns).join(values.where(~frequent), key)))
