"""Cleaning: one row per customer, recoded categories, imputed income, outlier caps.

Order matters and follows the original scripts: repeats are removed first, the
income median is taken over all distinct records before any filter, and the
income cap is applied after the fill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum import config
from segmentum.functions.quantiles import exact_quantiles

# Marital status values recoded to 'Single' (exact, case-sensitive match).
SINGLE_ALIASES = ["Alone", "Absurd", "YOLO"]
SINGLE = "Single"

# Rank accuracy of the approximate median: the rank error is at most n / accuracy.
APPROX_MEDIAN_ACCURACY = 10_000


def distinct_records(df: DataFrame, key: str = "ID") -> DataFrame:
    """One row per key.

    Repeated records are verbatim copies, so keeping any one of them is exact.
    The aggregation is partial per partition before the shuffle on the key.
    """
    return df.dropDuplicates([key])


def recode_categories(df: DataFrame, column: str = "Marital_Status",
                      aliases=SINGLE_ALIASES, target: str = SINGLE) -> DataFrame:
    """Replace exact alias values of `column` with `target`; others are unchanged."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(list(aliases)), F.lit(target)).otherwise(c))


def median_value(df: DataFrame, column: str = "Income", approx: bool = False,
                 accuracy: int = APPROX_MEDIAN_ACCURACY) -> float | None:
    """Median of the non-null values of `column`.

    Exact by default (mean of the two middle values for an even count).  With
    `approx` the result is a stored value whose rank is within n / accuracy of
    the middle, computed in bounded memory per task.
    """
    c = F.col(column)
    if not approx:
        found = exact_quantiles(df, column, [0.5])
        return found[0] if found else None
    row = df.where(c.isNotNull()).agg(F.percentile_approx(c, 0.5, accuracy).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])


def fill_nulls(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """NULL in `column` becomes `value`, as a double so a fraction is kept."""
    c = F.col(column).cast("double")
    filled = F.coalesce(c, F.lit(value).cast("double")) if value is not None else c
    return df.withColumn(column, filled)


def upper_limit(column: str, limit: float, inclusive: bool = False) -> Column:
    """Predicate keeping values below (or at, when inclusive) the limit; NULL fails."""
    c = F.col(column)
    return c <= F.lit(limit) if inclusive else c < F.lit(limit)


@dataclass
class CleanResult:
    """Cleaned table together with what cleaning did."""

    table: DataFrame
    distinct: DataFrame
    income_fill: float | None


def clean_customers(raw: DataFrame, income_limit: float = config.INCOME_LIMIT,
                    approx_median: bool = False) -> CleanResult:
    """Clean the raw export.

    Repeats count once; NULL (and NaN, already NULL on read) income is filled
    with the median of all distinct records; rows with income at or above the
    limit are dropped; alias marital statuses become 'Single'.  Every column
    passes through with its name and type.
    """
    return clean_distinct(distinct_records(raw), income_limit, approx_median)


def clean_distinct(distinct: DataFrame, income_limit: float = config.INCOME_LIMIT,
                   approx_median: bool = False) -> CleanResult:
    """As `clean_customers`, for records that are distinct already."""
    fill = median_value(distinct, "Income", approx=approx_median)
    filled = fill_nulls(distinct, "Income", fill)
    kept = filled.where(upper_limit("Income", income_limit))
    return CleanResult(recode_categories(kept), distinct, fill)


def income_audit(distinct: DataFrame, records: int, income_fill: float | None,
                 income_limit: float = config.INCOME_LIMIT) -> DataFrame:
    """One-row audit of cleaning: repeats, fill value, filled, dropped and kept rows.

    `records` is the number of rows before repeats were removed.  The rest is
    one scan of the distinct records.
    """
    filled = F.coalesce(F.col("Income"), F.lit(income_fill).cast("double"))
    kept = F.coalesce(filled < F.lit(income_limit), F.lit(False))
    return distinct.agg(
        F.lit(records).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_customers"),
        F.lit(income_fill).cast("double").alias("income_fill"),
        F.count_if(F.col("Income").isNull()).alias("income_filled"),
        F.count_if(~kept).alias("income_dropped"),
        F.count_if(kept).alias("after_income"),
    )


def cleaning_audit(distinct: DataFrame, records: int, income_fill: float | None, after_age: int,
                   income_limit: float = config.INCOME_LIMIT) -> DataFrame:
    """One-row audit of cleaning and feature engineering.

    `after_age` is the number of customers that survived the age filter.
    """
    return income_audit(distinct, records, income_fill, income_limit).select(
        "*",
        (F.col("after_income") - F.lit(after_age)).alias("age_dropped"),
        F.lit(after_age).cast("bigint").alias("after_age"),
    )
