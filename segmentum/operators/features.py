"""Feature engineering: spend, purchase and campaign totals, education level,
tenure and age, the age cap, and removal of the replaced source columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum import config
from segmentum.functions.dates import date_literal, fail_unless_day_first, parse_day_first

# Spend per product category; their sum is TotalSpend.
SPEND_COLUMNS = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
                 "MntSweetProducts", "MntGoldProds"]
# Purchases per channel; their sum is TotalPurchases (deal purchases are not added).
PURCHASE_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases"]
# Campaign acceptance flags; their sum is TotalCampaignsAccepted.
CAMPAIGN_COLUMNS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4",
                    "AcceptedCmp5"]
# Education level by exact education text; any other text has no level.
EDUCATION_LEVELS = {"Basic": 1, "2n Cycle": 2, "Graduation": 3, "Master": 4, "PhD": 4}
# Columns replaced by the derived features and constant columns.
DROPPED_COLUMNS = (["Year_Birth", "Education", "Dt_Customer"] + SPEND_COLUMNS
                   + PURCHASE_COLUMNS + CAMPAIGN_COLUMNS + ["Z_CostContact", "Z_Revenue"])
# Recency, frequency and monetary columns of the RFM view.
RFM_COLUMNS = ["Recency", "TotalPurchases", "TotalSpend"]


def null_safe_sum(columns: list[str]) -> Column:
    """Row sum in which a NULL term counts as 0; an all-NULL row sums to 0."""
    terms = [F.coalesce(F.col(c), F.lit(0)) for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def education_level(column: str = "Education") -> Column:
    """Ordinal education level, NULL for unknown text."""
    c = F.col(column)
    expr = None
    for text, level in EDUCATION_LEVELS.items():
        expr = (F.when(c == F.lit(text), F.lit(level)) if expr is None
                else expr.when(c == F.lit(text), F.lit(level)))
    return expr.cast("int")


def derived_columns(as_of: dt.date | str = config.DEFAULT_AS_OF) -> dict[str, Column]:
    """Expressions of the six derived features over raw export columns."""
    day = date_literal(as_of)
    return {
        "TotalSpend": null_safe_sum(SPEND_COLUMNS).cast("bigint"),
        "TotalPurchases": null_safe_sum(PURCHASE_COLUMNS).cast("bigint"),
        "TotalCampaignsAccepted": null_safe_sum(CAMPAIGN_COLUMNS).cast("bigint"),
        "EducationLevel": education_level(),
        "CustomerTenure": F.datediff(day, parse_day_first(F.col("Dt_Customer"))).cast("int"),
        "Age": (F.year(day) - F.col("Year_Birth")).cast("bigint"),
    }


def add_features(df: DataFrame, as_of: dt.date | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Append TotalSpend, TotalPurchases, TotalCampaignsAccepted, EducationLevel,
    CustomerTenure (days from the join date to `as_of`) and Age (year of `as_of`
    minus birth year).  A join date that is not a valid day-first date fails."""
    return df.withColumns(derived_columns(as_of))


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns, failing when one is absent (Spark would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*columns)


def engineer_features(clean: DataFrame, as_of: dt.date | str = config.DEFAULT_AS_OF,
                      age_limit: int = config.AGE_LIMIT) -> DataFrame:
    """Derived features, the inclusive age cap (NULL age dropped) and removal of
    the replaced source columns; everything else passes through.  An invalid
    join date fails even in a row that the age cap drops."""
    featured = add_features(clean, as_of)
    kept = featured.where(fail_unless_day_first(F.col("Dt_Customer"), F.col("Age") <= F.lit(age_limit)))
    return drop_columns(kept, DROPPED_COLUMNS)


def rfm_view(engineered: DataFrame, key: str = "ID") -> DataFrame:
    """Recency, frequency and monetary columns per customer."""
    return engineered.select(key, *RFM_COLUMNS)
