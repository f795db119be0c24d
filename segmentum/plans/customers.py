"""Jobs over the raw marketing export: profiling, cleaning, feature engineering
and feature selection.

Every job takes a Spark session and the folder holding the Parquet tables,
and returns a DataFrame.  Jobs that the original scripts ended by writing a
stage table also write theirs below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum import config
from segmentum.operators import cleaning, features, profiling, scaling, selection
from segmentum.sources import storage, tables


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export, typed by name, NaN income as NULL."""
    return tables.read_marketing_customers(spark, tables.table_path(folder, "marketing_customers"))


def cleaned(spark: SparkSession, folder: str, income_limit: float = config.INCOME_LIMIT,
            approx_median: bool = False) -> cleaning.CleanResult:
    """Cleaning applied to the export in `folder`."""
    return cleaning.clean_customers(raw_customers(spark, folder), income_limit, approx_median)


def engineered(spark: SparkSession, folder: str, as_of: dt.date | str = config.DEFAULT_AS_OF,
               income_limit: float = config.INCOME_LIMIT) -> DataFrame:
    """Cleaned and engineered customers."""
    return features.engineer_features(cleaned(spark, folder, income_limit).table, as_of)


def model_ready_from(eng: DataFrame, k: int = config.N_FEATURES) -> tuple[DataFrame, list[str], DataFrame]:
    """ID plus the k highest-variance features of an engineered table, in
    ascending variance; also the ordered feature list and the top-k table."""
    top = selection.top_variance_features(selection.variance_ranking(eng), k)
    names = selection.feature_list(top)
    return eng.select("ID", *names), names, top


def model_ready(spark: SparkSession, folder: str, as_of: dt.date | str = config.DEFAULT_AS_OF,
                k: int = config.N_FEATURES) -> tuple[DataFrame, list[str], DataFrame]:
    """Model-ready table of the export in `folder`.

    The engineered table is written once, so the variance ranking and the
    model-ready projection read it instead of repeating the cleaning shuffle.
    """
    eng = storage.materialise(engineered(spark, folder, as_of), storage.scratch_path(spark, "engineered"))
    return model_ready_from(eng, k)


# ---------------------------------------------------------------- profiling


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, and each column's type and non-null count (NaN is missing)."""
    raw = tables.read_marketing_customers_raw(spark, tables.table_path(folder, "marketing_customers"))
    return profiling.table_summary(raw)


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each Education and Marital_Status value, most frequent first."""
    return profiling.value_counts(raw_customers(spark, folder), ["Education", "Marital_Status"])


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw export (NaN income counts)."""
    raw = tables.read_marketing_customers_raw(spark, tables.table_path(folder, "marketing_customers"))
    return profiling.null_counts(raw)


def null_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per column, in percent of all records."""
    raw = tables.read_marketing_customers_raw(spark, tables.table_path(folder, "marketing_customers"))
    return profiling.null_percentages(raw)


def income_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of raw income before imputation."""
    return profiling.histogram(raw_customers(spark, folder), "Income", bins)


def income_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of imputed income before the outlier cap."""
    distinct = cleaning.distinct_records(raw_customers(spark, folder))
    fill = cleaning.median_value(distinct, "Income")
    return profiling.box_stats(cleaning.fill_nulls(distinct, "Income", fill), "Income")


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the recency, frequency and monetary columns of engineered customers."""
    return profiling.describe(engineered(spark, folder), features.RFM_COLUMNS)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five distinct records of the raw export by ID, unchanged."""
    raw = tables.read_marketing_customers_raw(spark, tables.table_path(folder, "marketing_customers"))
    return profiling.preview(raw, "ID", 5)


def approx_income_quantiles(spark: SparkSession, folder: str,
                            probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate quantiles of cleaned income, rank error at most 0.0001·n."""
    return profiling.approx_quantiles(cleaned(spark, folder).table, "Income", probabilities)


# ----------------------------------------------------------------- cleaning


def _distinct_customers(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One record per customer, written once for all steps that read them."""
    return storage.materialise(cleaning.distinct_records(raw), storage.scratch_path(spark, "distinct-customers"))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export; returns the written table.

    The job's folder `cleaned-customers` keeps the table and, beside it, an
    audit of the fill value and of the rows filled, dropped and kept.
    """
    raw = raw_customers(spark, folder)
    distinct = _distinct_customers(spark, raw)
    result = cleaning.clean_distinct(distinct)
    base = storage.job_path(spark, "cleaned-customers", folder)
    storage.publish(cleaning.income_audit(distinct, raw.count(), result.income_fill), f"{base}/audit")
    return spark.read.parquet(storage.publish(result.table, f"{base}/table"))


def load_campaign_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Load the export from CSV files below `path` into a typed table.

    Records that cannot be read whole are left out.  The job's folder
    `campaign-csv` keeps the table, a `quarantine` of those records with the
    reason, and a `report` of how many were loaded and quarantined.  Set
    `line_breaks` to false if no field holds one, so that tasks share large files.
    """
    parsed = storage.materialise(tables.read_marketing_csv(spark, path, line_breaks),
                                 storage.scratch_path(spark, "campaign-csv"))
    base = storage.job_path(spark, "campaign-csv", path)
    faulty = F.col("reason").isNotNull()
    storage.publish(parsed.where(faulty).select("record", "reason"), f"{base}/quarantine")
    storage.publish(parsed.agg(F.count_if(~faulty).alias("loaded"), F.count_if(faulty).alias("quarantined")),
                    f"{base}/report")
    return spark.read.parquet(storage.publish(parsed.where(~faulty).drop("record", "reason"), f"{base}/table"))


def clean_customers_approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """As clean_customers, with an approximate median fill in bounded memory."""
    result = cleaned(spark, folder, approx_median=True)
    path = storage.scratch_path(spark, "cleaned-approx")
    out = storage.materialise(result.table, f"{path}/table")
    spark.createDataFrame([(result.income_fill,)], "income_fill double") \
        .write.mode("overwrite").parquet(f"{path}/fill")
    return out


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning did: repeats, fill value, filled nulls, rows dropped and kept."""
    raw = raw_customers(spark, folder)
    distinct = _distinct_customers(spark, raw)
    result = cleaning.clean_distinct(distinct)
    after_age = features.engineer_features(result.table).count()
    return cleaning.cleaning_audit(distinct, raw.count(), result.income_fill, after_age)


# ------------------------------------------------------ feature engineering


def engineer_features(spark: SparkSession, folder: str,
                      as_of: dt.date | str = config.DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers with derived features and the age cap; returns the written table.

    Writes the cleaned table first.  The job's folder `engineered-customers`
    keeps the result and an audit of the rows that the age cap dropped.
    """
    clean = clean_customers(spark, folder)
    base = storage.job_path(spark, "engineered-customers", folder)
    table = spark.read.parquet(storage.publish(features.engineer_features(clean, as_of), f"{base}/table"))
    before, after = clean.count(), table.count()
    storage.publish(spark.createDataFrame([(before, before - after, after)],
                                          "customers bigint, age_dropped bigint, after_age bigint"), f"{base}/audit")
    return table


def rfm_view(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, TotalPurchases and TotalSpend per customer."""
    return features.rfm_view(engineered(spark, folder))


# -------------------------------------------------------- feature selection


def variance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric engineered column ranked by unscaled sample variance."""
    return selection.variance_ranking(engineered(spark, folder))


def top_variance_features(spark: SparkSession, folder: str, k: int = config.N_FEATURES) -> DataFrame:
    """The k largest-variance columns in ascending variance."""
    return selection.top_variance_features(selection.variance_ranking(engineered(spark, folder)), k)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the eight model features; write the model-ready table, the ordered
    feature list (one name per line) and the correlation matrix."""
    ready, names, top = model_ready(spark, folder)
    path = storage.scratch_path(spark, "selection")
    ready.write.mode("overwrite").parquet(f"{path}/model_ready")
    spark.createDataFrame([(n,) for n in names], "feature string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/features")
    selection.correlation_matrix(ready, names).write.mode("overwrite").parquet(f"{path}/correlation")
    return top


def feature_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of the eight model features."""
    ready, names, _ = model_ready(spark, folder)
    return selection.correlation_matrix(ready, names)


def spend_correlation_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each model feature with TotalSpend, TotalPurchases and Income."""
    ready, names, _ = model_ready(spark, folder)
    return selection.correlation_slice(selection.correlation_matrix(ready, names))


# ------------------------------------------------------------ standardising


def standardise_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model features standardised with population statistics."""
    ready, names, _ = model_ready(spark, folder)
    return scaling.standardise(ready, scaling.fit_scaler(ready, names))


def scale_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample std of each model feature before and after scaling."""
    ready, names, _ = model_ready(spark, folder)
    scaled = scaling.standardise(ready, scaling.fit_scaler(ready, names))
    return scaling.scale_audit(ready, scaled, names)
