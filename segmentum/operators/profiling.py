"""Profiling aggregations of the raw export: summary, value counts, missing
values, histogram, box statistics, describe and preview.

Each profile is a single aggregation over the table with one slot per column,
returned in long form; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from segmentum.functions.quantiles import column_quantiles, exact_quantiles


def _missing(df: DataFrame, column: str) -> Column:
    """True where a value is missing: NULL, or NaN for floating columns."""
    c = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows_per_column(row_df: DataFrame, columns: list[str], fields: dict[str, str],
                     name: str = "column_name") -> DataFrame:
    structs = [F.struct(F.lit(c).alias(name),
                        *[F.col(f"{prefix}_{i}").alias(field) for field, prefix in fields.items()])
               for i, c in enumerate(columns)]
    return row_df.select(F.inline(F.array(*structs)))


def table_summary(df: DataFrame) -> DataFrame:
    """Per column: stored name, type name, non-missing count and the row count."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~_missing(df, c)).alias(f"n_{i}") for i, c in enumerate(columns)]
    types = {c: df.schema[c].dataType.simpleString() for c in columns}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                        F.col(f"n_{i}").alias("non_null"), F.col("rows").alias("rows"))
               for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: records with a missing value (NaN counts for floating columns)."""
    columns = df.columns
    row = df.agg(*[F.count_if(_missing(df, c)).alias(f"z_{i}") for i, c in enumerate(columns)])
    return _rows_per_column(row, columns, {"nulls": "z"})


def null_percentages(df: DataFrame) -> DataFrame:
    """Per column: 100 × missing records / all records."""
    columns = df.columns
    total = F.count(F.lit(1))
    row = df.agg(*[(F.lit(100.0) * F.count_if(_missing(df, c)) / total).alias(f"p_{i}")
                   for i, c in enumerate(columns)])
    return _rows_per_column(row, columns, {"null_pct": "p"})


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: records holding it, ranked most frequent first.

    Values compare exactly; ties rank by value in byte order.
    """
    parts = None
    for c in columns:
        part = (df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("count"))
                .select(F.lit(c).alias("column_name"), "value", "count"))
        parts = part if parts is None else parts.unionByName(part)
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return parts.withColumn("rank", F.row_number().over(order).cast("int"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-missing values of `column`.

    Bin i covers [lo + (i−1)w, lo + i·w) and the last bin also holds the
    maximum; empty bins appear with 0.  A constant column gives one bin with
    lower = upper = the value.  No values give no rows.
    """
    x = F.col(f"`{column}`").cast("double")
    values = df.where(~_missing(df, column)).select(x.alias("x"))
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).first()
    spark = df.sparkSession
    if bounds is None or not bounds["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        return values.agg(F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"),
                          F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )
    return (edges.join(counts, on="bin", how="left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Quartiles (linear interpolation at p·(n−1)), 1.5 × IQR fences, whiskers
    and outlier counts of the non-null values of `column`."""
    x = F.col(f"`{column}`").cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(values, "x", [0.25, 0.5, 0.75])
    if q is None:
        return df.sparkSession.createDataFrame(
            [], "q1 double, median double, q3 double, iqr double, lower_fence double, "
                "upper_fence double, lower_whisker double, upper_whisker double, "
                "outliers_low bigint, outliers_high bigint")
    q1, med, q3 = (float(v) for v in q)
    iqr = q3 - q1
    lower, upper = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    xs = F.col("x")
    return values.agg(
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"), F.lit(lower).alias("lower_fence"), F.lit(upper).alias("upper_fence"),
        F.min(F.when(xs >= F.lit(lower), xs)).alias("lower_whisker"),
        F.max(F.when(xs <= F.lit(upper), xs)).alias("upper_whisker"),
        F.count_if(xs < F.lit(lower)).alias("outliers_low"),
        F.count_if(xs > F.lit(upper)).alias("outliers_high"),
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, exact quartiles and max; NULLs skipped."""
    held = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).persist()
    try:
        quartiles = column_quantiles(held, columns, [0.25, 0.5, 0.75])
        found = held.agg(*[f(F.col(f"`{c}`")).alias(f"{f.__name__}_{i}") for i, c in enumerate(columns)
                           for f in (F.count, F.avg, F.stddev_samp, F.min, F.max)]).first()
    finally:
        held.unpersist()
    rows = []
    for i, (c, q) in enumerate(zip(columns, quartiles, strict=True)):
        count, mean, std, least, most = found[5 * i:5 * i + 5]
        rows.append((c, count, mean, std, least, *(q or [None] * 3), most))
    return df.sparkSession.createDataFrame(
        rows, "feature string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def smallest_keys(df: DataFrame, key: str, n: int) -> list:
    """The n smallest distinct values of `key`.

    Each step is a min() over the key column alone (column-pruned scan, no
    shuffle), so a key repeated across a large share of rows costs nothing
    extra.  n is a small preview size.
    """
    found: list = []
    c = F.col(key)
    for _ in range(n):
        pred = c.isNotNull() if not found else c > F.lit(found[-1])
        row = df.where(pred).agg(F.min(c).alias("m")).first()
        if row is None or row["m"] is None:
            break
        found.append(row["m"])
    return found


def preview(df: DataFrame, key: str = "ID", n: int = 5) -> DataFrame:
    """The n distinct records with the smallest key, all columns unchanged."""
    keys = smallest_keys(df, key, n)
    if not keys:
        return df.limit(0)
    return df.where(F.col(key).isin(keys)).dropDuplicates([key])


def approx_quantiles(df: DataFrame, column: str, probabilities, accuracy: int = 10_000) -> DataFrame:
    """Stored values whose rank is within n / accuracy of ceil(q·n), per q."""
    probs = [float(p) for p in probabilities]
    row = df.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("v"))
    structs = [F.struct(F.lit(p).alias("q"), F.col("v")[i].alias("value")) for i, p in enumerate(probs)]
    return row.select(F.inline(F.array(*structs)))
