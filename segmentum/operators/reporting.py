"""Segment analytics over labelled customers.

Every report is one partial-and-final aggregation of the labelled table by
segment (k groups; the name follows from the id, and grouping by both keeps
the aggregation free of sorts), followed by windows over those k rows for
shares, ranks and ratios.  The per-segment input is tiny, so the windows without a
partition key run on k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum import config
from segmentum.sources import storage


def _everyone():
    """A window over all rows (used on k-row aggregates only)."""
    return Window.partitionBy()


def segment_sizes(labelled: DataFrame, segment: str = "segment_id") -> DataFrame:
    """Customers per segment that has any."""
    return labelled.groupBy(segment).agg(F.count(F.lit(1)).alias("customers"))


def segment_profiles(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Long form: mean of each unscaled feature per segment, not rounded."""
    means = labelled.groupBy("segment_id", "segment_name").agg(
        *[F.avg(F.col(f"`{c}`")).alias(f"m_{i}") for i, c in enumerate(features)],
    )
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{i}").alias("mean"))
               for i, c in enumerate(features)]
    return means.select("segment_id", "segment_name", F.inline(F.array(*structs)))


def analyse_segments(labelled: DataFrame, features: list[str], places: int = 2) -> DataFrame:
    """Wide profile: count and rounded mean of every feature per segment."""
    return labelled.groupBy("segment_id", "segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.bround(F.avg(F.col(f"`{c}`").cast("double")), places).alias(c) for c in features],
    )


def segment_summary(labelled: DataFrame) -> DataFrame:
    """Dashboard figures per segment: size, share and rounded averages."""
    per = labelled.groupBy("segment_id", "segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Income").alias("avg_income"),
        F.avg("TotalSpend").alias("avg_spend"),
        F.avg("Age").alias("avg_age"),
        F.avg("TotalPurchases").alias("avg_purchases"),
        F.avg("NumWebVisitsMonth").alias("avg_web_visits"),
        F.avg("NumDealsPurchases").alias("avg_deals"),
    )
    return per.select(
        "segment_id", "segment_name", "customers",
        F.bround(100.0 * F.col("customers") / F.sum("customers").over(_everyone()), 1).alias("customer_pct"),
        F.bround("avg_income", 0).alias("avg_income"),
        F.bround("avg_spend", 0).alias("avg_spend"),
        F.bround("avg_age", 0).alias("avg_age"),
        F.bround("avg_purchases", 1).alias("avg_purchases"),
        F.bround("avg_web_visits", 1).alias("avg_web_visits"),
        F.bround("avg_deals", 2).alias("avg_deals"),
    )


def revenue_share(labelled: DataFrame) -> DataFrame:
    """Exact revenue (sum of TotalSpend) per segment and its share of the total."""
    per = labelled.groupBy("segment_id", "segment_name").agg(
        F.sum("TotalSpend").cast("bigint").alias("revenue"),
    )
    total = F.sum("revenue").over(_everyone())
    return per.select(
        "segment_id", "segment_name", "revenue",
        F.coalesce(F.try_divide(100.0 * F.col("revenue"), total), F.lit(0.0)).alias("revenue_pct"),
    )


def revenue_concentration(labelled: DataFrame, name: str) -> DataFrame:
    """Share of customers and of revenue held by segments named `name` (0 if none)."""
    hit = F.coalesce(F.col("segment_name") == F.lit(name), F.lit(False))
    return labelled.agg(
        F.lit(name).alias("segment_name"),
        F.coalesce(F.try_divide(100.0 * F.count_if(hit), F.count(F.lit(1))), F.lit(0.0))
        .alias("customer_pct"),
        F.coalesce(F.try_divide(100.0 * F.sum(F.when(hit, F.col("TotalSpend")).otherwise(0)),
                                F.sum("TotalSpend")), F.lit(0.0)).alias("revenue_pct"),
    )


def spend_ranking(labelled: DataFrame) -> DataFrame:
    """Mean spend per segment and its position, 1 = highest (ties: lower id)."""
    per = labelled.groupBy("segment_id", "segment_name").agg(
        F.avg("TotalSpend").alias("avg_spend"),
    )
    order = Window.orderBy(F.col("avg_spend").desc(), F.col("segment_id").asc())
    return per.select(F.row_number().over(order).cast("int").alias("position"),
                      "segment_id", "segment_name", "avg_spend")


def name_by_spend(labelled: DataFrame, catalog: DataFrame,
                  segment: str = "segment_id") -> DataFrame:
    """Bind catalogue names to segments by observed mean-spend rank.

    Rank r takes the catalogue name with spend_rank r, else 'Segment r'.  The
    catalogue is joined after aggregation, on k rows.
    """
    per = labelled.groupBy(segment).agg(F.avg("TotalSpend").alias("avg_spend"))
    order = Window.orderBy(F.col("avg_spend").desc(), F.col(segment).asc())
    ranked = per.withColumn("observed_rank", F.row_number().over(order).cast("int"))
    names = catalog.select(F.col("spend_rank").alias("observed_rank"), "segment_name")
    return ranked.join(names, on="observed_rank", how="left").withColumn(
        "segment_name",
        F.coalesce(F.col("segment_name"),
                   F.concat(F.lit("Segment "), F.col("observed_rank").cast("string"))))


def comparative_metrics(labelled: DataFrame) -> DataFrame:
    """Spend ratio to the lowest-spending segment, deal share of purchases and
    rank by mean web visits (1 + segments with a strictly higher mean)."""
    per = labelled.groupBy("segment_id", "segment_name").agg(
        F.avg("TotalSpend").alias("avg_spend"),
        F.sum("NumDealsPurchases").alias("deals"),
        F.sum("TotalPurchases").alias("purchases"),
        F.avg("NumWebVisitsMonth").alias("visits"),
    )
    by_visits = Window.orderBy(F.col("visits").desc())
    return per.select(
        "segment_id", "segment_name",
        F.try_divide(F.col("avg_spend"), F.min("avg_spend").over(_everyone())).alias("spend_ratio"),
        F.try_divide(100.0 * F.col("deals"), F.col("purchases")).alias("deal_share_pct"),
        F.rank().over(by_visits).cast("int").alias("web_visit_rank"),
    )


def campaign_response(labelled: DataFrame) -> DataFrame:
    """Response, complaint and campaign acceptance rates per segment."""
    return labelled.groupBy("segment_id", "segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("Response").cast("double")).alias("response_rate"),
        F.avg(F.col("Complain").cast("double")).alias("complain_rate"),
        F.avg(F.col("TotalCampaignsAccepted").cast("double")).alias("avg_campaigns"),
    )


def churn_risk(labelled: DataFrame, threshold: int) -> DataFrame:
    """Customers per segment, and those with a Recency above the threshold."""
    per = labelled.groupBy("segment_id", "segment_name", "action").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Recency") > threshold).alias("at_risk"))
    return per.withColumn("at_risk_pct", 100.0 * F.col("at_risk") / F.col("customers"))


def number_in_order(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number all rows 1, 2, ... in an order, without gathering them in one task.

    Rows are sorted over all tasks and numbered within each; the tasks' counts
    then give every one its first number.
    """
    spark = df.sparkSession
    # The upper bits of this id are the number of the task, the lower its rows.
    placed = storage.materialise(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
                                 storage.scratch_path(spark, "ordered"))
    task, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_task", task).join(F.broadcast(starts), "_task")
            .withColumn(name, F.col("_start") + row + 1).drop("_task", "_start", "_place"))


def distinct_segments(labelled: DataFrame) -> DataFrame:
    """Distinct segments in use and the number of labelled customers."""
    return labelled.agg(F.count_distinct("segment_id").alias("segments"),
                        F.count(F.lit(1)).alias("customers"))


def segment_migration(scored_from: DataFrame, scored_to: DataFrame, key: str = "ID") -> DataFrame:
    """Customers per (from segment, to segment) for IDs scored by both models."""
    a = scored_from.select(key, F.col("segment_id").alias("from_segment_id"),
                           F.col("segment_name").alias("from_name"))
    b = scored_to.select(key, F.col("segment_id").alias("to_segment_id"),
                         F.col("segment_name").alias("to_name"))
    return (a.join(b, on=key, how="inner")
            .groupBy("from_segment_id", "to_segment_id", "from_name", "to_name")
            .agg(F.count(F.lit(1)).alias("customers")))


def action_with_default(action_col: str = "action"):
    """Catalogue action, or the default tag when there is none."""
    return F.coalesce(F.col(action_col), F.lit(config.DEFAULT_ACTION))
