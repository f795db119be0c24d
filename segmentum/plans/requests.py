"""Batch jobs over the scoring request log.

Requests are de-duplicated on request_id (a shuffle on a near-unique key, so
the hot demo account does not skew it), validated, mapped onto the model's
features and scored by the same literal expressions as the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentum import config
from segmentum.functions.dates import utc_day
from segmentum.operators import requests as req
from segmentum.operators import scoring
from segmentum.plans.segments import saved_model, score_customer_table, segment_catalog
from segmentum.sources import storage, tables

SCORED_REQUEST_COLUMNS = ["request_id", "received_at", "customer_id", "segment_id",
                          "segment_name", "action"]


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_profile_requests(spark, tables.table_path(folder, "profile_requests"))


def parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests with typed fields, `valid` and `error`."""
    return req.parse_distinct(request_log(spark, folder))


def segment_names(model: scoring.SegmentModel, catalog: DataFrame) -> DataFrame:
    """The name of each of a model's segments (k rows)."""
    ranks = catalog.sparkSession.createDataFrame(
        [(s, r) for s, r in model.spend_rank.items()], "segment_id int, spend_rank int")
    return scoring.attach_catalogue(ranks, catalog, model.spend_rank.values()).select("segment_id", "segment_name")


def score_parsed(parsed: DataFrame, model: scoring.SegmentModel, catalog: DataFrame) -> DataFrame:
    """Score valid parsed requests: segment, spend rank, catalogue fields, action.

    No cleaning and no range checks: a valid request is scored as sent.
    """
    valid = parsed.where(F.col("valid"))
    featured = valid.withColumns(scoring.request_feature_columns())
    scored = scoring.assign_segments(featured, model)
    return scoring.attach_catalogue(scored, catalog, model.spend_rank.values())


def parse_profile_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and type every distinct request; invalid ones go to a quarantine
    table with their reason."""
    parsed = parsed_requests(spark, folder)
    path = storage.scratch_path(spark, "parsed-requests")
    out = storage.materialise(parsed.select("request_id", "valid", *req.BODY_FIELDS, "error",
                                            "source", "received_at", "body"), f"{path}/parsed")
    out.where(~F.col("valid")).select("request_id", "source", "received_at", "body", "error") \
        .write.mode("overwrite").parquet(f"{path}/quarantine")
    return out.select("request_id", "valid", *req.BODY_FIELDS, "error")


def scored_requests(spark: SparkSession, folder: str,
                    model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Scored valid requests with their send time kept for event-time reports."""
    model = saved_model(spark, folder, model_id)
    return score_parsed(parsed_requests(spark, folder), model, segment_catalog(spark, folder))


def score_profile_batch(spark: SparkSession, folder: str,
                        model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Backfill: score the whole request log as one batch.

    Replaces the scored output of this model and writes invalid requests with
    their reason to a quarantine table.
    """
    model = saved_model(spark, folder, model_id)
    path = storage.job_path(spark, "scored-requests", folder, model_id)
    # Written once, so the quarantine and the scored output share one parse.
    parsed = spark.read.parquet(storage.publish(parsed_requests(spark, folder), f"{path}/parsed"))
    storage.publish(parsed.where(~F.col("valid")).select("request_id", "source", "received_at", "body", "error"),
                    f"{path}/quarantine")
    scored = score_parsed(parsed, model, segment_catalog(spark, folder))
    return spark.read.parquet(storage.publish(scored.select(*SCORED_REQUEST_COLUMNS), f"{path}/scored"))


def invalid_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily invalid requests per source."""
    return req.invalid_summary(parsed_requests(spark, folder))


def late_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: late, early and undated requests and the largest delay."""
    return req.late_request_report(request_log(spark, folder))


def request_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stored rows, distinct requests, redeliveries and demo-account rows."""
    return req.redelivery_audit(request_log(spark, folder))


def daily_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of event time: each segment's share of the day's scored requests."""
    scored = scored_requests(spark, folder)
    per = (scored.groupBy(utc_day(req.event_time()).alias("day"), "segment_id", "segment_name")
           .agg(F.count(F.lit(1)).alias("requests")))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return per.withColumn("share_pct", 100.0 * F.col("requests") / day_total)


def segment_drift_alert(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID,
                        threshold: float = config.DRIFT_POINTS) -> DataFrame:
    """Days on which a segment's share of requests is far from the training mix."""
    model, catalog = saved_model(spark, folder, model_id), segment_catalog(spark, folder)
    customers = score_customer_table(spark, folder, model_id).groupBy("segment_id").agg(F.count("*").alias("customers"))
    training = segment_names(model, catalog).join(customers, "segment_id", "left").select(
        "segment_id", "segment_name",
        F.coalesce(100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy()), F.lit(0.0))
        .alias("training_pct"))
    counts = (scored_requests(spark, folder, model_id).groupBy(utc_day(req.event_time()).alias("day"), "segment_id")
              .agg(F.count("*").alias("requests")))
    days = counts.groupBy("day").agg(F.sum("requests").alias("total"))
    # A row for each day and segment: both sides are small aggregates.
    return (days.join(F.broadcast(training)).join(counts, ["day", "segment_id"], "left")
            .withColumn("share_pct", 100.0 * F.coalesce("requests", F.lit(0)) / F.col("total"))
            .withColumn("change", F.col("share_pct") - F.col("training_pct"))
            .where(F.abs("change") > threshold)
            .select("day", "segment_id", "segment_name", "training_pct", "share_pct", "change"))


def request_record_agreement(spark: SparkSession, folder: str,
                             model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Per source: do requests put customers into the segment of their own record?"""
    own = score_customer_table(spark, folder, model_id).select(
        F.col("ID").alias("customer_id"), F.col("segment_id").alias("own_segment"))
    # Requests are counted per customer first, so that a busy one joins as few rows.
    counts = (scored_requests(spark, folder, model_id).groupBy("source", "customer_id", "segment_id")
              .agg(F.count("*").alias("requests")).join(own, "customer_id", "left"))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("requests"))), F.lit(0))

    known = F.col("own_segment").isNotNull()
    return (counts.groupBy("source").agg(
        F.sum("requests").alias("scored"), total(F.col("customer_id").isNull()).alias("anonymous"),
        total(F.col("customer_id").isNotNull() & ~known).alias("unknown"), total(known).alias("compared"),
        total(known & (F.col("segment_id") != F.col("own_segment"))).alias("differing"))
        .withColumn("differing_pct", F.try_divide(100.0 * F.col("differing"), F.col("compared"))))


def feature_drift_by_day(spark: SparkSession, folder: str,
                         model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Per UTC day and model feature: requests, mean and shift from the training
    mean in training standard deviations."""
    model = saved_model(spark, folder, model_id)
    valid = parsed_requests(spark, folder).where(F.col("valid")) \
        .withColumns(scoring.request_feature_columns())
    feats = list(model.features)
    per_day = valid.groupBy(utc_day(req.event_time()).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(feats)])
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{i}").alias("mean"),
                        ((F.col(f"m_{i}") - F.lit(model.mean[i]))
                         / F.lit(model.std[i] if model.std[i] else 1.0)).alias("shift"))
               for i, f in enumerate(feats)]
    return per_day.select("day", "requests", F.inline(F.array(*structs))) \
        .select("day", "feature", "requests", "mean", "shift")


def approx_distinct_scored_customers(spark: SparkSession, folder: str,
                                     relative_error: float = 0.005) -> DataFrame:
    """Per UTC day of event time: estimated distinct known customers scored.

    HyperLogLog++ with a 0.5% standard error keeps each day's estimate within
    2% of the exact count with probability well above 0.95, in fixed memory
    per day however hot a customer is.
    """
    scored = scored_requests(spark, folder).where(F.col("customer_id").isNotNull())
    return scored.groupBy(utc_day(req.event_time()).alias("day")).agg(
        F.approx_count_distinct("customer_id", relative_error).alias("customers"))
