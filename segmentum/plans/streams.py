"""Streaming jobs over the request log, run to completion on what is available.

All jobs of a model share one scored copy of the log.  It is kept below the
session's checkpoint folder, under a name that follows from the input folder
and the model, so that each run scores only what has arrived since the last.
Run one of these jobs at a time for a model.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum import config
from segmentum.operators import history
from segmentum.operators.requests import event_time
from segmentum.plans.requests import SCORED_REQUEST_COLUMNS, segment_names
from segmentum.plans.segments import saved_model, segment_catalog
from segmentum.sources import manifests, storage, tables
from segmentum.streaming import scoring as stream_scoring


def _copy_of_log(spark: SparkSession, log: str, base: str) -> str:
    """Folder for the scored copy of the log as it is now."""
    return f"{base}/copy-{manifests.current_generation(spark, log, f'{base}/files'):06d}"


def scored_log(spark: SparkSession, folder: str, model_id: int, log: str | None = None) -> str:
    """Bring the scored copy of the log up to date and return its folder.

    `log` is the path of the request log, by default that of the table in
    `folder`.  New files are added to the copy.  If a file has been rewritten or
    removed, its requests may have changed or gone, so a new copy is made.
    """
    log = log or tables.table_path(folder, "profile_requests")
    copy = _copy_of_log(spark, log, storage.job_path(spark, "scored-stream", log, model_id))
    stream_scoring.run_scoring_stream(spark, log, saved_model(spark, folder, model_id),
                                      segment_catalog(spark, folder), f"{copy}/output", f"{copy}/checkpoint")
    return f"{copy}/output"


def resync_log(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID,
               log: str | None = None) -> DataFrame:
    """Bring the scored log up to date and return every request's segment before and after.

    One row for each request that is valid before or after: `request_id`,
    `old_segment_id` and `new_segment_id`, which is null where the request was
    missing or invalid.  The result is kept as the last `changes` of the log.
    """
    log = log or tables.table_path(folder, "profile_requests")
    base = storage.job_path(spark, "scored-stream", log, model_id)
    last = storage.current_version(spark, f"{base}/segments")
    schema = "request_id bigint, segment_id int"
    old = spark.read.schema(schema).parquet(last) if last else spark.createDataFrame([], schema)
    scored = stream_scoring.read_scored(spark, scored_log(spark, folder, model_id, log)).select("request_id", "segment_id")
    new = spark.read.schema(schema).parquet(storage.publish(scored, f"{base}/segments"))
    changes = (old.withColumnRenamed("segment_id", "old_segment_id")
               .join(new.withColumnRenamed("segment_id", "new_segment_id"), "request_id", "full"))
    return spark.read.parquet(storage.publish(changes, f"{base}/changes"))


def score_across_releases(spark: SparkSession, folder: str, releases: DataFrame) -> DataFrame:
    """Score each request with the model that was current when it arrived.

    `releases` holds `released_at` (null: from the start) and `model_id`, as
    `registry.releases` returns them; it is kept beside the scored requests.  The order in which requests are read
    doesn't matter.  A changed history starts a new copy of the scored log,
    whose rows of earlier periods are the same.
    """
    history = sorted(map(tuple, releases.select(F.unix_micros("released_at"), "model_id").collect()),
                     key=lambda x: (x[0] is not None, x[0] or 0))  # one row per release
    log = tables.table_path(folder, "profile_requests")
    base = storage.job_path(spark, f"released-stream-{zlib.crc32(repr(history).encode()):08x}", log)
    copy = _copy_of_log(spark, log, base)
    storage.publish(releases.select("released_at", "model_id"), f"{base}/releases")
    stream_scoring.run_scoring_stream(
        spark, log, [saved_model(spark, folder, x) for x in sorted({x for _, x in history})],
        segment_catalog(spark, folder), f"{copy}/output", f"{copy}/checkpoint",
        current=stream_scoring.model_periods(history))
    return stream_scoring.read_scored(spark, f"{copy}/output").select(
        "request_id", "received_at", "customer_id", "model_id", "segment_id", "segment_name", "action")


def score_profile_stream(spark: SparkSession, folder: str,
                         model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Score requests as they arrive; invalid ones are quarantined with a reason."""
    return stream_scoring.read_scored(spark, scored_log(spark, folder, model_id)).select(*SCORED_REQUEST_COLUMNS)


def predictions_json_export(spark: SparkSession, folder: str,
                            model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Write scored requests as JSON response records and read them back."""
    output = scored_log(spark, folder, model_id)
    model = saved_model(spark, folder, model_id)
    note = (f"K-Means segmentation model {model.model_id} ({model.k} segments, "
            f"{len(model.features)} behavioural features, reference day {model.as_of}).")
    records = stream_scoring.read_scored(spark, output).select(
        "request_id", "segment_id", "segment_name", "color", "icon", "description", "strategy",
        "traits", F.lit(note).alias("confidence_note"))
    path = storage.publish(records, f"{output}/json", "json", ignoreNullFields=False)
    return spark.read.schema(
        "request_id bigint, segment_id int, segment_name string, color string, icon string, "
        "description string, strategy string, traits array<string>, confidence_note string"
    ).json(path)


def latest_segment_per_customer(spark: SparkSession, folder: str,
                                model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Each known customer's current segment, merged from the scored stream."""
    return stream_scoring.update_latest_segments(spark, scored_log(spark, folder, model_id))


def segment_history(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Each known customer's stays in segments over time, to see who moved where."""
    output = scored_log(spark, folder, model_id)
    scored = stream_scoring.read_scored(spark, output).where("customer_id is not null")
    stays = history.segment_stays(scored.withColumn("event_time", event_time()))
    names = segment_names(saved_model(spark, folder, model_id), segment_catalog(spark, folder))
    named = stays.join(F.broadcast(names), "segment_id", "left").select(  # k rows
        "customer_id", "stay_no", "segment_id", "segment_name", "valid_from", "valid_to", "requests")
    return spark.read.parquet(storage.publish(named, f"{output}/history"))


def stream_segment_counts_hourly(spark: SparkSession, folder: str,
                                 model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Hourly scored requests per segment by event time, late rows left out."""
    return stream_scoring.update_hourly_counts(spark, scored_log(spark, folder, model_id))
