"""Score the request log as a stream, and keep tables that follow from it.

The log is read as a file stream.  Files and rows may come in any order: no row
is too late to be scored.  Redelivered copies share their original's arrival
time, so a micro-batch is compared with the ids written before for the same
span of arrival times.  Each micro-batch writes a folder named after it, which
a replay replaces; a job resumed from its checkpoint neither loses nor repeats
rows.

The tables of latest segments and hourly counts are brought up to date from the
batches that they have not seen, and published as a new version each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum import config
from segmentum.functions.dates import utc_hour_start
from segmentum.operators import requests as req
from segmentum.operators import scoring
from segmentum.sources import storage
from segmentum.sources.tables import REQUEST_COLUMNS, ddl

SCORED_SCHEMA = ("request_id bigint, sent_at timestamp, received_at timestamp, source string, "
                 "customer_id bigint, segment_id int, spend_rank int, segment_name string, "
                 "color string, icon string, description string, strategy string, "
                 "traits array<string>, action string, model_id bigint")
QUARANTINE_SCHEMA = ("request_id bigint, received_at timestamp, source string, body string, "
                     "error string")
LATEST_SCHEMA = ("customer_id bigint, request_id bigint, event_time timestamp, segment_id int, "
                 "segment_name string, through bigint")
HOURLY_SCHEMA = ("window_start timestamp, segment_id int, segment_name string, requests bigint, "
                 "through bigint")


def single_file_glob(path: str) -> str:
    """A glob matching exactly `path`, so a single file can be a stream source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log at `path` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(ddl(REQUEST_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if path.endswith("/") else single_file_glob(path))


def _columns(schema: str) -> list[str]:
    return [c.split(" ")[0] for c in schema.split(", ")]


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written per micro-batch below `path`, with their `batch_id`."""
    schema = f"{schema}, batch_id bigint"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/scored", SCORED_SCHEMA)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)


def model_periods(releases: list[tuple[int | None, int]]) -> Column:
    """Id of the model that was current when a request arrived.

    `releases` holds the time in microseconds from which each model is current,
    None for the start.  The first one also has all earlier requests.
    """
    releases = sorted(releases, key=lambda x: (x[0] is not None, x[0] or 0))
    current = F.lit(releases[0][1])
    for since, model_id in releases[1:]:
        current = F.when(F.unix_micros("received_at") >= since, model_id).otherwise(current)
    return current.cast("bigint")


def run_scoring_stream(spark: SparkSession, source: str, model: scoring.SegmentModel | list[scoring.SegmentModel],
                       catalog: DataFrame, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, current: Column | None = None) -> None:
    """Score every request available at `source` and stop.

    With several models, `current` gives the id of the one that scores a request.

    Valid requests are appended to `output`/scored, invalid ones with their
    reason to `output`/quarantine.  Run again with the same checkpoint to pick
    up only what arrived since; a bad record never stops the stream.
    """
    models = model if isinstance(model, list) else [model]

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = req.parse_distinct(batch).persist()
        try:
            first, last = parsed.agg(F.min("received_at"), F.max("received_at")).first()
            earlier = [read(spark, output).where((F.col("batch_id") < batch_id)
                                                 & F.col("received_at").between(first, last)).select("request_id")
                       for read in (read_scored, read_quarantine)]
            new = parsed.join(earlier[0].unionByName(earlier[1]), "request_id", "left_anti")
            valid = new.where("valid").withColumns(scoring.request_feature_columns())
            scored = reduce(DataFrame.unionByName, [
                scoring.attach_catalogue(
                    scoring.assign_segments(valid if current is None else valid.where(current == one.model_id), one),
                    catalog, one.spend_rank.values()) for one in models])
            for rows, name, schema in ((scored, "scored", SCORED_SCHEMA),
                                       (new.where("not valid"), "quarantine", QUARANTINE_SCHEMA)):
                rows.select(*_columns(schema)).write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    query = (request_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _follow(spark: SparkSession, output: str, name: str, schema: str) -> tuple[DataFrame, DataFrame, int]:
    """A table's current version, the scored rows it has not seen, and their last batch."""
    version = storage.current_version(spark, f"{output}/{name}")
    table = spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)
    through = table.agg(F.max("through")).first()[0]
    rows = read_scored(spark, output).where(F.col("batch_id") > (-1 if through is None else through))
    last = rows.agg(F.max("batch_id")).first()[0]
    return table, rows.withColumn("event_time", req.event_time()), through if last is None else last


def update_latest_segments(spark: SparkSession, output: str) -> DataFrame:
    """Bring the table of each known customer's current segment up to date.

    The request with the latest event time wins, ties go to the larger
    request_id, so the order of arrival does not matter.
    """
    table, rows, through = _follow(spark, output, "latest", LATEST_SCHEMA)
    fields = ["event_time", "request_id", "segment_id", "segment_name"]
    best = (rows.where("customer_id is not null").select("customer_id", *fields)
            .unionByName(table.select("customer_id", *fields))
            .groupBy("customer_id").agg(F.max(F.struct(*fields)).alias("best")))
    merged = best.select("customer_id", "best.*", F.lit(through).cast("long").alias("through"))
    path = storage.publish(merged.select(*_columns(LATEST_SCHEMA)), f"{output}/latest")
    return spark.read.schema(LATEST_SCHEMA).parquet(path).drop("through")


def update_hourly_counts(spark: SparkSession, output: str,
                         allowed_lateness_seconds: int = config.ALLOWED_LATENESS_SECONDS,
                         log_disorder_seconds: int = config.LOG_DISORDER_SECONDS) -> DataFrame:
    """Bring the hourly counts per segment up to date, open hours included.

    Requests that arrived later than the allowed lateness after their event
    time are not counted; they go to `output`/late.  An hour is closed once the
    newest arrival is past its end by the allowed lateness and by the time that
    rows of the log may be out of order.  Closed hours are added once to
    `output`/closed.
    """
    table, rows, through = _follow(spark, output, "hourly", HOURLY_SCHEMA)
    lateness = F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    in_time = F.col("received_at") <= F.col("event_time") + lateness
    counts = (rows.where(in_time).groupBy(utc_hour_start(F.col("event_time")).alias("window_start"),
                                          "segment_id", "segment_name")
              .agg(F.count("*").alias("requests")))
    merged = (counts.unionByName(table.drop("through")).groupBy("window_start", "segment_id", "segment_name")
              .agg(F.sum("requests").alias("requests")).withColumn("through", F.lit(through).cast("long")))
    # Late rows stay under the number of their batch, so that a repeated run replaces them.
    (rows.where(~in_time).select("request_id", "event_time", "received_at", "segment_id", "batch_id")
     .write.partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{output}/late"))
    path = storage.publish(merged.select(*_columns(HOURLY_SCHEMA)), f"{output}/hourly")
    hourly = spark.read.schema(HOURLY_SCHEMA).parquet(path).drop("through")

    newest = read_scored(spark, output).agg(F.max("received_at").alias("newest"))
    wait = F.make_dt_interval(secs=F.lit(3600 + allowed_lateness_seconds + log_disorder_seconds))
    closed = hourly.join(F.broadcast(newest), F.col("window_start") + wait < F.col("newest")).drop("newest")
    if storage.exists(spark, f"{output}/closed"):
        known = spark.read.parquet(f"{output}/closed/*").select("window_start", "segment_id")
        closed = closed.join(known, ["window_start", "segment_id"], "left_anti").select(closed.columns)
    storage.publish(closed, f"{output}/closed")
    return hourly
