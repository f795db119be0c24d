"""How customers move between segments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.dates import utc_hour_start


def segment_stays(scored: DataFrame) -> DataFrame:
    """Unbroken runs of requests that put a customer into the same segment.

    Takes `customer_id`, `event_time`, `request_id` and `segment_id`.  A
    customer's requests are in order of event time, then request id.  Returns a
    row per stay: `customer_id`, `stay_no` (from 1), `segment_id`, `valid_from`
    (its first event time), `valid_to` (that of the next stay, null for the
    last one) and `requests`.

    Only the requests of one customer and hour are sorted together, so a busy
    account is spread over many tasks.  The hours are then chained: a stay goes
    on if an hour starts in the segment in which the customer's last one ended.
    """
    own_hour = Window.partitionBy("customer_id", "hour").orderBy("event_time", "request_id")
    moved = F.coalesce((F.col("segment_id") != F.lag("segment_id").over(own_hour)).cast("int"), F.lit(0))
    runs = (scored.select("customer_id", "event_time", "request_id", "segment_id",
                          utc_hour_start(F.col("event_time")).alias("hour"))
            .withColumn("moved", moved).withColumn("step", F.sum("moved").over(own_hour))
            .groupBy("customer_id", "hour", "step")
            .agg(F.max("segment_id").alias("segment_id"), F.min("event_time").alias("valid_from"),
                 F.count("*").alias("requests")))
    hours = Window.partitionBy("customer_id").orderBy("hour")
    begins = F.coalesce((F.col("first") != F.lag("last").over(hours)).cast("int"), F.lit(1))
    chained = (runs.groupBy("customer_id", "hour")
               .agg(F.min_by("segment_id", "step").alias("first"), F.max_by("segment_id", "step").alias("last"),
                    F.max("step").alias("steps"))
               .withColumn("begins", begins)
               .select("customer_id", "hour",
                       (F.sum(F.col("begins") + F.col("steps")).over(hours) - F.col("steps")).alias("first_stay")))
    stays = (runs.join(chained, ["customer_id", "hour"])
             .groupBy("customer_id", (F.col("first_stay") + F.col("step")).alias("stay_no"))
             .agg(F.max("segment_id").alias("segment_id"), F.min("valid_from").alias("valid_from"),
                  F.sum("requests").alias("requests")))
    following = stays.select("customer_id", (F.col("stay_no") - 1).alias("stay_no"),
                             F.col("valid_from").alias("valid_to"))
    return stays.join(following, ["customer_id", "stay_no"], "left").select(
        "customer_id", "stay_no", "segment_id", "valid_from", "valid_to", "requests")
