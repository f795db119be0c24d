"""Scoring requests: validation of JSON bodies, event time and request audits.

Bodies are parsed with `from_json` into a struct of text fields, so a number
keeps its written form and a quoted number keeps its content; each field is
then checked as a finite decimal (and as a whole number for count fields).
No Python runs per row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from segmentum import config
from segmentum.functions.dates import seconds_between, utc_day
from segmentum.functions.numbers import finite_decimal, plain_number, strip_text, whole_number

# Body fields in request order; the two money fields are decimals, the others
# are whole-number counts.
BODY_FIELDS = ["income", "age", "recency", "total_spend", "total_purchases",
               "num_web_visits_month", "num_deals_purchases", "customer_tenure"]
DECIMAL_FIELDS = {"income", "total_spend"}

BODY_SCHEMA = ArrayType(StructType([StructField(f, StringType()) for f in BODY_FIELDS]))


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id; redelivered rows are verbatim copies."""
    return df.dropDuplicates(["request_id"])


def parse_distinct(df: DataFrame) -> DataFrame:
    """Parse request rows, then keep one row per request_id.

    Rows are first spread by their id, so that a log of few files is parsed by
    many tasks; the removal of repeats needs no further shuffle.
    """
    parsed = parse_body(df.repartition("request_id"))
    body = F.when(~F.col("valid"), F.col("body"))
    return distinct_requests(parsed.withColumn("body", body))


def parse_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the eight typed fields, `valid` and `error` to request rows.

    A body is valid when it is a JSON object holding all eight keys (exact
    spelling) with finite numeric values, whole for the count fields; numbers
    may be sent as text.  Extra keys are ignored.  Typed fields are NULL unless
    the body is valid; `error` is NULL exactly when it is valid.

    The work is staged in separate projections (parse once, then type, then
    check), so the JSON parser runs once per row rather than once per reference.
    Numbers in their usual form need no clean-up of their text.
    """
    # As the only element of an array, a body can hold nothing besides its object.
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), BODY_SCHEMA,
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = df.withColumn("_list", listed).withColumn("_body", F.get("_list", F.lit(0)))
    numbers = parsed.withColumns({
        "_object": F.coalesce((F.size("_list") == 1) & F.col("_body").isNotNull()
                              & F.regexp_like(F.col(body), F.lit(r"^\s*\{")), F.lit(False)),
        **{f"_num_{f}": plain_number(F.col(f"_body.{f}"), "double" if f in DECIMAL_FIELDS else "bigint")
           for f in BODY_FIELDS},
    }).drop("_list")
    # The few bodies with other texts have all of them cleaned and checked.
    others = F.transform(F.transform(F.array(*[F.col(f"_body.{f}") for f in BODY_FIELDS]), strip_text),
                         lambda x: F.struct(finite_decimal(x, stripped=True).alias("decimal"),
                                            whole_number(x, stripped=True).alias("whole")))
    unusual = reduce(or_, [F.col(f"_num_{f}").isNull() & F.col(f"_body.{f}").isNotNull() for f in BODY_FIELDS])
    values = numbers.withColumn("_others", F.when(unusual, others)).withColumns({
        f"_val_{f}": F.coalesce(f"_num_{f}", F.get("_others", F.lit(i))["decimal" if f in DECIMAL_FIELDS else "whole"])
        for i, f in enumerate(BODY_FIELDS)
    })
    problems = []
    for f in BODY_FIELDS:
        kind = "a finite number" if f in DECIMAL_FIELDS else "a finite whole number"
        problems.append(F.when(F.col(f"_body.{f}").isNull(), F.lit(f"{f}: missing or null"))
                        .when(F.col(f"_val_{f}").isNull(), F.lit(f"{f}: not {kind}")))
    error = F.when(~F.col("_object"), F.lit("body: not a JSON object")).otherwise(F.coalesce(*problems))
    checked = values.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    out = checked.withColumns({f: F.when(F.col("valid"), F.col(f"_val_{f}")) for f in BODY_FIELDS})
    helpers = [c for c in out.columns if c.startswith(("_num_", "_val_"))] + ["_object", "_body", "_others"]
    return out.drop(*helpers)


def event_time(sent: str = "sent_at", received: str = "received_at") -> Column:
    """Client send time, or arrival time when the client sent none."""
    return F.coalesce(F.col(sent), F.col(received))


def late_request_report(requests: DataFrame,
                        threshold_seconds: float = config.LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per source: requests, undated, late (delay > threshold), early (client
    clock ahead) and the largest delay in seconds, over distinct requests."""
    delay = seconds_between(F.col("sent_at"), F.col("received_at"))
    return (distinct_requests(requests).withColumn("delay", delay)
            .groupBy("source").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("sent_at").isNull()).alias("undated"),
                F.count_if(F.col("delay") > F.lit(float(threshold_seconds))).alias("late"),
                F.count_if(F.col("delay") < 0).alias("early"),
                F.max("delay").alias("max_delay_seconds")))


def redelivery_audit(requests: DataFrame, demo_customer: int = 100) -> DataFrame:
    """Per UTC day of arrival: stored rows, distinct requests, redelivered rows
    and rows of the demo account.

    Copies share their original's arrival time, so they fall on its day; the
    distinct count is exact (a two-phase aggregation on day and request id).
    """
    per_request = (requests.groupBy(utc_day(F.col("received_at")).alias("day"), "request_id")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.count_if(F.col("customer_id") == F.lit(demo_customer)).alias("demo")))
    return (per_request.groupBy("day")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_requests"),
                 F.sum("demo").cast("bigint").alias("demo_rows"))
            .select("day", "rows", "distinct_requests",
                    (F.col("rows") - F.col("distinct_requests")).alias("redelivered"), "demo_rows"))


def invalid_summary(parsed: DataFrame) -> DataFrame:
    """Per (UTC day of arrival, source): distinct requests, invalid ones and their share."""
    return (parsed.groupBy(utc_day(F.col("received_at")).alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("invalid"))
            .withColumn("invalid_pct", 100.0 * F.col("invalid") / F.col("requests")))
