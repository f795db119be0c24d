"""Jobs that look ahead: whom to move up a segment, and how a model ages."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum import config
from segmentum.operators import features, reporting, scoring
from segmentum.plans import customers
from segmentum.plans.requests import segment_names
from segmentum.plans.segments import labelled_customers, saved_model, segment_catalog
from segmentum.sources import storage

UPGRADE_PERCENT = 10
MONTHS_AHEAD = (0, 6, 12, 18, 24)


def upgrade_targets(model: scoring.SegmentModel) -> dict[int, int]:
    """For each segment the one with the next smaller spend rank, if there is one."""
    found = {}
    for segment, rank in model.spend_rank.items():
        better = [(-r, s) for s, r in model.spend_rank.items() if r < rank]
        if better:
            found[segment] = min(better)[1]
    return found


def segment_upgrade_plan(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID,
                         percent: int = UPGRADE_PERCENT) -> DataFrame:
    """Customers in the order of how little keeps them from the next better segment.

    `gap` is how much farther a customer is from the centre of the target
    segment than from that of their own; the first `percent` of each segment are
    selected.  `expected_gain` is the target's mean spend less their own.  The
    job's folder `upgrade-plan` keeps the plan and a `report` of the customers
    selected and the gain expected from them per segment.
    """
    labelled, model = labelled_customers(spark, folder, model_id)
    z = scoring.standardised_features(model)
    distances = F.create_map(*[x for s in model.segment_ids
                               for x in (F.lit(s), F.sqrt(scoring.squared_distance(z, model.centers[s])))])
    rows = storage.materialise(
        labelled.where("segment_id is not null").withColumn("distances", distances)
        .select("ID", "segment_id", "segment_name", "TotalSpend", "distances"), storage.scratch_path(spark, "distances"))
    per_segment = {r.segment_id: r for r in rows.groupBy("segment_id").agg(
        F.count("*").alias("customers"), F.avg("TotalSpend").alias("spend"), F.first("segment_name").alias("name"),
    ).collect()}  # k rows
    names = {r.segment_id: r.segment_name for r in segment_names(model, segment_catalog(spark, folder)).collect()}
    targets, before, links = upgrade_targets(model), 0, []
    for segment in model.segment_ids:
        if segment in targets and segment in per_segment:
            target, size = targets[segment], per_segment[segment].customers
            spend = per_segment[target].spend if target in per_segment else None
            links.append((segment, target, names[target], spend, before, size))
            before += size
    links = spark.createDataFrame(links, "segment_id int, target_segment_id int, target_name string, target_spend double, "
                                         "before bigint, customers bigint")
    own = F.col("distances")
    gaps = rows.join(F.broadcast(links), "segment_id").withColumn("gap", own[F.col("target_segment_id")] - own[F.col("segment_id")])
    # All segments are numbered in one sorted run, so that a large one takes many tasks.
    ordered = reporting.number_in_order(gaps, [F.asc("segment_id"), F.asc("gap"), F.asc("ID")], "place")
    order = F.col("place") - F.col("before")
    plan = ordered.select("ID", "segment_id", "segment_name", "target_segment_id", "target_name", "gap",
                          order.alias("upgrade_order"), (order * 100 <= F.col("customers") * percent).alias("selected"),
                          (F.col("target_spend") - F.col("TotalSpend")).alias("expected_gain"))
    base = storage.job_path(spark, "upgrade-plan", folder, model_id)
    plan = spark.read.parquet(storage.publish(plan, f"{base}/plan"))
    storage.publish(plan.where("selected").groupBy("segment_id", "segment_name").agg(
        F.count("*").alias("customers"), F.sum("expected_gain").alias("expected_gain")), f"{base}/report")
    return plan


def months_later(day: dt.date, months: int) -> dt.date:
    """The same day of a later month, or that month's last day."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def model_ageing_forecast(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID,
                          months_ahead: Sequence[int] = MONTHS_AHEAD) -> DataFrame:
    """Customers in each segment, and how many moved, if they only grow older and stay longer.

    Every customer is scored for all months in one pass, since only age, tenure
    and the age cap change.  Moves are counted from the model's own reference day.
    """
    model = saved_model(spark, folder, model_id)
    rows = features.add_features(customers.cleaned(spark, folder).table, model.as_of)

    def segment(day: dt.date):
        later = {"Age": F.col("Age") + (day.year - model.as_of.year),
                 "CustomerTenure": F.col("CustomerTenure") + (day - model.as_of).days}
        coords = [(later.get(c, F.col(f"`{c}`")).cast("double") - F.lit(m)) / F.lit(s or 1.0)
                  for c, m, s in zip(model.features, model.mean, model.std, strict=True)]
        return F.when(later["Age"] <= config.AGE_LIMIT, scoring.nearest_center_compact(coords, model.centers))

    days = {months: months_later(model.as_of, months) for months in months_ahead}
    scored = rows.select(segment(model.as_of).alias("start"), F.array(*[
        F.struct(F.lit(months).alias("months_ahead"), segment(day).alias("then")) for months, day in days.items()]).alias("all"))
    moves = scored.select("start", F.inline("all")).groupBy("months_ahead", "start", "then").agg(F.count("*").alias("n"))
    names = segment_names(model, segment_catalog(spark, folder))
    grid = spark.createDataFrame(list(days.items()), "months_ahead int, as_of date").crossJoin(names)  # months x k rows
    here, stays = F.col("then") == F.col("segment_id"), F.col("start").eqNullSafe(F.col("then"))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    touched = (grid["months_ahead"] == moves["months_ahead"]) & (here | (F.col("start") == F.col("segment_id")))
    return (grid.join(F.broadcast(moves), touched, "left").drop(moves["months_ahead"])
            .groupBy("months_ahead", "as_of", "segment_id", "segment_name")
            .agg(total(here).alias("customers"), total(here & ~stays).alias("moved_in"),
                 total((F.col("start") == F.col("segment_id")) & ~stays).alias("moved_out")))
