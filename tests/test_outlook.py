"""The outlook jobs against plain computations on scored customers."""

import datetime as dt

import numpy as np
import pytest

from segmentum.operators import scoring
from segmentum.plans import customers, outlook, segments
from segmentum.sources import storage


def test_upgrade_plan_orders_customers_by_their_gap(spark, small):
    labelled, model = segments.labelled_customers(spark, small)
    rows = labelled.toPandas().set_index("ID")
    z = (rows[list(model.features)].to_numpy(float) - model.mean) / np.where(np.array(model.std) == 0, 1, model.std)
    distance = {s: np.sqrt(((z - c) ** 2).sum(axis=1)) for s, c in model.centers.items()}
    by_rank = {r: s for s, r in model.spend_rank.items()}
    spend = rows.groupby("segment_id")["TotalSpend"].mean()
    plan = outlook.segment_upgrade_plan(spark, small).toPandas().set_index("ID")
    assert sorted(plan.index) == sorted(rows.index[rows.spend_rank > 1]) and (plan.gap >= 0).all()
    for segment, own in plan.groupby("segment_id"):
        target = by_rank[model.spend_rank[segment] - 1]
        gap = dict(zip(rows.index, distance[target] - distance[segment], strict=True))
        assert (own.target_segment_id == target).all()
        assert own.gap.tolist() == pytest.approx([gap[i] for i in own.index])
        ordered = own.reset_index().sort_values(["gap", "ID"])
        assert ordered.upgrade_order.tolist() == list(range(1, len(own) + 1))
        assert own.selected.sum() == len(own) // 10
        assert own.expected_gain.tolist() == pytest.approx((spend[target] - rows.loc[own.index, "TotalSpend"]).tolist())
    report = spark.read.parquet(storage.current_version(spark, storage.job_path(spark, "upgrade-plan", small, 7001) + "/report"))
    assert sum(r.customers for r in report.collect()) == plan.selected.sum()


def test_targets_of_tied_ranks():
    model = scoring.SegmentModel(1, 4, None, dt.date(2026, 1, 1), (), (), (), {}, {0: 3, 1: 2, 2: 2, 3: 1})
    assert outlook.upgrade_targets(model) == {0: 1, 1: 3, 2: 3}


def test_forecast_matches_customers_scored_at_each_day(spark, small):
    model = segments.saved_model(spark, small)
    scored = {}
    for months in outlook.MONTHS_AHEAD:
        day = outlook.months_later(model.as_of, months)
        rows = scoring.assign_segments(customers.engineered(spark, small, as_of=day), model).select("ID", "segment_id").collect()
        scored[months] = dict(map(tuple, rows))
    found = outlook.model_ageing_forecast(spark, small).collect()
    assert len(found) == len(outlook.MONTHS_AHEAD) * model.k
    for r in found:
        then, start = ({i for i, s in scored[m].items() if s == r.segment_id} for m in (r.months_ahead, 0))
        assert (r.customers, r.moved_in, r.moved_out) == (len(then), len(then - start), len(start - then))
        assert r.as_of == outlook.months_later(model.as_of, r.months_ahead)


def test_months_end_with_their_last_day():
    assert outlook.months_later(dt.date(2024, 8, 31), 6) == dt.date(2025, 2, 28)
    assert outlook.months_later(dt.date(2025, 12, 1), 0) == dt.date(2025, 12, 1)
