"""Jobs whose results are not fixed by SQL: checked by their laws on the small tables."""

import glob
import math
import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duckdb_result
from segmentum.functions.quantiles import column_quantiles, exact_quantiles
from segmentum.operators import scoring
from segmentum.operators.requests import BODY_FIELDS, parse_body
from segmentum.plans import customers, reference_sql, requests, segments, streams
from segmentum.plans.segments import saved_model, segment_catalog
from segmentum.sources import registry, storage
from segmentum.sources.models import load_model_rows
from segmentum.streaming import scoring as stream_scoring


def _saved(spark, base):
    """The current version of a job's output."""
    return spark.read.parquet(storage.current_version(spark, base))


def test_a_failed_training_changes_no_registry(spark, small):
    folder = tempfile.mkdtemp(prefix="customers-")
    shutil.copy(os.path.join(small, "segment_models.parquet"), folder)

    def fail(model_id):
        raise RuntimeError(model_id)

    with pytest.raises(RuntimeError, match="7003"):
        registry.publish_model(spark, folder, "some data", fail)
    assert registry.all_models(spark, folder).agg(F.max("model_id")).first()[0] == 7002


def test_pca_jobs_agree_with_numpy(spark, small):
    labelled, model = segments.labelled_customers(spark, small)
    x = labelled.select(*model.features).toPandas().to_numpy(float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    got = segments.pca_explained_variance(spark, small).orderBy("component").collect()
    assert got[0]["explained_ratio"] == pytest.approx(eig[0] / eig.sum(), rel=1e-9)
    assert got[1]["cumulative_ratio"] == pytest.approx(eig[:2].sum() / eig.sum(), rel=1e-9)
    proj = segments.pca_projection(spark, small).toPandas()
    assert abs(proj["PC1"].mean()) < 1e-9 and abs(np.corrcoef(proj["PC1"], proj["PC2"])[0, 1]) < 1e-6
    cents = segments.pca_segment_centroids(spark, small).toPandas()
    assert cents["customers"].sum() == len(proj)


def test_sampled_silhouette_is_exact_on_small_tables(spark, small):
    exact = segments.silhouette_raw(spark, small).first()["silhouette"]
    got = segments.sampled_silhouette(spark, small).first()
    assert got["silhouette"] == pytest.approx(exact, abs=1e-12)


def test_model_summary_and_report(spark, small):
    summary = segments.model_summary(spark, small).first()
    assert summary["algorithm"] == "K-Means" and summary["features_used"] == 8
    report = segments.segment_analytics_report(spark, small).first()
    assert report["total_customers"] == summary["total_customers"]
    assert sum(s["count"] for s in report["segments"]) == report["total_customers"]
    assert len(report["key_insights"]) == 4


def test_approximate_jobs_stay_within_their_bounds(spark, small):
    clean = customers.cleaned(spark, small).table.select("Income").toPandas()["Income"].sort_values()
    n = len(clean)
    for r in customers.approx_income_quantiles(spark, small).collect():
        ranks = np.flatnonzero(np.isclose(clean.to_numpy(), r["value"])) + 1
        assert min(abs(ranks - math.ceil(r["q"] * n))) <= 0.001 * n + 1
    approx = customers.clean_customers_approx_median(spark, small).count()
    assert approx == customers.clean_customers(spark, small).count()
    exact = duckdb_result(small, reference_sql.SCORE_PROFILE_BATCH_SQL.replace(
        "SELECT request_id, received_at, customer_id, segment_id, segment_name, action FROM scored",
        "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT customer_id) AS c "
        "FROM scored WHERE customer_id IS NOT NULL GROUP BY 1"))
    got = {r["day"]: r["customers"] for r in requests.approx_distinct_scored_customers(spark, small).collect()}
    for day, c in zip(exact["day"], exact["c"]):
        assert abs(got[day.date() if hasattr(day, "date") else day] - c) <= 0.02 * c + 1


def test_json_export_round_trips(spark, small):
    out = streams.predictions_json_export(spark, small).toPandas()
    batch = requests.score_profile_batch(spark, small).toPandas()
    assert sorted(out["request_id"]) == sorted(batch["request_id"])
    assert out["confidence_note"].nunique() == 1


def _split_log(folder, parts):
    table = pq.read_table(os.path.join(folder, "profile_requests.parquet"))
    target = tempfile.mkdtemp(prefix="requests-")
    size = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"part-{i:03d}.parquet"))
    return target


def test_stream_resumes_without_loss_or_repeats(spark, small):
    source = _split_log(small, 6)
    files = sorted(glob.glob(os.path.join(source, "*.parquet")))
    staged = tempfile.mkdtemp(prefix="arrivals-")
    work = tempfile.mkdtemp(prefix="stream-")
    model, catalog = saved_model(spark, small), segment_catalog(spark, small)
    for i, f in enumerate(files):
        os.link(f, os.path.join(staged, os.path.basename(f)))
        if i in (2, 5):  # stop after three files, restart after all six
            stream_scoring.run_scoring_stream(spark, staged + "/", model, catalog,
                                              f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    got = stream_scoring.read_scored(spark, f"{work}/out").select("request_id").toPandas()
    expected = requests.score_profile_batch(spark, small).select("request_id").toPandas()
    assert got["request_id"].is_unique
    assert sorted(got["request_id"]) == sorted(expected["request_id"])


def test_stream_scores_files_in_any_order(spark, small):
    """Old files after new ones, one per batch, lose no request."""
    source, base = _split_log(small, 5), tempfile.mkdtemp(prefix="disorder-")
    for position, part in enumerate((4, 2, 3, 0, 1)):
        file = os.path.join(source, f"part-{part:03d}.parquet")
        os.utime(file, (1_700_000_000 + position, 1_700_000_000 + position))
    stream_scoring.run_scoring_stream(spark, source + "/", saved_model(spark, small), segment_catalog(spark, small),
                                      f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=1)
    scored = stream_scoring.read_scored(spark, f"{base}/out")
    assert scored.select("batch_id").distinct().count() > 3
    got = [r[0] for r in scored.select("request_id").collect()]
    assert sorted(got) == sorted(r[0] for r in requests.score_profile_batch(spark, small).select("request_id").collect())


def test_followers_of_the_stream_resume(spark, small):
    """Tables brought up to date in two steps equal those built at once."""
    source, base = _split_log(small, 4), tempfile.mkdtemp(prefix="follow-")
    staged = tempfile.mkdtemp(prefix="arrivals-")
    for step in (range(3, 1, -1), range(2)):
        for part in step:
            os.link(os.path.join(source, f"part-{part:03d}.parquet"), os.path.join(staged, f"part-{part:03d}.parquet"))
        stream_scoring.run_scoring_stream(spark, staged + "/", saved_model(spark, small), segment_catalog(spark, small),
                                          f"{base}/out", f"{base}/checkpoint")
        latest = stream_scoring.update_latest_segments(spark, f"{base}/out")
        hourly = stream_scoring.update_hourly_counts(spark, f"{base}/out", log_disorder_seconds=40 * 86400)
    assert sorted(latest.collect()) == sorted(streams.latest_segment_per_customer(spark, small).collect())
    expected = streams.stream_segment_counts_hourly(spark, small)
    assert sorted(hourly.collect()) == sorted(expected.collect())
    output = streams.scored_log(spark, small, 7001)
    closed = spark.read.parquet(f"{output}/closed/*")
    assert 0 < closed.count() < expected.count()
    assert closed.exceptAll(expected).count() == 0


def test_streams_follow_a_rewritten_log(spark, small):
    """Half a log is scored, then the whole one takes its place."""
    folder = tempfile.mkdtemp(prefix="rewritten-")
    for name in ("segment_models", "segment_catalog"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = pq.read_table(os.path.join(small, "profile_requests.parquet"))
    jobs = [streams.score_profile_stream, streams.latest_segment_per_customer, streams.segment_history,
            streams.stream_segment_counts_hourly, streams.predictions_json_export]
    late = []
    for part in (log.slice(0, len(log) // 2), log, log):
        pq.write_table(part, os.path.join(folder, "profile_requests.parquet"))
        found = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
        late.append(spark.read.parquet(f"{streams.scored_log(spark, folder, 7001)}/late").count())
    assert found == [sorted(map(str, job(spark, small).collect())) for job in jobs]
    assert found[0] == sorted(map(str, requests.score_profile_batch(spark, folder).collect()))
    assert late[0] < late[1] == late[2]


def test_late_rows_stay_when_nothing_arrives(spark, small):
    streams.stream_segment_counts_hourly(spark, small)
    late = f"{streams.scored_log(spark, small, 7001)}/late"
    before = sorted(map(str, spark.read.parquet(late).collect()))
    streams.stream_segment_counts_hourly(spark, small)
    assert before and sorted(map(str, spark.read.parquet(late).collect())) == before


def test_jobs_that_run_again_resume_or_replace(spark, small):
    first = streams.score_profile_stream(spark, small).count()
    assert streams.score_profile_stream(spark, small).count() == first
    assert requests.score_profile_batch(spark, small).count() == first
    assert requests.score_profile_batch(spark, small).count() == first


@pytest.mark.parametrize("body, valid", [
    ("{%s}", True), ("\n\t{%s}", True), ("{%s} tail", False), ("{%s}{%s}", False), ("{%s},{%s}", False),
    ("[{%s}]", False), ("{'age': 1}", False), ("null", False), ("", False), (None, False)])
def test_only_one_json_object_is_a_valid_body(spark, body, valid):
    """Bodies made up for the test."""
    fields = ", ".join(f'"{name}": 9007199254740993' for name in BODY_FIELDS)
    row = spark.createDataFrame([(body and body.replace("%s", fields),)], "body string")
    got = parse_body(row).first()
    assert got.valid == valid
    assert got.age == (9007199254740993 if valid else None)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    for values in (rng.normal(0, 1e5, 30_001), rng.integers(0, 5, 1000).astype(float), np.array([2.0, 1.0])):
        df = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "v double").repartition(4)
        assert np.allclose(exact_quantiles(df, "v", [0.25, 0.5, 0.75]), np.quantile(values, [0.25, 0.5, 0.75]))
    assert exact_quantiles(df.where("v is null"), "v", [0.5]) is None


def test_quantiles_of_several_columns(spark):
    """More values than are ever fetched, with a tie across most ranks, nulls and an empty column."""
    rng = np.random.default_rng(5)
    normal, tied = rng.normal(0, 9, 60_000), np.sort(rng.integers(0, 9, 60_000)).astype(float)
    tied[9000:50_000] = 4.0
    rows = [(float(a), float(b) if b < 8 else None, None) for a, b in zip(normal, np.sort(tied), strict=True)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    shares = [0.0, 0.01, 0.25, 0.5, 1 / 3, 0.99, 1.0]
    got = column_quantiles(df, ["a", "b", "c"], shares)
    assert got[2] is None
    assert np.allclose(got[:2], [np.quantile(normal, shares), np.quantile(tied[tied < 8], shares)], rtol=0, atol=1e-12)


def test_reports_do_not_sort_customers(spark, small):
    plan = segments.revenue_share(spark, small)._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("TotalSpend")] if "TotalSpend" in plan else plan
    assert "SortAggregate(key=[segment_id" not in after


def test_contact_list_is_numbered_in_order(spark, small):
    rows = sorted(segments.reengagement_contact_list(spark, small).collect())
    assert [r.contact_order for r in rows] == list(range(1, len(rows) + 1)) and rows
    keys = [(-r.NumWebVisitsMonth, r.ID) for r in rows]
    assert keys == sorted(keys)


def test_churn_drift_and_agreement_add_up(spark, small):
    labelled = segments.score_customer_table(spark, small)
    churn = segments.churn_risk_by_segment(spark, small).toPandas()
    assert churn.customers.sum() == labelled.count() and (churn.at_risk <= churn.customers).all()
    assert all(abs(r.change) > 3 and abs(r.share_pct - r.training_pct - r.change) < 1e-9
               for r in requests.segment_drift_alert(spark, small).collect())
    agreement = requests.request_record_agreement(spark, small).toPandas()
    assert (agreement.anonymous + agreement.unknown + agreement.compared == agreement.scored).all()
    assert agreement.scored.sum() == requests.score_profile_batch(spark, small).count()


def test_cleaning_and_feature_jobs_save_their_audits(spark, small):
    features = customers.engineer_features(spark, small)
    clean = _saved(spark, storage.job_path(spark, "cleaned-customers", small) + "/table")
    cleaning = _saved(spark, storage.job_path(spark, "cleaned-customers", small) + "/audit").first()
    ages = _saved(spark, storage.job_path(spark, "engineered-customers", small) + "/audit").first()
    whole = customers.cleaning_audit(spark, small).first().asDict()
    assert whole == {**cleaning.asDict(), "age_dropped": ages["age_dropped"], "after_age": ages["after_age"]}
    assert clean.count() == cleaning["after_income"] == ages["customers"]
    assert features.count() == ages["after_age"]
