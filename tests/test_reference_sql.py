"""Every job that reference SQL can state is compared with that SQL in DuckDB."""

import pytest

from compare import compare, duckdb_result
from segmentum.plans import customers, requests, segments, streams
from segmentum.plans import reference_sql as sql

JOBS = {
    "clean_customers": (customers.clean_customers, sql.CLEAN_CUSTOMERS_SQL),
    "cleaning_audit": (customers.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "engineer_features": (customers.engineer_features, sql.ENGINEER_FEATURES_SQL),
    "rfm_view": (customers.rfm_view, sql.RFM_VIEW_SQL),
    "variance_ranking": (customers.variance_ranking, sql.VARIANCE_RANKING_SQL),
    "top_variance_features": (customers.top_variance_features, sql.TOP_VARIANCE_FEATURES_SQL),
    "select_features": (customers.select_features, sql.SELECT_FEATURES_SQL),
    "feature_correlation_matrix": (customers.feature_correlation_matrix,
                                   sql.FEATURE_CORRELATION_MATRIX_SQL),
    "spend_correlation_slice": (customers.spend_correlation_slice, sql.SPEND_CORRELATION_SLICE_SQL),
    "standardise_features": (customers.standardise_features, sql.STANDARDISE_FEATURES_SQL),
    "scale_audit": (customers.scale_audit, sql.SCALE_AUDIT_SQL),
    "table_summary": (customers.table_summary, sql.TABLE_SUMMARY_SQL),
    "null_counts": (customers.null_counts, sql.NULL_COUNTS_SQL),
    "null_percentages": (customers.null_percentages, sql.NULL_PERCENTAGES_SQL),
    "category_value_counts": (customers.category_value_counts, sql.CATEGORY_VALUE_COUNTS_SQL),
    "income_histogram": (customers.income_histogram, sql.INCOME_HISTOGRAM_SQL),
    "income_box_stats": (customers.income_box_stats, sql.INCOME_BOX_STATS_SQL),
    "describe_features": (customers.describe_features, sql.DESCRIBE_FEATURES_SQL),
    "preview_rows": (customers.preview_rows, sql.PREVIEW_ROWS_SQL),
    "score_customer_table": (segments.score_customer_table, sql.SCORE_CUSTOMER_TABLE_SQL),
    "segment_sizes": (segments.segment_sizes, sql.SEGMENT_SIZES_SQL),
    "segment_profiles": (segments.segment_profiles, sql.SEGMENT_PROFILES_SQL),
    "analyse_segments": (segments.analyse_segments, sql.ANALYSE_SEGMENTS_SQL),
    "name_segments_by_spend": (segments.name_segments_by_spend, sql.NAME_SEGMENTS_BY_SPEND_SQL),
    "rank_segments_by_spend": (segments.rank_segments_by_spend, sql.RANK_SEGMENTS_BY_SPEND_SQL),
    "segment_summary": (segments.segment_summary, sql.SEGMENT_SUMMARY_SQL),
    "revenue_share": (segments.revenue_share, sql.REVENUE_SHARE_SQL),
    "revenue_concentration": (segments.revenue_concentration, sql.REVENUE_CONCENTRATION_SQL),
    "comparative_metrics": (segments.comparative_metrics, sql.COMPARATIVE_METRICS_SQL),
    "campaign_response_by_segment": (segments.campaign_response_by_segment,
                                     sql.CAMPAIGN_RESPONSE_BY_SEGMENT_SQL),
    "segment_distinct_count": (segments.segment_distinct_count, sql.SEGMENT_DISTINCT_COUNT_SQL),
    "inertia_for_saved_model": (segments.inertia_for_saved_model, sql.INERTIA_FOR_SAVED_MODEL_SQL),
    "silhouette_raw": (segments.silhouette_raw, sql.SILHOUETTE_RAW_SQL),
    "silhouette_scaled": (segments.silhouette_scaled, sql.SILHOUETTE_SCALED_SQL),
    "catalogue_lookup": (segments.catalogue_lookup, sql.CATALOGUE_LOOKUP_SQL),
    "action_tags": (segments.action_tags, sql.ACTION_TAGS_SQL),
    "save_and_reload_model": (segments.save_and_reload_model, sql.SAVE_AND_RELOAD_MODEL_SQL),
    "segment_migration_between_models": (segments.segment_migration_between_models,
                                         sql.SEGMENT_MIGRATION_BETWEEN_MODELS_SQL),
    "late_request_report": (requests.late_request_report, sql.LATE_REQUEST_REPORT_SQL),
    "request_redelivery_audit": (requests.request_redelivery_audit,
                                 sql.REQUEST_REDELIVERY_AUDIT_SQL),
    "parse_profile_requests": (requests.parse_profile_requests, sql.PARSE_PROFILE_REQUESTS_SQL),
    "invalid_request_summary": (requests.invalid_request_summary, sql.INVALID_REQUEST_SUMMARY_SQL),
    "score_profile_batch": (requests.score_profile_batch, sql.SCORE_PROFILE_BATCH_SQL),
    "score_profile_stream": (streams.score_profile_stream, sql.SCORE_PROFILE_STREAM_SQL),
    "daily_segment_mix": (requests.daily_segment_mix, sql.DAILY_SEGMENT_MIX_SQL),
    "latest_segment_per_customer": (streams.latest_segment_per_customer,
                                    sql.LATEST_SEGMENT_PER_CUSTOMER_SQL),
    "segment_history": (streams.segment_history, sql.SEGMENT_HISTORY_SQL),
    "stream_segment_counts_hourly": (streams.stream_segment_counts_hourly,
                                     sql.STREAM_SEGMENT_COUNTS_HOURLY_SQL),
    "feature_drift_by_day": (requests.feature_drift_by_day, sql.FEATURE_DRIFT_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, small, name):
    job, query = JOBS[name]
    problems = compare(job(spark, small), duckdb_result(small, query))
    assert not problems, problems


@pytest.mark.parametrize("name", ["clean_customers", "cleaning_audit", "parse_profile_requests",
                                  "score_customer_table", "late_request_report",
                                  "category_value_counts", "null_counts"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    folder = os.path.join(data_root, "odd")
    job, query = JOBS[name]
    problems = compare(job(spark, folder), duckdb_result(folder, query))
    assert not problems, problems
