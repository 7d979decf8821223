"""Tests that compare the predefined queries with their DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, write_parquet

REFERENCE_SQL = {
    preparation.clean_subscribers: preparation_sql.CLEANED_SUBSCRIBERS,
    preparation.category_dictionary: preparation_sql.CATEGORY_CODES,
    preparation.encode_cohorts_frozen: preparation_sql.UPLOADS_WITH_TRAINING_ENCODING,
    preparation.encoding_skew_audit: preparation_sql.ENCODING_SKEW,
    preparation.align_cohort_features: preparation_sql.VECTORS_FOR_OLDEST_BUNDLE,
    preparation.preview_uploads: preparation_sql.UPLOAD_PREVIEWS,
    preparation.fit_feature_scaler: preparation_sql.FEATURE_SCALER,
    preparation.stratified_holdout: preparation_sql.STRATIFIED_TEST_ROWS,
    preparation.unstratified_holdout: preparation_sql.UNSTRATIFIED_TEST_ROWS,
    preparation.random_holdout: preparation_sql.STABLE_TEST_ROWS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.exact_roc_auc: evaluation_sql.ROC_AUC,
    evaluation.exact_average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.per_class_report: evaluation_sql.CLASSIFICATION_REPORTS,
    evaluation.saved_model_class_report: evaluation_sql.LATEST_BUNDLE_CLASSIFICATION_REPORT,
    evaluation.pick_best_candidate: evaluation_sql.BEST_CANDIDATES,
    evaluation.evaluate_pending_runs: evaluation_sql.RUN_REPORTS,
    evaluation.boosting_round_curve: evaluation_sql.QUALITY_BY_TREE_COUNT,
    evaluation.compare_saved_bundles: evaluation_sql.BUNDLE_COMPARISON,
    evaluation.live_model_evaluation: evaluation_sql.SERVED_MODEL_QUALITY,
    scoring.score_numeric_cohorts: scoring_sql.SCORED_NUMERIC_LINES,
    scoring.score_typed_vectors: scoring_sql.SCORED_TYPED_ENTRIES,
    scoring.cohort_kpis: scoring_sql.UPLOAD_SUMMARIES,
    scoring.backtest_labelled_cohorts: scoring_sql.UPLOAD_BACKTESTS,
    scoring.encoding_skew_impact: scoring_sql.ENCODING_IMPACT,
    scoring.rescore_prediction_log: scoring_sql.RESCORED_PREDICTIONS,
    scoring.answer_gateway_requests: scoring_sql.GATEWAY_RESULTS,
    scoring.answer_typed_requests: scoring_sql.TYPED_RESULTS,
    scoring.validate_api_requests: scoring_sql.TYPED_REQUEST_STATUSES,
    scoring.requests_to_daily_log: scoring_sql.ACCEPTED_VECTORS,
    scoring.retention_action_list: scoring_sql.RETENTION_ACTIONS,
    scoring.risk_tier_rollup: scoring_sql.VOLUME_BY_DAY_AND_TIER,
    drift.daily_drift_report: drift_sql.DISTRIBUTION_REPORT,
    drift.drift_mean_shift: drift_sql.MEAN_SHIFTS,
    drift.drift_wasserstein: drift_sql.WASSERSTEIN_DISTANCES,
    drift.drift_ks_test: drift_sql.KOLMOGOROV_SMIRNOV_TESTS,
    drift.drift_jensen_shannon: drift_sql.JENSEN_SHANNON_DISTANCES,
    drift.drift_chi_square: drift_sql.CHI_SQUARE_TESTS,
    drift.drift_proportion_test: drift_sql.PROPORTION_TESTS,
    drift.drift_alert_messages: drift_sql.ALERT_MESSAGES,
    drift.drift_to_alarm: drift_sql.ALARM_EPISODES,
    drift.drift_and_accuracy_by_day: drift_sql.DAILY_DRIFT_WITH_ACCURACY,
    drift.drift_fallback_sample: drift_sql.SYNTHETIC_DRIFT_SAMPLE,
    drift.cohort_drift_check: drift_sql.UPLOAD_DRIFT_SHARES,
    monitoring.metric_statistics: monitoring_sql.HOURLY_STATISTICS,
    monitoring.monitoring_dashboard: monitoring_sql.DASHBOARD_SERIES,
    monitoring.alarm_notifications: monitoring_sql.NOTIFICATIONS,
    monitoring.active_alarms: monitoring_sql.CURRENT_ALARM_STATES,
    monitoring.drift_share_alarm: monitoring_sql.DAILY_DRIFT_STATES,
    monitoring.accuracy_alarm: monitoring_sql.HOURLY_ACCURACY_STATES,
    monitoring.latency_alarm: monitoring_sql.LATENCY_STATES,
    monitoring.live_accuracy_alarm: monitoring_sql.LIVE_ACCURACY_STATES,
    runs.promotion_gate: runs_sql.GATE_RESULTS,
    runs.report_metric_rows: runs_sql.REPORTED_METRICS,
    runs.metrics_from_job_logs: runs_sql.STDOUT_METRICS,
    runs.load_run_metric_history: runs_sql.METRIC_HISTORY,
    runs.run_comparison_table: runs_sql.RUN_COMPARISON,
    runs.publish_model_artifacts: runs_sql.PUBLISHED_FILES,
    runs.latest_model_pointers: runs_sql.LATEST_POINTERS,
    runs.register_latest_run: runs_sql.REGISTRY_WITH_LATEST_RUNS,
    runs.register_promoted_runs: runs_sql.PENDING_VERSIONS,
    runs.decide_pending_versions: runs_sql.DECIDED_VERSIONS,
    runs.import_run_folders: runs_sql.IMPORTED_RUNS,
    runs.import_registry_folders: runs_sql.IMPORTED_VERSIONS,
    runs.model_health_summary: runs_sql.MODEL_HEALTH,
    runs.registry_gate_audit: runs_sql.VERSION_FINDINGS,
    streams.stream_score_requests: streams_sql.REQUEST_PREDICTIONS,
    streams.stream_score_cohort_rows: scoring_sql.UPLOADS_SCORED_WITH_TRAINING_ENCODING,
    streams.stream_ingest_prediction_log: streams_sql.STORED_DAYS,
    streams.stream_customer_risk_upsert: streams_sql.CUSTOMER_RISK,
    streams.stream_daily_drift: drift_sql.DAILY_DRIFT_SHARES,
    streams.stream_live_accuracy: streams_sql.HOURLY_MODEL_ACCURACY,
    streams.stream_metric_windows: streams_sql.ON_TIME_PERIODS,
    streams.stream_alarm_transitions: streams_sql.STATE_TRANSITIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_tables):
    """Yield a comparison future per selected query. They run concurrently as they mostly wait on small Spark jobs."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def assert_matches_reference(query):
        assert_matches_sql(
            query(spark, rough_tables), rough_tables, REFERENCE_SQL[query]
        )

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(assert_matches_reference, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_rollup_returns_grand_total_for_empty_log(spark, tmp_path):
    write_parquet(tmp_path / "prediction_log.parquet", "prediction_log", [])
    assert tuple(scoring.risk_tier_rollup(spark, str(tmp_path)).first()) == (
        "ALL",
        "ALL",
        0,
        0,
        0,
        None,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (runs.promotion_gate, "EqualTo(file_path,artifacts/evaluation.json)"),
        (monitoring.accuracy_alarm, "EqualTo(metric_name,ModelAccuracy)"),
        (evaluation.per_class_report, "EqualTo(candidate_no,0)"),
        (preparation.random_holdout, "ReadSchema: struct<row_id:bigint,churn:int>"),
        (preparation.preview_uploads, "row_number(), 8, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, tables, capsys, query, expected
):
    query(spark, tables).explain("formatted")
    assert expected in capsys.readouterr().out
