"""Compare every query that has a SQL equivalent with its reference SQL run in DuckDB."""

import pytest

from gripelens.errors import EmptyDatasetError
from gripelens.plans import (
    affect,
    affect_sql,
    etl,
    etl_sql,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
    satisfaction,
    satisfaction_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    etl.extract_daily_es: etl_sql.DAILY_BATCH_ES,
    etl.extract_daily_pt: etl_sql.DAILY_BATCH_PT,
    etl.prepare_training_es: etl_sql.TRAINING_DATASET_ES,
    etl.prepare_training_pt: etl_sql.TRAINING_DATASET_PT,
    etl.run_etl_step: etl_sql.EXPECTED_REQUEST_OUTCOMES,
    etl.validate_responses: etl_sql.RULE_VIOLATIONS,
    etl.latest_responses: etl_sql.CURRENT_RESPONSES,
    etl.store_responses_by_day: etl_sql.RESPONSES_PER_DAY,
    monitoring.extraction_funnel: monitoring_sql.EXTRACTION_FUNNEL,
    monitoring.detractors_with_publish_state: monitoring_sql.PUBLISH_STATE,
    monitoring.missed_run_days: monitoring_sql.MISSED_DATE_RANGES,
    monitoring.missed_late_responses: monitoring_sql.LATE_COMMENTS,
    monitoring.reconcile_published: monitoring_sql.RECONCILIATION,
    monitoring.staged_row_outcomes: monitoring_sql.STAGED_OUTCOMES,
    monitoring.null_counts: monitoring_sql.MISSING_VALUES,
    satisfaction.nps_by_quarter: satisfaction_sql.QUARTERLY_NPS,
    satisfaction.repeat_detractors: satisfaction_sql.REPEAT_DETRACTORS,
    text.clean_comments: text_sql.CLEAN_COMMENTS,
    text.normalise_comments: text_sql.NORMALISED_COMMENTS,
    text.stem_vocabulary: text_sql.STEM_DICTIONARY,
    text.outlier_comments: text_sql.STOCK_PHRASE_COMMENTS,
    scoring.class_probabilities: scoring_sql.CLASS_PROBABILITIES,
    scoring.top_two_reasons: scoring_sql.TOP_TWO,
    scoring.distinct_second_reasons: scoring_sql.DISTINCT_TOP_TWO,
    scoring.predict_reasons: scoring_sql.PREDICTED_REASONS,
    scoring.rerank_rule_hits: scoring_sql.RULE_HITS,
    scoring.explain_first_reason: scoring_sql.TOP_CONTRIBUTING_TERMS,
    scoring.vocabulary_coverage: scoring_sql.VOCABULARY_COVERAGE,
    scoring.model_round_trip: scoring_sql.MODEL_WEIGHTS,
    evaluation.stored_model_report: evaluation_sql.CLASS_SCORES,
    evaluation.stored_model_confusion: evaluation_sql.CONFUSION_MATRIX,
    evaluation.rerank_gap_sweep: evaluation_sql.GAP_SWEEP,
    evaluation.probability_calibration: evaluation_sql.CALIBRATION,
    evaluation.model_change_report: evaluation_sql.REASON_TRANSITIONS,
    affect.affect_columns: affect_sql.LATEST_AFFECT,
    affect.fill_missing_affect: affect_sql.PUBLISHED_WITH_AFFECT,
    affect.apply_external_scorer: affect_sql.PUNCTUATION_SENTIMENT,
    publishing.score_and_publish_daily: publishing_sql.DAILY_APPEND,
    publishing.score_with_affect_and_publish: publishing_sql.APPEND_WITH_AFFECT,
    publishing.daily_runs_with_restart: publishing_sql.WEEK_OF_APPENDS,
    publishing.backfill_predictions: publishing_sql.BACKFILL,
    publishing.publish_staged_scores: publishing_sql.CONVERTED_STAGED,
    publishing.publish_new_orders_only: publishing_sql.NEW_ORDERS,
    publishing.upsert_staged_scores: publishing_sql.MERGED_TABLE,
    publishing.publish_to_named_table: publishing_sql.APPENDED_AND_MERGED_TABLE,
    publishing.rescore_published: publishing_sql.RESCORED_TABLE,
    publishing.repair_double_publishing: publishing_sql.FIRST_PUBLICATIONS,
    publishing.export_pipe_delimited: publishing_sql.PUBLISHED_ROWS,
    reports.reason_value_counts: reports_sql.REASON_RANKING,
    reports.newest_comments_by_reason: reports_sql.NEWEST_COMMENTS,
    reports.reason_share_by_quarter: reports_sql.QUARTERLY_SHARES,
    reports.complaint_rate_by_shipping: reports_sql.COMPLAINT_RATES,
    reports.affect_by_reason: reports_sql.AFFECT_SHARES,
    reports.reason_daily_trend: reports_sql.DAILY_TREND,
    reports.ticked_vs_published: reports_sql.SELECTED_VS_PUBLISHED_REASONS,
    streams.stream_extract_pending: streams_sql.DISTINCT_PENDING,
    streams.stream_score_and_publish: streams_sql.DISTINCT_APPENDS,
    streams.stream_publish_staged: streams_sql.CURRENT_SCORES,
    streams.stream_daily_nps: streams_sql.DAILY_NPS,
    streams.stream_reason_windows: streams_sql.REASON_WINDOWS,
    streams.stream_join_affect: streams_sql.AFFECT_MATCHES,
}

QUERIES_REJECTING_EMPTY_INPUT = {
    etl.extract_daily_es,
    etl.extract_daily_pt,
    etl.prepare_training_es,
    etl.prepare_training_pt,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@parametrize_queries
def test_matches_sql_or_raises_on_empty_input(spark, empty_dir, query):
    if query in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(EmptyDatasetError):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
