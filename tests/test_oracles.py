"""Jobs compared with DuckDB statements of what they compute, on the small and the odd tables."""

import os

import pytest
from oracle import duckdb_rows, same_rows

from tarmac.plans import bronze, gold, preparation, registry, silver, streams

CASES = [
    ("route_delay_mart", gold.route_delay_mart, gold.ROUTE_DELAY_MART_SQL),
    ("airline_delay_mart", gold.airline_delay_mart, gold.AIRLINE_DELAY_MART_SQL),
    ("delay_feature_mart", gold.delay_feature_mart, gold.DELAY_FEATURE_MART_SQL),
    ("delay_label_balance", gold.delay_label_balance, gold.DELAY_LABEL_BALANCE_SQL),
    ("cleaning_rule_rejections", gold.cleaning_rule_rejections, gold.CLEANING_RULE_REJECTIONS_SQL),
    ("on_time_performance_report", gold.on_time_performance_report, gold.ON_TIME_PERFORMANCE_SQL),
    ("bronze_successive_loads", bronze.bronze_successive_loads, bronze.SUCCESSIVE_LOADS_SQL),
    ("merged_silver_route_mart", gold.merged_silver_route_mart, gold.MERGED_SILVER_ROUTE_MART_SQL),
    ("bronze_day_batch_ingest", bronze.bronze_day_batch_ingest, bronze.BRONZE_DAY_BATCH_INGEST_SQL),
    ("ingest_batch_summary", bronze.ingest_batch_summary, bronze.INGEST_BATCH_SUMMARY_SQL),
    ("day_batch_calendar", bronze.day_batch_calendar_report, bronze.DAY_BATCH_CALENDAR_SQL),
    ("bronze_batch_sizes", bronze.bronze_batch_sizes, bronze.BRONZE_BATCH_SIZES_SQL),
    ("delivery_lateness_profile", bronze.delivery_lateness_profile, bronze.DELIVERY_LATENESS_PROFILE_SQL),
    ("silver_full_refresh", silver.silver_full_refresh, silver.SILVER_SQL),
    ("silver_incremental_merge", silver.silver_incremental_merge, silver.INCREMENTAL_SILVER_SQL),
    ("silver_merge_new_keys", silver.silver_merge_new_keys, silver.SILVER_MERGE_NEW_KEYS_SQL),
    ("merge_load_metrics", silver.merge_load_metrics, silver.MERGE_LOAD_METRICS_SQL),
    ("correction_drop_report", silver.correction_drop_report, silver.CORRECTION_DROP_REPORT_SQL),
    ("silver_layout_optimize", silver.silver_layout_optimize, silver.SILVER_SQL),
    ("silver_with_corrections", silver.silver_with_corrections, silver.SILVER_WITH_CORRECTIONS_SQL),
    ("streaming_bronze_append", streams.streaming_bronze_append, bronze.BRONZE_APPEND_SQL),
    ("streaming_route_mart", streams.streaming_route_mart, gold.ROUTE_DELAY_MART_SQL),
    ("streaming_silver_merge", streams.streaming_silver_merge, silver.INCREMENTAL_SILVER_SQL),
    ("run_classification_metrics", registry.run_classification_metrics, registry.RUN_CLASSIFICATION_METRICS_SQL),
    ("run_roc_auc", registry.run_roc_auc, registry.RUN_ROC_AUC_SQL),
    ("run_log_loss", registry.run_log_loss, registry.RUN_LOG_LOSS_SQL),
    ("run_regression_metrics", registry.run_regression_metrics, registry.RUN_REGRESSION_METRICS_SQL),
    ("experiment_model_comparison", registry.experiment_model_comparison, registry.EXPERIMENT_MODEL_COMPARISON_SQL),
    ("experiment_run_log", registry.experiment_run_log, registry.EXPERIMENT_RUN_LOG_SQL),
    ("prediction_error_by_airport", registry.prediction_error_by_airport, registry.PREDICTION_ERROR_BY_AIRPORT_SQL),
    ("numeric_feature_scaling_stats", preparation.numeric_feature_scaling_stats, preparation.NUMERIC_FEATURE_SCALING_STATS_SQL),
    ("one_hot_origin_encoding", preparation.one_hot_origin_encoding, preparation.ONE_HOT_ORIGIN_ENCODING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    input_dir = os.path.join(data_root, folder)
    df = job(spark, input_dir)
    cols, expected = duckdb_rows(input_dir, sql)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg
