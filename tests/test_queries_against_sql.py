"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import duckdb
import pytest

from tests.helpers import assert_same_rows
from txnlake.queries import models, processing, quality, storage, streams
from txnlake.queries.inputs import SCHEMAS

REFERENCE_SQL_BY_QUERY = {
    processing.process_day_job: processing.LAST_DAY_METRICS_SQL,
    processing.process_backfill_job: processing.BACKFILL_OUTCOMES_SQL,
    processing.process_restart_job: processing.PASSING_DAYS_METRICS_SQL,
    processing.late_rows_merge: processing.MERGED_METRICS_SQL,
    storage.write_partitioned_table: storage.APPENDED_AND_OVERWRITTEN_SQL,
    storage.warehouse_export: storage.LAST_RUN_METRICS_SQL,
    storage.publish_tables: storage.PUBLISHED_PARTITIONS_SQL,
    storage.progress_marker_scan: storage.MARKED_DAY_SQL,
    storage.upsert_transactions: storage.CURRENT_TRANSACTIONS_SQL,
    storage.repair_rerun_duplicates: storage.RERUN_INFLATION_SQL,
    quality.clean_rejects: quality.REJECTED_ROWS_SQL,
    quality.cleaning_funnel: quality.CLEANING_FUNNEL_SQL,
    quality.contract_report: quality.CONTRACT_REPORT_SQL,
    quality.contract_custom_rules: quality.DECLARED_RULES_SQL,
    quality.contract_quarantine: quality.VIOLATING_ROWS_SQL,
    quality.raw_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.duplicate_conflicts: quality.DUPLICATE_IDS_SQL,
    quality.source_reconciliation: quality.SOURCE_RECONCILIATION_SQL,
    quality.arrival_lateness: quality.ARRIVAL_LAG_SQL,
    quality.schema_drift_report: quality.SCHEMA_DRIFT_SQL,
    quality.missed_stream_messages: quality.LATE_MESSAGES_SQL,
    quality.validate_requests: quality.REQUEST_ERRORS_SQL,
    quality.request_drift: quality.REQUEST_DRIFT_SQL,
    streams.stream_land_restart: streams.LANDED_PER_DAY_SQL,
    streams.stream_daily_metrics: streams.LIVE_METRICS_SQL,
    streams.stream_serving_view: streams.SERVING_VIEW_SQL,
    streams.stream_contract_monitor: streams.HOURLY_HEALTH_SQL,
    streams.stream_sliding_volume: streams.SLIDING_VOLUME_SQL,
    streams.stream_process_raw_files: streams.CONFORMING_ROWS_SQL,
    models.feature_matrix: models.FEATURE_MATRIX_SQL,
}


def run_sql(data_dir, statement):
    """Run a SQL statement on the input tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return column_names, [dict(zip(column_names, row)) for row in result.fetchall()]


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def test_clean_transactions_matches_reference_sql_and_sets_ingest_ts(spark, data_dir):
    result_df = quality.clean_transactions(spark, data_dir)
    assert_same_rows(
        result_df.drop("ingest_ts"), run_sql(data_dir, quality.CLEAN_ROWS_SQL)[1]
    )
    assert result_df.filter("ingest_ts IS NULL").isEmpty()
