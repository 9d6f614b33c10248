"""Every job with a SQL statement of its result is compared with DuckDB over the same tables,
on the smallest data set and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from sluice.plans import (deliveries, documents, locations, masterdata, messages, practitioners, property_runs, registries, scores,
                          sites, upkeep)
from sluice.streaming import messages as message_streams
from sluice.streaming import scores as score_streams
from tests.oracle import assert_same_bag, duck

CASES = [
    (locations.filtered_location_search, locations.FILTERED_LOCATION_SEARCH_SQL),
    (upkeep.orphan_records, upkeep.ORPHAN_RECORDS_SQL),
    (upkeep.changed_practitioners, upkeep.CHANGED_PRACTITIONERS_SQL),
    (upkeep.dq_error_status, upkeep.DQ_ERROR_STATUS_SQL),
    (scores.user_score, scores.USER_SCORE_SQL),
    (scores.team_score, scores.TEAM_SCORE_SQL),
    (scores.hourly_team_score, scores.HOURLY_TEAM_SCORE_SQL),
    (scores.reject_score_lines, scores.REJECT_SCORE_LINES_SQL),
    (scores.line_stats, scores.LINE_STATS_SQL),
    (scores.copy_text_skip_header, scores.COPY_TEXT_SKIP_HEADER_SQL),
    (scores.distinct_lines, scores.DISTINCT_LINES_SQL),
    (scores.session_windows_batch, scores.SESSION_WINDOWS_SQL),
    (score_streams.session_windows, scores.SESSION_WINDOWS_SQL),
    (sites.cdc_upsert, sites.CDC_UPSERT_SQL),
    (sites.site_snapshot_sync, sites.SITE_SNAPSHOT_SYNC_SQL),
    (sites.compare_extracts_by_key, sites.COMPARE_EXTRACTS_BY_KEY_SQL),
    (sites.unpivot_sites, sites.UNPIVOT_SITES_SQL),
    (sites.sites_full_outer_join, sites.SITES_FULL_OUTER_JOIN_SQL),
    (sites.sites_left_outer_join, sites.SITES_LEFT_OUTER_JOIN_SQL),
    (sites.sites_inner_join, sites.SITES_INNER_JOIN_SQL),
    (sites.distinct_site_per_key, sites.DISTINCT_SITE_PER_KEY_SQL),
    (sites.site_extract_delta, sites.SITE_EXTRACT_DELTA_SQL),
    (deliveries.validate_deliveries, deliveries.VALIDATE_DELIVERIES_SQL),
    (deliveries.load_property_deliveries, deliveries.LOAD_PROPERTY_DELIVERIES_SQL),
    (deliveries.delivery_audit_log, deliveries.DELIVERY_AUDIT_LOG_SQL),
    (deliveries.current_properties, deliveries.CURRENT_PROPERTIES_SQL),
    (property_runs.daily_property_loads, property_runs.DAILY_PROPERTY_LOADS_SQL),
    (registries.cdc_sync, registries.CDC_SYNC_SQL),
    (sites.site_history, sites.SITE_HISTORY_SQL),
    (deliveries.names_ingestion, deliveries.NAMES_INGESTION_SQL),
    (deliveries.count_names_by_gender, deliveries.COUNT_NAMES_BY_GENDER_SQL),
    (deliveries.attendance_by_employee, deliveries.ATTENDANCE_BY_EMPLOYEE_SQL),
    (deliveries.advance_pull_state, deliveries.ADVANCE_PULL_STATE_SQL),
    (deliveries.publish_property_rows, deliveries.PUBLISH_PROPERTY_ROWS_SQL),
    (masterdata.location_entity, masterdata.LOCATION_ENTITY_SQL),
    (masterdata.organization_entity, masterdata.ORGANIZATION_ENTITY_SQL),
    (masterdata.organization_rollup, masterdata.ORGANIZATION_ROLLUP_SQL),
    (masterdata.code_dimension, masterdata.CODE_DIMENSION_SQL),
    (masterdata.credential_routing, masterdata.CREDENTIAL_ROUTING_SQL),
    (masterdata.ranked_codes, masterdata.RANKED_CODES_SQL),
    (masterdata.board_certifications, masterdata.BOARD_CERTIFICATIONS_SQL),
    (masterdata.merge_side_row, masterdata.MERGE_SIDE_ROW_SQL),
    (masterdata.write_typed_table_rows, masterdata.WRITE_TYPED_TABLE_ROWS_SQL),
    (masterdata.dq_split, masterdata.DQ_SPLIT_SQL),
    (practitioners.education_history, practitioners.EDUCATION_HISTORY_SQL),
    (practitioners.alias_list, practitioners.ALIAS_LIST_SQL),
    (practitioners.practitioner_identifiers, practitioners.PRACTITIONER_IDENTIFIERS_SQL),
    (messages.review_stats, messages.REVIEW_STATS_SQL),
    (messages.review_stats_windowed, messages.REVIEW_STATS_STREAM_SQL),
    (message_streams.review_stats_stream, messages.REVIEW_STATS_STREAM_SQL),
    (messages.windowed_word_count_batch, messages.WINDOWED_WORD_COUNT_SQL),
    (message_streams.windowed_word_count, messages.WINDOWED_WORD_COUNT_SQL),
    (messages.ingest_json_batch, messages.INGEST_JSON_STREAM_SQL),
    (message_streams.ingest_json_stream, messages.INGEST_JSON_STREAM_SQL),
    (messages.relay_batch, messages.RELAY_PAYLOADS_SQL),
    (message_streams.relay_payloads, messages.RELAY_PAYLOADS_SQL),
    (messages.json_to_records, messages.JSON_TO_RECORDS_SQL),
    (messages.error_events, messages.ERROR_EVENTS_SQL),
    (documents.word_count, documents.WORD_COUNT_SQL),
    (documents.debugging_word_count, documents.DEBUGGING_WORD_COUNT_SQL),
    (scores.score_file_quality, scores.SCORE_FILE_QUALITY_SQL),
    (deliveries.delivery_file_summary, deliveries.DELIVERY_FILE_SUMMARY_SQL),
]

DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(os.path.join(data_root, name)) for name in DATA_SETS}


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[1]}.{c[0].__name__}" for c in CASES])
def test_matches_sql(spark, data_root, connections, data_set, job, sql):
    data_dir = os.path.join(data_root, data_set)
    assert_same_bag(job(spark, data_dir), connections[data_set], sql)
