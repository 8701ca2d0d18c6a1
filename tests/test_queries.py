"""Tests that compare every deterministic query with its reference SQL."""

import pytest

from quayside.queries import (
    cells,
    csv_files,
    enrichment,
    events,
    lookup_history,
    messages,
    plays,
    services,
    stations,
    streams,
    text,
    writes,
)
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (cells.cells_as_of_time, cells.CELLS_AS_OF_SQL),
    (cells.cells_compact_versions, cells.LATEST_VERSIONS_SQL),
    (cells.cells_delete_and_expire, cells.RETAINED_VERSIONS_SQL),
    (cells.cells_to_wide_rows, cells.WIDE_ROWS_SQL),
    (cells.cells_upsert_latest, cells.VISIBLE_CELLS_SQL),
    (cells.enrich_from_cell_store, cells.PLAYS_WITH_DEVICE_SQL),
    (cells.reconcile_table_and_cells, cells.TABLE_STORE_RECONCILIATION_SQL),
    (cells.rows_to_cells, cells.PLAY_PUTS_SQL),
    (cells.upsert_cells, cells.LATEST_EVENT_PER_PLAY_SQL),
    (csv_files.csv_detect_types, csv_files.COLUMN_TYPES_SQL),
    (csv_files.csv_load_quarantine_lines, csv_files.LINE_VALIDATION_RESULTS_SQL),
    (csv_files.csv_reupload_replace, csv_files.LATEST_UPLOAD_LINES_SQL),
    (csv_files.csv_schema_evolution, csv_files.SCHEMA_EVOLUTION_EVENTS_SQL),
    (enrichment.batch_lookup_enrich, enrichment.MESSAGES_WITH_CURRENT_VALUE_SQL),
    (enrichment.lookup_enrich, enrichment.MESSAGES_WITH_LATEST_EVENT_SQL),
    (enrichment.lookup_enrich_as_published, enrichment.MESSAGES_AS_OF_PUBLISH_TIME_SQL),
    (enrichment.lookup_miss_rate_per_window, enrichment.MISS_RATES_SQL),
    (enrichment.lookup_refresh_staleness, enrichment.STALE_LOOKUPS_SQL),
    (enrichment.repair_missed_lookups, enrichment.BACKFILLED_MISSES_SQL),
    (enrichment.snapshot_join, enrichment.MESSAGES_WITH_WINDOW_VALUE_SQL),
    (
        enrichment.snapshot_join_uneven_windows,
        enrichment.MESSAGES_WITH_UNALIGNED_WINDOW_VALUE_SQL,
    ),
    (events.event_rows_to_unique_lookup, events.LATEST_EVENT_PER_ID_SQL),
    (events.query_to_key_values, events.EVENT_KEY_VALUES_SQL),
    (events.route_rows_by_window_day, events.EVENTS_BY_WINDOW_DAY_SQL),
    (events.source_query, events.EVENTS_PER_ID_SQL),
    (events.source_sequence, events.EVENT_POSITIONS_SQL),
    (lookup_history.lookup_history_intervals, lookup_history.VALIDITY_INTERVALS_SQL),
    (lookup_history.lookup_merge_current, lookup_history.CURRENT_LOOKUP_SQL),
    (lookup_history.lookup_snapshot, lookup_history.MAP_ENTRIES_SQL),
    (lookup_history.lookup_snapshot_changes, lookup_history.CHANGES_SQL),
    (lookup_history.snapshot_key_check, lookup_history.KEY_CHECK_SQL),
    (messages.fanout_table_and_cells, messages.MESSAGE_SINK_RECONCILIATION_SQL),
    (messages.filter_above_min, messages.MESSAGES_AFTER_FIRST_SNAPSHOT_SQL),
    (messages.global_min, messages.MIN_PUBLISH_TIME_SQL),
    (messages.number_appended_rows, messages.NUMBERED_MESSAGES_SQL),
    (messages.tumbling_window, messages.MESSAGE_WINDOWS_SQL),
    (plays.add_partition_date, plays.PLAYS_WITH_PARTITION_DATE_SQL),
    (plays.append_by_ingestion_day, plays.EVENT_DAYS_PER_LOAD_DAY_SQL),
    (plays.day_key, plays.RECORDS_PER_DESTINATION_SQL),
    (plays.day_range_play_report, plays.EVENTS_PER_DAY_IN_RANGE_SQL),
    (plays.delete_plays_from_table, plays.PLAYS_AFTER_DELETIONS_SQL),
    (plays.filter_above_side_minimum, plays.PLAYS_AFTER_FEED_START_SQL),
    (plays.literal_table_decode, plays.TOTALS_PER_PLAYER_STATE_SQL),
    (plays.merge_new_plays, plays.DISTINCT_PLAYS_WITH_FIRST_FILE_SQL),
    (plays.micros_to_timestamp, plays.PLAY_TIMES_IN_MILLIS_SQL),
    (plays.remap_record, plays.SALES_ROWS_SQL),
    (services.assign_row_ids, services.NUMBERED_REQUESTS_SQL),
    (services.http_enrich, services.REQUESTS_WITH_REPLIES_SQL),
    (services.lookup_with_service_fallback, services.LOOKUPS_WITH_FALLBACK_SQL),
    (services.project_key_value, services.REQUEST_KEY_VALUES_SQL),
    (services.service_calls_cached, services.CACHED_CALLS_SQL),
    (services.service_calls_with_retries, services.LAST_ATTEMPTS_SQL),
    (services.service_follow_redirects, services.FINAL_REPLIES_SQL),
    (services.service_health_report, services.HEALTH_PER_HOST_SQL),
    (services.service_replies_to_table, services.NUMBERED_REPLIES_SQL),
    (services.service_reply_fields, services.REPLY_FIELDS_SQL),
    (services.source_values, services.REPLY_CLASSES_SQL),
    (stations.first_record_sample, stations.FIRST_POLLED_STATION_SQL),
    (stations.first_station_sample, stations.FIRST_ARRIVED_STATION_SQL),
    (stations.json_array_explode, stations.STATION_POSITIONS_SQL),
    (stations.json_fields_unpivot, stations.STATION_FIELDS_SQL),
    (stations.station_feed_validation, stations.FEED_VALIDATION_RESULTS_SQL),
    (stations.station_field_profile, stations.FIELD_PROFILE_SQL),
    (stations.station_fields_to_cells, stations.LATEST_FIELD_VALUES_SQL),
    (stations.station_status_table, stations.STATION_STATUS_SQL),
    (streams.lookup_reload_per_tick, streams.MAP_PER_TICK_SQL),
    (streams.seal_streamed_days, streams.EVENTS_BY_PUBLICATION_DAY_SQL),
    (streams.service_replay_dead_letters, streams.OUTCOMES_AFTER_RETRY_SQL),
    (streams.stream_messages, writes.ALL_MESSAGES_SQL),
    (streams.stream_ticks, streams.REQUESTS_PER_TICK_SQL),
    (text.count_empty_lines, text.EMPTY_LINES_PER_FILE_SQL),
    (text.count_per_element, text.WORD_COUNTS_SQL),
    (text.format_key_value, text.FORMATTED_LINE_COUNTS_SQL),
    (text.line_length_stats, text.LINE_LENGTHS_PER_FILE_SQL),
    (text.line_metrics, text.LINE_METRICS_SQL),
    (text.tokenize_words, text.WORD_OCCURRENCES_SQL),
    (text.top_words_per_file, text.TOP_WORDS_SQL),
    (text.write_text, text.ALL_LINES_SQL),
    (writes.append_create_if_needed, writes.ALL_EVENTS_SQL),
    (writes.append_create_never, writes.EVENTS_IN_TABLE_ORDER_SQL),
    (writes.append_ingestion_day, writes.EVENTS_BY_LOAD_DAY_SQL),
    (writes.append_named_partition, writes.EVENTS_IN_NAMED_DAY_SQL),
    (writes.append_routed_by_window, writes.MESSAGES_BY_WINDOW_DAY_SQL),
    (writes.overwrite_partition, writes.PLAYS_WITH_ONE_DAY_DEDUPLICATED_SQL),
    (writes.scan_parquet, writes.ALL_PLAYS_SQL),
    (writes.write_day_partitioned, writes.PLAYS_BY_EVENT_DAY_SQL),
    (writes.write_fanout, writes.REQUESTS_WITH_HOSTS_SQL),
    (writes.write_parquet, writes.ALL_MESSAGES_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, rough_data, query, sql):
    assert_matches_sql(query(spark, rough_data), sql, rough_data)
