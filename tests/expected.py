"""Queries with exact expected results, each paired with its reference SQL."""

from tarnflow.queries import (
    audits,
    audits_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    medallion,
    medallion_sql,
    silver,
    silver_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

EXACT_QUERIES = [
    (silver.bronze_to_silver, silver_sql.SILVER_FROM_LINES),
    (silver.incremental_silver, silver_sql.INCREMENTAL_SILVER),
    (silver.silver_changes_only, silver_sql.SILVER_WITH_CHANGE_TIMES),
    (silver.silver_key_lookup, silver_sql.CURRENT_STATE_LOOKUPS),
    (silver.dedup_by_key, silver_sql.ONE_RECORD_PER_POST),
    (silver.upsert_sequenced, silver_sql.SEQUENCED_SILVER),
    (silver.upsert_source_check, silver_sql.AMBIGUOUS_KEYS),
    (silver.upsert_evolving_schema, silver_sql.WIDENED_SILVER),
    (silver.silver_backfill, silver_sql.BACKFILLED_SILVER),
    (silver.silver_clean_text, silver_sql.CLEANED_SILVER),
    (silver.silver_key_repair, silver_sql.REPAIRED_SILVER),
    (silver.silver_rollback, silver_sql.ROLLBACK_REPAIRS),
    (gold.silver_to_gold, gold_sql.MERGED_GOLD),
    (gold.incremental_gold, gold_sql.GOLD_FOR_AFFECTED_USERS),
    (gold.gold_from_deltas, gold_sql.COUNTS_AFTER_TWO_MERGES),
    (gold.gold_full_rebuild, gold_sql.REBUILT_GOLD),
    (gold.sql_over_views, gold_sql.TOP_AUTHORS),
    (gold.gold_daily_snapshots, gold_sql.DAILY_SNAPSHOTS),
    (gold.gold_author_activity, gold_sql.AUTHOR_ACTIVITY),
    (gold.gold_activity_rollup, gold_sql.ACTIVITY_ROLLUP),
    (gold.author_reassignments, gold_sql.REASSIGNED_AUTHORS),
    (gold.author_transfer_groups, gold_sql.TRANSFER_GROUPS),
    (medallion.medallion_end_to_end, medallion_sql.GOLD_AFTER_ONE_RUN),
    (medallion.medallion_successive_runs, medallion_sql.GOLD_AFTER_FOUR_RUNS),
    (medallion.medallion_other_dataset, medallion_sql.LATEST_EVENTS),
    (medallion.medallion_joined_feeds, medallion_sql.SALES_AFTER_EACH_RUN),
    (medallion.concurrent_layer_writes, medallion_sql.SILVER_AFTER_CONCURRENT_RUNS),
    (medallion.erase_authors, medallion_sql.ROW_COUNTS_AFTER_ERASURE),
    (medallion.layer_catalog, medallion_sql.DATA_DICTIONARY_AFTER_TWO_RUNS),
    (history.state_as_of, history_sql.STATE_AT_MIDWAY),
    (history.change_history, history_sql.CHANGES),
    (history.silver_snapshot_diff, history_sql.NET_CHANGES),
    (history.silver_time_travel, history_sql.SILVER_AS_OF_COMMIT),
    (history.silver_commit_history, history_sql.COMMIT_METRICS),
    (history.scd2_build, history_sql.SCD2_HISTORY),
    (history.scd2_merge, history_sql.MERGED_SCD2_HISTORY),
    (history.post_lookup_as_of, history_sql.POST_AS_OF_LOOKUPS),
    (history.post_count_lookup_as_of, history_sql.COUNT_AS_OF_LOOKUPS),
    (history.evolve_schema, history_sql.COMBINED_EXPORTS),
    (history.silver_rebuild_across_schemas, history_sql.STATE_FROM_EXPORTS),
    (history.evolve_partitions, history_sql.RANGE_ACROSS_LAYOUTS),
    (history.mixed_partition_schemes, history_sql.EVENTS_ACROSS_SCHEMES),
    (history.migrate_stored_table, history_sql.MIGRATED_POSTS),
    (history.consolidate_stored_table, history_sql.CONSOLIDATED_POSTS),
    (audits.bronze_schema_drift, audits_sql.FIELDS_AND_TYPES),
    (audits.infer_feed_schema, audits_sql.INFERRED_PATHS),
    (audits.bronze_file_manifest, audits_sql.FILE_MANIFEST),
    (audits.silver_quality_gate, audits_sql.CHECK_OUTCOMES),
    (audits.silver_reconciliation, audits_sql.SILVER_FINDINGS),
    (audits.gold_reconciliation, audits_sql.GOLD_FINDINGS),
    (audits.vanished_posts, audits_sql.MISSING_POSTS),
    (audits.missed_ingestion_hours, audits_sql.INGESTION_GAPS),
    (audits.layer_freshness, audits_sql.DAILY_FRESHNESS),
    (streams.stream_ingest_to_bronze, streams_sql.RECORDS_PER_INGESTION_TIME),
    (streams.stream_silver_upsert, streams_sql.CURRENT_STATE),
    (streams.stream_medallion, streams_sql.POSTS_PER_FIRST_AUTHOR),
    (streams.stream_change_feed, streams_sql.CHANGE_EVENTS),
    (streams.stream_hourly_volume, streams_sql.HOURLY_VOLUME),
    (streams.stream_drop_redeliveries, streams_sql.DISTINCT_RECORDS),
    (steps.explode_payload, steps_sql.PAYLOAD_RECORDS),
    (steps.stamp_ingestion, steps_sql.RESPONSE_INGESTION_TIMES),
    (steps.add_date_partitions, steps_sql.RESPONSE_PARTITIONS),
    (steps.write_bronze, steps_sql.RECORDS_BY_LANDING_DAY),
    (steps.rename_columns, steps_sql.RENAMED_RECORDS),
    (steps.add_audit_timestamp, steps_sql.AUDITED_RECORDS),
    (steps.align_to_target, steps_sql.INSERTABLE_RECORDS),
    (steps.ensure_table, steps_sql.STORED_SILVER),
    (steps.read_table, steps_sql.STORED_SILVER),
    (steps.guard_non_empty, steps_sql.SILVER_HAS_ROWS),
    (steps.row_count, steps_sql.FETCHED_RECORD_COUNT),
    (steps.count_by, steps_sql.POSTS_PER_USER),
    (steps.upsert_silver, steps_sql.MERGED_SILVER),
    (steps.upsert_gold, gold_sql.MERGED_GOLD),
]
