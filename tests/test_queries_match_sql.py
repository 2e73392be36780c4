"""Test that every query expressible in SQL returns the same rows as DuckDB."""

import pytest

from jobmart.queries import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    loading,
    loading_sql,
    raw_files,
    raw_files_sql,
    runs,
    runs_sql,
    sightings,
    sightings_sql,
    stores,
    stores_sql,
    topic,
    topic_sql,
)
from tests.support import assert_same_rows

# (query, reference SQL, generated columns that SQL cannot reproduce: surrogate keys, batch numbers and run timestamps)
CASES = [
    (runs.catch_up_runs, runs_sql.BACKLOG_SUMMARIES, []),
    (raw_files.read_raw_envelopes, raw_files_sql.POSTINGS_OF_FILES, []),
    (raw_files.raw_file_inventory, raw_files_sql.FILE_INVENTORY, []),
    (raw_files.validate_raw_files, raw_files_sql.FILE_QUALITY, []),
    (raw_files.missing_field_report, raw_files_sql.MISSING_FIELDS, []),
    (raw_files.top_values_per_file, raw_files_sql.TOP_VALUES, []),
    (raw_files.quality_gate, raw_files_sql.GATE_FAILURES, []),
    (cleaning.extract_city, cleaning_sql.CITIES, []),
    (cleaning.parse_experience, cleaning_sql.EXPERIENCE_BOUNDS, []),
    (cleaning.normalise_skills, cleaning_sql.NORMALISED_SKILLS, []),
    (cleaning.parse_posting_age, cleaning_sql.POSTING_AGES, []),
    (cleaning.parse_scrape_times, cleaning_sql.SCRAPE_TIMES, []),
    (cleaning.reclean_staging, cleaning_sql.RECLEANED_ROWS, []),
    (cleaning.clean_postings, cleaning_sql.CLEANED_POSTINGS, ["cleaned_at"]),
    (stores.raw_upsert, stores_sql.LATEST_RAW_RECORDS, []),
    (stores.raw_partial_upsert, stores_sql.PARTLY_REFRESHED_RAW_RECORDS, []),
    (stores.export_staging_files, stores_sql.EXPORTED_FILES, []),
    (stores.import_staging_files, stores_sql.STAGING_AFTER_IMPORT, []),
    (stores.stage_without_broker, stores_sql.DIRECT_STAGING_COUNTERS, []),
    (stores.compact_staging, stores_sql.COMPACTION_COUNTS, []),
    (stores.upsert_counters, stores_sql.COUNTERS_PER_RUN, []),
    (stores.staging_upsert, stores_sql.MERGED_STAGING, ["cleaned_at"]),
    (sightings.keyword_slugs, sightings_sql.KEYWORD_SLUGS, []),
    (sightings.keyword_overlap, sightings_sql.KEYWORD_OVERLAP, []),
    (sightings.strip_skill_artefacts, sightings_sql.SKILL_DEMAND_WITHOUT_ARTEFACTS, []),
    (sightings.field_completeness_trend, sightings_sql.COMPLETENESS_TREND, []),
    (sightings.stale_overwrites, sightings_sql.STALE_OVERWRITES, []),
    (sightings.posting_change_history, sightings_sql.JOB_VERSIONS, []),
    (sightings.posting_lifetimes, sightings_sql.JOB_LIFETIMES, []),
    (sightings.repost_groups, sightings_sql.REPOST_GROUPS, []),
    (sightings.repost_clusters, sightings_sql.REPOST_CLUSTERS, []),
    (topic.decode_topic_messages, topic_sql.DECODED_MESSAGES, []),
    (topic.consume_first_messages, topic_sql.FIRST_MESSAGES, []),
    (topic.stream_consumer_progress, topic_sql.PARTITION_PROGRESS, []),
    (topic.stream_skill_demand, topic_sql.CURRENT_SKILL_DEMAND, []),
    (topic.stream_daily_scrapes, topic_sql.DAILY_SCRAPES, []),
    (topic.stream_gate_files, topic_sql.RUN_VERDICTS, []),
    (topic.consume_to_staging, topic_sql.STAGING_AFTER_CONSUMING, ["cleaned_at"]),
    (
        topic.stream_clean_batches,
        topic_sql.CLEANED_MESSAGES,
        ["batch_no", "cleaned_at"],
    ),
    (topic.stream_load_facts, topic_sql.STREAMED_FACTS, ["posting_id"]),
    (loading.load_rejects, loading_sql.REJECTED_VALUES, []),
    (loading.load_counters, loading_sql.LOAD_COUNTERS, []),
    (loading.load_resume, loading_sql.TABLE_SIZES_AROUND_LOAD, []),
    (loading.purge_old_postings, loading_sql.LINKS_AFTER_PURGE, []),
    (loading.warehouse_integrity_audit, loading_sql.INTEGRITY_CHECKS, []),
    (loading.warehouse_column_audit, loading_sql.COLUMN_CHECKS, []),
    (loading.experience_level_conflicts, loading_sql.LEVEL_CONFLICTS, []),
    (loading.unused_dimension_members, loading_sql.UNUSED_MEMBERS, []),
    (loading.staging_fact_drift, loading_sql.STAGING_DRIFT, []),
    (loading.init_warehouse, loading_sql.LABELS_AFTER_SETUP, ["experience_id"]),
    (
        loading.load_company_dimension,
        loading_sql.NEW_COMPANIES,
        ["company_id", "created_at"],
    ),
    (loading.load_location_dimension, loading_sql.NEW_LOCATIONS, ["location_id"]),
    (loading.load_date_dimension, loading_sql.NEW_DATES, ["date_id"]),
    (loading.load_experience_dimension, loading_sql.STAGED_LABELS, ["experience_id"]),
    (loading.load_warehouse, loading_sql.INSERTED_FACTS, ["posting_id"]),
    (loading.load_skill_bridge, loading_sql.INSERTED_LINKS, ["posting_id", "skill_id"]),
    (dashboard.top_skills, dashboard_sql.TOP_SKILLS, []),
    (dashboard.jobs_by_city, dashboard_sql.JOBS_BY_CITY, []),
    (dashboard.jobs_by_experience, dashboard_sql.JOBS_BY_EXPERIENCE, []),
    (dashboard.top_companies, dashboard_sql.TOP_COMPANIES, []),
    (dashboard.daily_trend, dashboard_sql.DAILY_TREND, []),
    (dashboard.dashboard_kpis, dashboard_sql.HEADLINE_FIGURES, []),
    (dashboard.level_shares, dashboard_sql.LEVEL_SHARES, []),
    (dashboard.dashboard_filter_totals, dashboard_sql.FILTER_TOTALS, []),
    (dashboard.refresh_dashboard, dashboard_sql.VIEW_RECONCILIATION, []),
    (dashboard.flat_postings_export, dashboard_sql.FLAT_POSTINGS, []),
    (dashboard.top_skills_per_keyword, dashboard_sql.TOP_SKILLS_PER_KEYWORD, []),
    (dashboard.weekly_skill_trend, dashboard_sql.WEEKLY_SKILL_TREND, []),
    (dashboard.company_profiles, dashboard_sql.COMPANY_PROFILES, []),
    (dashboard.skill_pairs, dashboard_sql.SKILL_PAIRS, []),
    (dashboard.skill_bundles, dashboard_sql.SKILL_BUNDLES, []),
]


@pytest.mark.parametrize(
    ("query", "sql", "open_columns"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_sql(spark, data_dir, database, query, sql, open_columns):
    actual = query(spark, data_dir).toArrow()

    assert actual.num_rows > 0
    # Existing rows keep their original cleaned_at, which may be null.
    assert all(
        actual[name].null_count == 0 for name in open_columns if name != "cleaned_at"
    )
    assert_same_rows(
        actual.drop_columns(open_columns), database.sql(sql).to_arrow_table()
    )
