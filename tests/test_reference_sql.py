"""Each query agrees with its reference SQL on the landed tables, odd rows included."""

import os

import pytest

from feedweave.plans import feed_jobs, like_jobs, name_jobs, profile_jobs, snapshot_jobs, stream_jobs
from sqlcheck import spark_rows, sql_rows

CASES = [
    (feed_jobs.feed_scan, feed_jobs.FEED_SCAN_SQL),
    (feed_jobs.record_key, feed_jobs.RECORD_KEY_SQL),
    (feed_jobs.drop_keyless, feed_jobs.DROP_KEYLESS_SQL),
    (feed_jobs.latest_per_key, feed_jobs.LATEST_PER_KEY_SQL),
    (feed_jobs.attribute_coverage, feed_jobs.ATTRIBUTE_COVERAGE_SQL),
    (feed_jobs.collapse_multivalues, feed_jobs.COLLAPSE_MULTIVALUES_SQL),
    (feed_jobs.discover_columns, feed_jobs.DISCOVER_COLUMNS_SQL),
    (snapshot_jobs.initiators_from_feed, snapshot_jobs.INITIATORS_FROM_FEED_SQL),
    (snapshot_jobs.initiators_by_age_band, snapshot_jobs.INITIATORS_BY_AGE_BAND_SQL),
    (snapshot_jobs.feed_export_diff, snapshot_jobs.FEED_EXPORT_DIFF_SQL),
    (like_jobs.mutual_likes_by_pair, like_jobs.MUTUAL_LIKES_BY_PAIR_SQL),
    (feed_jobs.feed_quarantine, feed_jobs.FEED_QUARANTINE_SQL),
    (profile_jobs.typed_profile_load, profile_jobs.TYPED_PROFILES_SQL),
    (profile_jobs.export_validation, profile_jobs.EXPORT_VALIDATION_SQL),
    (profile_jobs.friend_count_over_100, profile_jobs.FRIEND_COUNT_OVER_100_SQL),
    (profile_jobs.male_friend_count_over_100, profile_jobs.MALE_FRIEND_COUNT_OVER_100_SQL),
    (profile_jobs.count_initiators, profile_jobs.COUNT_INITIATORS_SQL),
    (profile_jobs.top_likes_received_rows, profile_jobs.TOP_LIKES_RECEIVED_ROWS_SQL),
    (profile_jobs.global_max, profile_jobs.GLOBAL_MAX_SQL),
    (profile_jobs.global_max_lexical, profile_jobs.GLOBAL_MAX_LEXICAL_SQL),
    (profile_jobs.likes_by_gender, profile_jobs.LIKES_BY_GENDER_SQL),
    (profile_jobs.duplicate_userids, profile_jobs.DUPLICATE_USERIDS_SQL),
    (profile_jobs.hist_friend_count, profile_jobs.HIST_FRIEND_COUNT_SQL),
    (profile_jobs.hist_friends_by_gender, profile_jobs.HIST_FRIENDS_BY_GENDER_SQL),
    (profile_jobs.hist_age, profile_jobs.HIST_AGE_SQL),
    (profile_jobs.hist_birth_day, profile_jobs.HIST_BIRTH_DAY_SQL),
    (name_jobs.name_frequency, name_jobs.NAME_FREQUENCY_SQL),
    (name_jobs.parse_counts, name_jobs.PARSE_COUNTS_SQL),
    (name_jobs.sort_by_value, name_jobs.SORT_BY_VALUE_SQL),
    (name_jobs.counts_file, name_jobs.COUNTS_FILE_SQL),
    (name_jobs.pattern_normalize, name_jobs.PATTERN_NORMALIZE_SQL),
    (name_jobs.graph_node_labels, name_jobs.GRAPH_NODE_LABELS_SQL),
    (name_jobs.graph_edge_ids, name_jobs.GRAPH_EDGE_IDS_SQL),
    (name_jobs.pattern_subtree_totals, name_jobs.PATTERN_SUBTREE_TOTALS_SQL),
    (like_jobs.like_enrich, like_jobs.LIKE_ENRICH_SQL),
    (like_jobs.top_owners_per_hour, like_jobs.TOP_OWNERS_PER_HOUR_SQL),
    (like_jobs.batch_counts, like_jobs.LIKE_STREAM_JOB_SQL),
    (stream_jobs.like_stream_job, like_jobs.LIKE_STREAM_JOB_SQL),
    (like_jobs.hourly_pair_share, like_jobs.HOURLY_PAIR_SHARE_SQL),
    (feed_jobs.tag_frequency, feed_jobs.TAG_FREQUENCY_SQL),
    (feed_jobs.stale_profiles, feed_jobs.STALE_PROFILES_SQL),
    (stream_jobs.stream_running_totals, like_jobs.STREAM_RUNNING_TOTALS_SQL),
    (stream_jobs.like_line_rejects, like_jobs.LIKE_LINE_REJECTS_SQL),
    (stream_jobs.live_like_counts, like_jobs.LIVE_LIKE_COUNTS_SQL),
    (stream_jobs.like_sessions, like_jobs.LIKE_SESSIONS_SQL),
    (stream_jobs.like_returns, like_jobs.LIKE_RETURNS_SQL),
    (like_jobs.liker_retention, like_jobs.LIKER_RETENTION_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, sf, query, sql):
    folder = os.path.join(data_dir, sf)
    df = query(spark, folder)
    cols, want = sql_rows(folder, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == want, (sum((got - want).values()), sum((want - got).values()), list((got - want).elements())[:3], list((want - got).elements())[:3])
