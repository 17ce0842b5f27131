"""Every query with a reference SQL statement agrees with it under DuckDB.

Run over the regular tables and over the odd copy, which holds nulls,
repeated rows and repeated keys.  The quadratic queries run on the smallest
tables to keep the suite quick.
"""

from __future__ import annotations

import pytest

from tallyloom.plans import items, jobs, logs, words
from tests.support import assert_same_rows, duck_rows

CASES = [
    (logs.access_log_ingest, logs.TYPED_REQUESTS_SQL),
    (logs.access_log_quarantine, logs.PARSED_REQUESTS_SQL),
    (logs.status_counts, logs.STATUS_COUNTS_SQL),
    (logs.frequent_hosts, logs.FREQUENT_HOSTS_SQL),
    (logs.frequent_endpoints, logs.FREQUENT_ENDPOINTS_SQL),
    (logs.top_endpoints, logs.TOP_ENDPOINTS_SQL),
    (logs.top_hosts, logs.TOP_HOSTS_SQL),
    (logs.mean_content_size, logs.MEAN_CONTENT_SIZE_SQL),
    (logs.host_status_counts, logs.HOST_STATUS_COUNTS_SQL),
    (logs.endpoint_mean_size, logs.ENDPOINT_MEAN_SIZE_SQL),
    (logs.top_hosts_by_bytes, logs.TOP_HOSTS_BY_BYTES_SQL),
    (logs.request_method_counts, logs.REQUEST_METHOD_COUNTS_SQL),
    (logs.auth_user_request_counts, logs.AUTH_USER_REQUEST_COUNTS_SQL),
    (logs.unparsed_lines_by_file, logs.UNPARSED_LINES_BY_FILE_SQL),
    (logs.hourly_request_counts, logs.HOURLY_REQUEST_COUNTS_SQL),
    (logs.log_report, logs.LOG_REPORT_SQL),
    (jobs.run_log_analytics_job, logs.LOG_REPORT_SQL),
    (logs.parsed_only_log_report, logs.PARSED_ONLY_LOG_REPORT_SQL),
    (logs.deduplicate_log_lines, logs.FIRST_DELIVERIES_SQL),
    (logs.deduplicated_log_report, logs.DEDUPLICATED_LOG_REPORT_SQL),
    (logs.endpoint_transitions, logs.ENDPOINT_TRANSITIONS_SQL),
    (jobs.run_site_visits_job, logs.SITE_VISITS_SQL),
    (logs.host_size_records, logs.HOST_SIZE_RECORDS_SQL),
    (jobs.run_host_mean_size_job, logs.HOST_MEAN_SIZE_SQL),
    (jobs.run_combined_host_mean_size_job, logs.HOST_MEAN_SIZE_SQL),
    (logs.host_mean_size_by_file, logs.HOST_MEAN_SIZE_BY_FILE_SQL),
    (logs.merge_host_size_partials, logs.MERGED_HOST_SIZE_PARTIALS_SQL),
    (logs.host_size_history_merge, logs.HOST_SIZE_HISTORY_MERGE_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (jobs.run_word_count_job, words.WORD_COUNT_SQL),
    (jobs.run_combined_word_count_job, words.WORD_COUNT_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (jobs.run_search_index_job, words.SEARCH_INDEX_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.distinct_word_count, words.DISTINCT_WORD_COUNT_SQL),
    (words.merge_token_count_partials, words.MERGED_TOKEN_COUNTS_SQL),
    (words.word_counts_with_history, words.WORD_COUNTS_WITH_HISTORY_SQL),
    (words.documents_word_count, words.DOCUMENTS_WORD_COUNT_SQL),
    (words.documents_word_count_by_lang, words.DOCUMENTS_WORD_COUNT_BY_LANG_SQL),
    (items.item_sequences, items.ITEM_SEQUENCES_SQL),
    (items.pair_counts, items.PAIR_COUNTS_SQL),
    (items.item_neighbor_totals, items.ITEM_NEIGHBOR_TOTALS_SQL),
    (items.pair_relative_frequencies, items.PAIR_RELATIVE_FREQUENCIES_SQL),
    (items.most_likely_next_item, items.MOST_LIKELY_NEXT_ITEM_SQL),
    (items.top_neighbors_per_item, items.TOP_NEIGHBORS_PER_ITEM_SQL),
    (items.item_occurrence_counts, items.ITEM_OCCURRENCE_COUNTS_SQL),
    (jobs.run_pair_frequency_job, items.PAIR_LISTING_SQL),
    (jobs.run_stripe_frequency_job, items.STRIPE_LISTING_SQL),
    (jobs.run_hybrid_frequency_job, items.HYBRID_LISTING_SQL),
    (items.event_type_pair_frequencies, items.EVENT_TYPE_PAIR_FREQUENCIES_SQL),
    (items.conversation_role_transitions, items.CONVERSATION_ROLE_TRANSITIONS_SQL),
]

SMALL_ONLY = [
    (items.neighbor_pairs, items.NEIGHBOR_PAIRS_SQL),
    (items.two_step_neighbor_frequencies, items.TWO_STEP_NEIGHBOR_FREQUENCIES_SQL),
    (items.documents_word_pair_frequencies, items.DOCUMENTS_WORD_PAIR_FREQUENCIES_SQL),
]


def _id(case) -> str:
    return case[0].__name__


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_agrees_with_reference_sql(spark, sf001, case):
    query, sql = case
    assert_same_rows(query(spark, sf001).collect(), duck_rows(sf001, sql))


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_agrees_with_reference_sql_on_odd_rows(spark, odd, case):
    query, sql = case
    assert_same_rows(query(spark, odd).collect(), duck_rows(odd, sql))


@pytest.mark.parametrize("case", SMALL_ONLY, ids=_id)
def test_quadratic_queries_agree_on_small_tables(spark, sf0001, case):
    query, sql = case
    assert_same_rows(query(spark, sf0001).collect(), duck_rows(sf0001, sql))
