"""Jobs with a SQL statement of what they compute, checked against DuckDB."""

import pytest

from lectern.plans import articles, offsets, outbox, store, topic_reports
from tests.compare import diff, duckdb_rows, rows_of

TABLES = ["article_feed", "group_offsets", "article_outbox", "stored_articles", "article_phrases"]

JOBS = {
    "distinct_feed": (articles.read_article_feed, topic_reports.DISTINCT_FEED_SQL),
    "decoded_text": (articles.decode_payloads, articles.DECODED_TEXT_SQL),
    "unreadable": (articles.quarantine_unreadable_messages, articles.UNREADABLE_MESSAGES_SQL),
    "copy_report": (topic_reports.feed_copy_report, topic_reports.COPY_REPORT_SQL),
    "republished": (topic_reports.republished_messages, topic_reports.REPUBLISHED_SQL),
    "compacted": (topic_reports.compact_article_topic, topic_reports.COMPACTED_TOPIC_SQL),
    "partition_summary": (topic_reports.partition_offset_summary, topic_reports.PARTITION_SUMMARY_SQL),
    "offset_gaps": (topic_reports.offset_gaps, topic_reports.OFFSET_GAPS_SQL),
    "messages_per_key": (topic_reports.messages_per_key, topic_reports.MESSAGES_PER_KEY_SQL),
    "hourly_counts": (topic_reports.hourly_message_counts, topic_reports.HOURLY_COUNTS_SQL),
    "payload_sizes": (topic_reports.payload_size_profile, topic_reports.PAYLOAD_SIZES_SQL),
    "resume_positions": (offsets.resume_positions, offsets.RESUME_POSITIONS_SQL),
    "group_lag": (offsets.consumer_group_lag, offsets.GROUP_LAG_SQL),
    "remaining_documents": (store.apply_deletions_to_store, store.REMAINING_DOCUMENTS_SQL),
    "stamp_text": (outbox.stamp_articles, outbox.STAMP_TEXT_SQL),
    "duplicate_submissions": (outbox.outbox_duplicate_submissions, outbox.DUPLICATE_SUBMISSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = JOBS[name]
    root = f"{data_dir}/{folder}"
    got = rows_of(job(spark, root))
    want = duckdb_rows(sql, root, TABLES)
    assert got == want, diff(got, want)
