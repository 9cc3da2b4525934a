"""Ingestion reports against their reference SQL over the sf0.01 tables."""

import pytest

from textsentiment.plans import ingestion as i
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (i.extract_search_payload_texts, i.EXTRACT_SEARCH_PAYLOAD_TEXTS_SQL),
    (i.extract_thread_payload_texts, i.EXTRACT_THREAD_PAYLOAD_TEXTS_SQL),
    (i.ingest_search_comments, i.INGEST_SEARCH_COMMENTS_SQL),
    (i.ingest_thread_comments, i.INGEST_THREAD_COMMENTS_SQL),
    (i.ingest_all_platforms, i.INGEST_ALL_PLATFORMS_SQL),
    (i.validate_payloads, i.VALIDATE_PAYLOADS_SQL),
    (i.response_next_tokens, i.RESPONSE_NEXT_TOKENS_SQL),
    (i.export_comments_csv, i.EXPORT_COMMENTS_CSV_SQL),
    (i.request_fetch_summary, i.REQUEST_FETCH_SUMMARY_SQL),
    (i.export_comments_by_request, i.EXPORT_COMMENTS_BY_REQUEST_SQL),
]


@pytest.mark.parametrize("query, reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, reference):
    assert_same(query(spark, tables_dir), tables_dir, reference)


def test_export_by_request_numbers_each_request_without_gaps(spark, tables_dir):
    rows = i.export_comments_by_request(spark, tables_dir).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    for rid, group in by_request.items():
        assert sorted(r["index"] for r in group) == list(range(len(group)))
    _, expected = duckdb_rows(tables_dir, "SELECT count(*) FROM (" + i.INGEST_ALL_PLATFORMS_SQL
                              + ") WHERE request_id IN (SELECT request_id FROM fetch_requests)")
    assert len(rows) == expected[0][0]


def test_length_quantiles_within_rank_tolerance(spark, tables_dir):
    out = {r["platform"]: r for r in i.comment_length_quantiles(spark, tables_dir).collect()}
    _, rows = duckdb_rows(tables_dir, "SELECT source, length(text) FROM ("
                          + i.INGEST_ALL_PLATFORMS_SQL + ")")
    for platform in ("search", "threads"):
        lengths = sorted(n for s, n in rows if s == platform)
        n = len(lengths)
        assert out[platform]["n_comments"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = out[platform][name]
            ranks = [k for k, v in enumerate(lengths, 1) if v == value]
            assert ranks, (platform, name, value)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
