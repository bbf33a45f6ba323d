"""Jobs compared with their reference SQL (DuckDB) on the small and the odd landed tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from filingscope.plans import graphs, ingest, reports, slices, streams, tables, topics
from filingscope.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "extract_filings": tables.extract_filings,
    "extract_activities": tables.extract_activities,
    "extract_activity_entities": tables.extract_activity_entities,
    "extract_activity_lobbyists": tables.extract_activity_lobbyists,
    "extract_lobbyists": tables.extract_lobbyists,
    "extract_registrants": tables.extract_registrants,
    "extract_clients": tables.extract_clients,
    "client_name_keys": tables.client_name_keys,
    "resolve_client_ids": tables.resolve_client_ids,
    "read_landed_filings": tables.read_landed_filings,
    "filing_issue_codes": slices.filing_issue_codes,
    "filing_entities": slices.filing_entities,
    "org_first_seen": slices.org_first_seen,
    "flag_first_time": slices.flag_first_time,
    "year_coverage": reports.year_coverage,
    "match_keywords": topics.match_keywords,
    "search_activities": topics.search_activities,
    "resume_backfill_plan": ingest.resume_backfill_plan,
    "record_backfill_progress": ingest.record_backfill_progress,
    "validate_arrivals": ingest.validate_arrivals,
    "page_log_audit": ingest.page_log_audit,
    "tag_topics": topics.tag_topics,
    "topic_counts": topics.topic_counts,
    "activity_topic_lists": topics.activity_topic_lists,
    "mask_phrases": topics.mask_phrases,
    "untagged_activity_codes": topics.untagged_activity_codes,
    "topic_trend": reports.topic_trend,
    "filings_slice": slices.filings_slice,
    "activities_slice": slices.activities_slice,
    "topic_clients": reports.topic_clients,
    "browse_filings": reports.browse_filings,
    "search_trend": reports.search_trend,
    "reported_amounts_by_client_year": reports.reported_amounts_by_client_year,
    "orgs_with_several_firms": reports.orgs_with_several_firms,
    "issue_code_trend": reports.issue_code_trend,
    "new_orgs_by_year": reports.new_orgs_by_year,
    "topic_cooccurrence": topics.topic_cooccurrence,
    "entity_topic_year": reports.entity_topic_year,
    "registrant_portfolio": reports.registrant_portfolio,
    "topic_trend_yearly": reports.topic_trend_yearly,
    "topic_lobbyists": reports.topic_lobbyists,
    "stale_client_surrogates": graphs.stale_client_surrogates,
    "registrant_house_id_conflicts": graphs.registrant_house_id_conflicts,
    "upsert_filings": ingest.upsert_filings,
    "upsert_registrants": ingest.upsert_registrants,
    "stream_ingest_filings": streams.stream_ingest_filings,
    "stream_topic_counts": streams.stream_topic_counts,
    "stream_first_seen": streams.stream_first_seen,
    "upsert_clients": ingest.upsert_clients,
    "upsert_lobbyists": ingest.upsert_lobbyists,
    "ingest_since": ingest.ingest_since,
    "ingest_backfill": ingest.ingest_backfill,
    "client_change_history": graphs.client_change_history,
    "latest_filing_versions": tables.latest_filing_versions,
    "topic_drilldown": reports.topic_drilldown,
    "retag_after_dictionary_change": topics.retag_after_dictionary_change,
    "topic_keyword_hits": topics.topic_keyword_hits,
    "clients_following_lobbyists": reports.clients_following_lobbyists,
    "emerging_terms": reports.emerging_terms,
}
TABLES = ("filing_arrivals", "page_log", "ingest_progress", "topic_dictionary")


def norm(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return str(v)


def canon(rows):
    return sorted(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.sql(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, folder).collect()]
    assert len(got) == len(expected)
    assert canon(got) == canon(expected)
    assert got, "empty result proves nothing"
