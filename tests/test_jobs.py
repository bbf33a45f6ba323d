"""Loading and publishing jobs on small folders of landed tables made up for the tests."""

import datetime as dt

import pytest
from builders import activity, arrival

from filingscope import schemas
from filingscope.operators.flatten import build_store
from filingscope.operators.topics import load_dictionary
from filingscope.plans import ingest, publish
from filingscope.sources.landed import read_arrivals, read_progress
from filingscope.sources.store import read_store


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    arrivals = [
        arrival(1, 1, 0, "f-1", posted=None, activities=[activity()]),
        arrival(1, 1, 1, None, client=("999", "Only in quarantine", "NY"), registrant=(99, "1", "Lost")),
    ]
    page = lambda run, year: (run, 1, "backfill", year, None, 2 if run == 1 else 0, None, 2 if run == 1 else 0, dt.datetime(2024, 1, run))
    spark.createDataFrame(arrivals, schemas.ARRIVAL).write.parquet(f"{path}/filing_arrivals.parquet")
    spark.createDataFrame([page(1, 2023), page(2, 1999)], "run_no long, page_no int, run_kind string, filing_year int, since_param string, total_count long, next_url string, n_results int, fetched_at timestamp").write.parquet(f"{path}/page_log.parquet")
    spark.createDataFrame([("other", "kept")], "key string, value string").write.parquet(f"{path}/ingest_progress.parquet")
    return path


def test_quarantined_rows_leave_no_trace_and_empty_years_are_done(spark, folder, monkeypatch, tmp_path):
    monkeypatch.setattr(ingest, "new_work_dir", lambda _, job: str(tmp_path / job))
    assert [r.filing_uuid for r in ingest.ingest_backfill(spark, folder).collect()] == ["f-1"]
    store = read_store(spark, str(tmp_path / "backfill" / "store-1"))
    assert [r.client_id for r in store.clients.collect()] == [100]
    assert [r.registrant_id for r in store.registrants.collect()] == [1]
    state = {r.key: r.value for r in spark.read.parquet(str(tmp_path / "backfill" / "ingest_progress")).collect()}
    assert state["backfill_done_1999"] == "1" and state["other"] == "kept"


def test_published_slices_match_without_posting_times(spark, folder, tmp_path):
    words = load_dictionary(spark.createDataFrame([("t", "T", ["lumber"], None, None)], schemas.TOPIC_DICTIONARY))
    manifest = publish.publish(build_store(read_arrivals(spark, folder)), words, read_progress(spark, folder), str(tmp_path / "out")).first()
    assert manifest.row_counts.filings == 1 and manifest.min_dt_posted is None
    assert all(r.matches for r in publish.check_published(spark, str(tmp_path / "out")).collect())
