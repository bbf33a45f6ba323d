"""Landed JSON page envelopes read back into arrival rows, in arrival order."""

import json
import os
import tempfile

from builders import activity, arrival, frame
from filingscope.operators.flatten import build_store, validate_arrivals
from filingscope.sources.landed import landed_filings, read_filing_pages


def test_pages_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="filingscope-pages-")
    pages = {
        (1, 1): [arrival(1, 1, 0, "f-1", activities=[activity(), activity("TAX", "tariffs")]),
                 arrival(1, 1, 1, "f-2", client=None, activities=None)],
        (1, 2): [arrival(1, 2, 0, "f-1", income="5.00", activities=[])],
        (2, 1): [arrival(2, 1, 0, "f-3", registrant=None)],
    }
    for (run, page), filings in pages.items():
        os.makedirs(os.path.join(folder, f"run={run}"), exist_ok=True)
        body = {"count": 4, "next": None,
                "results": [{k: v for k, v in f.items() if k not in ("run_no", "page_no", "position")} | {"unread": 1}
                            for f in filings]}
        with open(os.path.join(folder, f"run={run}", f"page-{page}.json"), "w") as fh:
            json.dump(body, fh, indent=2)
    rows = read_filing_pages(spark, os.path.join(folder, "run=*", "page-*.json"))
    got = sorted((r.run_no, r.page_no, r.position, r.filing_uuid) for r in rows.collect())
    assert got == [(1, 1, 0, "f-1"), (1, 1, 1, "f-2"), (1, 2, 0, "f-1"), (2, 1, 0, "f-3")]
    store = build_store(rows)
    f1 = store.filings.filter("filing_uuid = 'f-1'").first()
    assert f1.income == 5.0 and store.activities.filter("filing_uuid = 'f-1'").count() == 0
    assert store.filings.filter("filing_uuid = 'f-2'").first().client_id is None


def test_telling_landed_rows_apart_does_not_shuffle_them_whole(spark):
    rows = [arrival(1, 1, 0, "f-1", activities=[activity()])] * 2 + [arrival(1, 1, 0, "f-1", activities=[activity(text="other")]), arrival(1, 1, 1, " ")]
    arrivals = frame(spark, rows)
    assert sorted(r.position for r in landed_filings(arrivals).collect()) == [0, 0, 1]
    assert [r.rule for r in validate_arrivals(arrivals).collect()] == ["missing_uuid"]
    for result in (landed_filings(arrivals), validate_arrivals(arrivals)):
        # Nested rows can only be grouped by sorting them.
        assert "SortAggregate" not in result._jdf.queryExecution().executedPlan().toString()
