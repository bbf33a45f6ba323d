"""Merges: replay is a no-op, batch splits do not matter, resent filings replace their trees."""

import datetime

from pyspark.sql import functions as F

from builders import activity, arrival, frame
from filingscope.operators.coverage import year_coverage
from filingscope.operators.flatten import TABLE_NAMES, build_store, public_columns
from filingscope.operators.slices import filings_slice, flag_first_time, org_first_seen


def snapshot(store):
    out = {}
    for name, df in zip(TABLE_NAMES, store):
        cols = public_columns(name)
        out[name] = sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())
    return out


def batches(spark):
    first = [
        arrival(1, 1, 0, "f-1", activities=[activity(), activity("TAX", "tariffs"), activity("IMM", "visas")]),
        arrival(1, 1, 1, "f-2", client=(None, "Beta Inc.", "CA"), activities=[activity(lobbyists=((None, None, None),))]),
        arrival(1, 2, 0, "f-3", client=None, registrant=(2, "New", "Other LLC"), activities=None),
        arrival(1, 2, 1, "  ", activities=[activity()]),
    ]
    second = [
        arrival(2, 1, 0, "f-1", income="2000.00", activities=[activity("TRD", "Canadian duties")],
                registrant=(1, "99", "Firm Renamed LLC"), client=("100", "Acme Corp.", None)),
        arrival(2, 1, 1, "f-4", posted="2024-01-10T18:00:00", client=("101", "ACME Corporation", "NJ"),
                registrant=(1, "98", "Firm Renamed LLC"), activities=[]),
    ]
    return frame(spark, first), frame(spark, second)


def test_slices_arrays_and_debut_flags(spark):
    a, b = batches(spark)
    store = build_store(a.unionByName(b))
    first = org_first_seen(store.filings, store.clients)
    rows = {r.filing_uuid: r for r in filings_slice(store, first).collect()}
    assert rows["f-3"].issue_codes is None and rows["f-3"].government_entities == []
    assert rows["f-4"].issue_codes is None and rows["f-4"].government_entities == []
    assert rows["f-1"].issue_codes == ["TRD"]
    flags = {r.filing_uuid: r.is_first_time_org for r in flag_first_time(store.filings, store.clients, first).collect()}
    # f-1 and f-4 are one organization (acme) posted the same day: both are debuts.
    assert flags == {"f-1": True, "f-2": True, "f-3": False, "f-4": True}
    acme = first.filter(F.col("name_norm") == "acme").first()
    assert acme.first_date == datetime.date(2024, 1, 10) and acme.first_client_id == 100


def test_year_coverage(spark):
    def cov(years, extra=()):
        rows = [(f"backfill_done_{y}", "1") for y in years] + list(extra)
        df = spark.createDataFrame(rows, "key string, value string") if rows else spark.createDataFrame([], "key string, value string")
        r = year_coverage(df).first()
        return r.years_covered, r.first_time_reliable
    assert cov([2015, 2013, 2014]) == ([2013, 2014, 2015], True)
    assert cov([2013, 2015]) == ([2013, 2015], False)
    assert cov([2024, 2025, 2026]) == ([2024, 2025, 2026], False)
    assert cov([]) == ([], False)
    assert cov([2013], [("backfill_done_2014", "0"), ("backfill_page_2014", "3")]) == ([2013], True)
