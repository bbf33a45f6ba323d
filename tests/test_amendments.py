"""Links between amendments and originals, and totals over latest versions. All filings are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from filingscope.operators.amendments import amendment_matching, amendment_totals

COLUMNS = "filing_uuid string, filing_type string, dt_posted timestamp_ntz, registrant_id long, client_name string, filing_year int, filing_period string, income double, expenses double"


def filings(spark):
    day = lambda d: datetime(2024, 1, d)
    q = (1, "Acme Inc", 2023, "fourth_quarter")
    return spark.createDataFrame([
        ("a", "Q4", day(1), *q, 100.0, None), ("b", "4A", day(1), *q, 70.25, None), ("c", "4AT", day(5), *q, None, 5.0),
        ("d", "1A", day(3), 1, "ACME", 2023, "first_quarter", 10.1, None), ("e", "Q1", day(4), 1, "Acme", 2023, "first_quarter", 20.2, None),
        ("f", "RR", day(2), *q, None, None), ("g", "4A", None, *q, 1.0, None), ("h", "Q4", day(1), 1, None, 2023, "fourth_quarter", 9.0, None),
    ], COLUMNS)


def test_each_amendment_gets_an_earlier_original_or_none(spark):
    got = {r.amendment_uuid: (r.original_uuid, r.is_latest_version) for r in amendment_matching(filings(spark)).collect()}
    assert got == {"b": ("a", False), "c": ("a", True), "d": (None, False), "g": (None, True)}


def test_totals_count_latest_versions_once(spark):
    assert [tuple(r) for r in amendment_totals(filings(spark)).collect()] == [("acme", 2023, 5, 2, Decimal("31.30"), Decimal("5.00"))]
