"""Name keys, surrogate keys and parsers on small hand-built rows, odd values included."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from filingscope.functions.keys import activity_key, client_name_surrogate, name_key
from filingscope.functions.parse import amount_decimal, integer_id, iso_date, number, wall_clock


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_name_keys(spark):
    cases = {
        "Acme Corp.": "acme", "Acme Corporation": "acme", "The Smith Group, LLC": "the smith group",
        "O'Brien & Associates (2024)": "o brien associates", "ABC CORP INC": "abc",
        "Acme (US) Widgets, Inc.": "acme widgets", "A (b (c) d) LLC": "a d", "Acme L.L.C.": "acme l l c",
        "Société Générale, N.A.": "société générale n a", "Co., Inc.": "", "": "", None: "",
        "  Tabs\tand spaces  Ltd ": "tabs and spaces", "Holdings Co": "holdings",
    }
    got = one_column(spark, list(cases), name_key)
    assert got == list(cases.values())


def test_name_key_without_suffix_dropping(spark):
    assert one_column(spark, ["Acme Corp."], lambda c: name_key(c, strip_suffixes=False)) == ["acme corp"]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("f-1", 0), ("f-1", 1)], "u string, p int")
    ids = [r[0] for r in df.select(activity_key(F.col("u"), F.col("p"))).collect()]
    assert ids == [6666230199837015559, 3730454185584049421]
    names = one_column(spark, ["Acme Corp.", "Inc."], client_name_surrogate)
    assert names == [-2345409444296455967, -5105366314437503775]


def test_integer_ids(spark):
    values = ["12", " 7 ", "-3", "New", "+5", "1.5", "", None, "99999999999999999999", "--5", "１２"]
    assert one_column(spark, values, integer_id) == [12, 7, -3, None, None, None, None, None, None, None, None]


def test_wall_clock(spark):
    values = ["2024-01-10T12:00:00-05:00", "2024-01-10 12:00:00", "2024-01-10T12:00:00.5Z",
              "2024-01-10T12:00:00.123456789+04:00", "2024-13-10T12:00:00", "2024-01-10", "junk", None,
              "2024-01-10T12:00:00Z\n"]
    got = one_column(spark, values, wall_clock)
    assert got == [datetime.datetime(2024, 1, 10, 12), datetime.datetime(2024, 1, 10, 12),
                   datetime.datetime(2024, 1, 10, 12, 0, 0, 500000),
                   datetime.datetime(2024, 1, 10, 12, 0, 0, 123456), None, None, None, None, None]


def test_numbers_and_dates(spark):
    assert one_column(spark, ["12340.00", " 12340 ", "12340.0", "0.00", "", "abc", None, "1.005"], amount_decimal) == [
        Decimal("12340.00"), Decimal("12340.00"), Decimal("12340.00"), Decimal("0.00"), None, None, None, Decimal("1.01")]
    assert one_column(spark, ["1000.5", "", "NaN", "x"], number) == [1000.5, None, None, None]
    assert one_column(spark, ["2024-02-29", "2023-02-29", "2024-2-1", None], iso_date) == [
        datetime.date(2024, 2, 29), None, None, None]
