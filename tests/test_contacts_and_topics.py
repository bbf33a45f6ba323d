"""Reports against rows written by hand. All organizations, people and texts are made up for the tests."""

import datetime as dt

import pytest
from builders import activity, arrival

from filingscope import schemas
from filingscope.operators import contacts, reports, terms
from filingscope.operators.flatten import build_store
from filingscope.operators.topics import load_dictionary
from filingscope.plans import publish
from filingscope.plans import reports as jobs

SLICE = "activity_id long, filing_uuid string, filing_year int, client_id long, client_name string, description string, topics array<string>"


def progress(spark, *years):
    return spark.createDataFrame([(f"backfill_done_{y}", "1") for y in years], schemas.PROGRESS)


def topic_table(spark, *keys):
    return spark.createDataFrame([(k, k, [k], None, None) for k in keys], schemas.TOPIC_DICTIONARY)


@pytest.fixture(scope="module")
def slice_rows(spark):
    rows = [
        (1, "a", 2020, 1, "Acme Inc.", "tax", ["tax"]), (2, "a", 2020, 1, "Acme Inc.", "tax again", ["tax"]), (3, "b", 2021, 2, "ACME", "x", ["tax", "ports"]),
        (4, "c", 2020, 3, "Beta", "x", ["tax"]), (5, "d", 2021, 4, "Gamma", "x", ["tax"]), (6, "e", 2021, None, None, "x", ["tax"]),
        (7, "f", 2023, 4, "Gamma", "x", ["tax"]), (8, "g", None, 4, "Gamma", "x", ["tax"]), (9, "h", 2021, 5, "Delta", "x", []),
    ]
    return spark.createDataFrame(rows, SLICE)


def test_topic_turnover(spark, slice_rows):
    got = {tuple(r) for r in reports.topic_client_turnover(slice_rows, progress(spark, 2020, 2021, 2022, 2024), topic_table(spark, "tax", "none")).collect()}
    # topic, year, organizations, stayed, gained, dropped
    assert got == {
        ("tax", 2020, 2, None, None, None), ("tax", 2021, 2, 1, 1, 1), ("tax", 2022, 0, 0, 0, 2), ("tax", 2024, 0, None, None, None),
        ("none", 2020, 0, None, None, None), ("none", 2021, 0, 0, 0, 0), ("none", 2022, 0, 0, 0, 0), ("none", 2024, 0, None, None, None)}


def test_topic_overview(spark, slice_rows):
    words = topic_table(spark, "tax", "ports", "none")
    assert {tuple(r) for r in reports.topic_overview(slice_rows, words, [2020, 2021]).collect()} == {
        ("tax", 7, 3, 2021, 3, 2, "gamma", 3), ("ports", 1, 1, 2021, 1, 0, "acme", 1), ("none", 0, 0, 2021, 0, 0, None, None)}
    got = {r.topic_key: tuple(r)[3:] for r in reports.topic_overview(slice_rows, words, [2021]).collect()}
    assert got["tax"] == (2021, 3, None, "gamma", 3)
    assert reports.topic_overview(slice_rows, words, []).where("topic_key = 'tax'").first().latest_filings is None


def test_topic_trend_by_state(spark, slice_rows):
    filings = spark.createDataFrame([("a", "NY"), ("b", None), ("c", "NY"), ("d", "TX"), ("e", None), ("f", "TX"), ("g", "TX"), ("h", "")], "filing_uuid string, client_state string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.topic_trend_by_client_state(slice_rows, filings, progress(spark, 2020, 2021), topic_table(spark, "tax"), 2020, 2022).collect()}
    assert len(got) == 3 * 4
    assert got["tax", 2020, "NY"] == (3, 2, 2) and got["tax", 2021, None] == (2, 2, 1) and got["tax", 2021, ""] == (0, 0, 0)
    assert all(got["tax", 2022, state] == (None, None, None) for state in ("NY", "TX", "", None))


def test_bill_mentions(spark):
    texts = ["H.R. 0042, HR42 and S.\n7", "U.S. 50, HR 12b, éHR 9, O'S. 3, hr 5, H.R. 123456", None, "(S. 7) s. 8 HR\t1_"]
    rows = [(i, f"f{i}", 2023 + i % 2, 1, ["Acme Inc", "ACME", None, None][i], t, []) for i, t in enumerate(texts)] + [(9, "f9", None, 1, "x", "S. 1", [])]
    got = {tuple(r) for r in contacts.bill_mentions(spark.createDataFrame(rows, SLICE)).collect()}
    assert got == {(118, "H.R. 42", 1, 1, 1), (118, "S. 7", 2, 2, 1)}


def test_former_officials_count_on_all_their_activities(spark):
    bodies = [(1, "Senate"), (1, "Senate"), (2, "Senate"), (3, "Senate"), (3, "House"), (4, "Treasury"), (4, None)]
    people = [(1, 7, " n/a "), (1, 8, "Chief of staff"), (2, 8, None), (2, 8, None), (2, 9, "Counsel"), (3, 7, ""), (5, 9, None)]
    got = {tuple(r) for r in contacts.former_official_contacts(
        spark.createDataFrame(bodies, "activity_id long, entity_name string"),
        spark.createDataFrame(people, "activity_id long, lobbyist_id long, covered_position string")).collect()}
    assert got == {("Senate", 3, 2, 2, 2 / 3), ("House", 1, 0, 0, 0.0), ("Treasury", 1, 0, 0, 0.0)}


def test_reporting_gaps(spark):
    def report(client, year, quarter, kind="Q1", ended=None):
        return (1, client, year, ["first", "second", "third", "fourth"][quarter - 1] + "_quarter", kind, ended)
    end = dt.date(2020, 3, 1)
    rows = [report(1, 2019, 3), report(1, 2019, 3), report(1, 2020, 2), report(1, 2020, 3, None), report(1, 2021, 1, "4A"),  # two gaps, one across the year's end
            report(2, 2020, 1, "Q1T", end), report(2, 2020, 1), report(2, 2021, 1),  # ended, then began anew
            report(3, 2020, 1), report(3, 2020, 2, "RR"), report(3, 2020, 3),  # a registration is no report
            report(4, 2007, 1), report(4, 2008, 2), (1, 4, 2009, "year_end", "YY", None), (None, 4, 2010, "first_quarter", "Q1", None)]
    filings = spark.createDataFrame(rows, "registrant_id long, client_id long, filing_year int, filing_period string, filing_type string, termination_date date")
    coverage = spark.createDataFrame([([2020, 2021],)], "years_covered array<int>")
    assert {tuple(r) for r in contacts.reporting_gaps(filings, coverage).collect()} == {
        (1, 1, 2019, 4, 2020, 1, 2, False), (1, 1, 2020, 4, 2020, 4, 1, True), (1, 3, 2020, 2, 2020, 2, 1, True)}


def test_reports_of_a_published_folder_read_nothing_else(spark, tmp_path):
    """The landed tables are gone; reports still give what the store gives."""
    arrivals = [arrival(1, 1, i, f"f-{i}", year=2020 + i % 3, client=(str(i % 4), f"Org {i % 4}", "NY"), activities=[activity("TAX", "semiconductor fabs and drugs")]) for i in range(9)]
    words = spark.createDataFrame([("semiconductors", "Chips", ["fabs"], None, None), ("drug_costs", "Drugs", ["drugs"], None, ["semiconductor"])], schemas.TOPIC_DICTIONARY)
    store = build_store(spark.createDataFrame(arrivals, schemas.ARRIVAL))
    out = str(tmp_path / "published")
    publish.publish(store, load_dictionary(words), progress(spark, 2020, 2021), out)
    trend = {tuple(r)[:2]: r.filings for r in jobs.topic_trend(spark, out).where("filing_year BETWEEN 2020 AND 2022 AND filing_period = 'fourth_quarter'").collect()}
    assert trend == {(2020, "fourth_quarter"): 3, (2021, "fourth_quarter"): 3, (2022, "fourth_quarter"): None}
    assert [r.filings for r in jobs.topic_clients(spark, out).collect()] == [3, 2, 2, 2]
    assert jobs.topic_drilldown(spark, out).count() == 3 and jobs.topic_trend_yearly(spark, out).where("filings = 3").count() == 4
    assert publish.topic_overview(spark, out).first().top_name_key == "org 0"
    assert all(r.matches for r in publish.check_published(spark, out).collect())


def test_clients_that_follow_a_lobbyist(spark):
    rows = [
        (1, "Acme Inc.", 10, 2019), (2, "ACME", 10, 2021), (3, "Acme", 11, 2020), (4, "Acme", 12, 2020),  # lobbyist 7 is at 10 and 12, then at 11
        (5, "Acme", 13, 2021), (6, "Acme", 13, 2022),  # 7 comes to firm 13 a year after it was hired
        (7, "Beta", 11, 2019), (8, "Beta", 11, None), (9, None, 14, 2022), (10, "Acme", None, 2022), (11, "Acme", 14, 2022),
    ]
    slice_rows = spark.createDataFrame(rows, "activity_id long, client_name string, registrant_id long, filing_year int")
    people = [(1, 7), (1, 7), (3, 7), (4, 7), (5, 8), (6, 7), (7, 7), (9, 7), (10, 7), (11, 7), (11, None)]
    got = contacts.clients_following_lobbyists(slice_rows, spark.createDataFrame(people, "activity_id long, lobbyist_id long"))
    # lobbyist, organization, hired firm and year, the firm before and its last year
    assert {tuple(r) for r in got.collect()} == {(7, "acme", 11, 2020, 10, 2021), (7, "acme", 12, 2020, 10, 2021), (7, "acme", 14, 2022, 11, 2020)}


def test_emerging_terms(spark):
    rows = [
        (2020, "Acme", "Tax"), (2020, "Beta", "tax"), (2021, "Acme Inc.", "TAX a chip"), (2021, "ACME", "chip, chip"), (2021, "Beta", "tax"),
        (2021, None, "lost"), (2021, "Beta", None), (None, "Beta", "lost"), (2023, "Beta", "new"),
    ]
    slice_rows = spark.createDataFrame(rows, "filing_year int, client_name string, description string")
    words = spark.createDataFrame([("chips", "", [" Chip", "chip"], None, None), ("all", "", ["chip", None], None, None)], schemas.TOPIC_DICTIONARY)
    got = [tuple(r) for r in terms.emerging_terms(slice_rows, progress(spark, 2021, 2022, 2023), words).orderBy("filing_year", "rank").collect()]
    # One of two organizations against none of two: 0.5 / sqrt(0.25 * 0.75 * 1). Everyone used "tax" in both years.
    assert got == [(2021, i + 1, term, 1, 0, 1.154701, topics) for i, (term, topics) in enumerate(
        [("chip", ["all", "chips"]), ("chip chip", []), ("tax chip", [])])]


def test_terms_are_not_shuffled_to_count_an_organization_once(spark):
    """A text has many more terms than words."""
    rows = spark.createDataFrame([(2021, "Acme", "lumber tariff"), (2022, "Acme", "visa lottery")], "filing_year int, client_name string, description string")
    words = spark.createDataFrame([], "topic_key string, keywords array<string>")
    found = terms.emerging_terms(rows, progress(spark, 2021, 2022), words)
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "name_key" in line and "term" in line]
