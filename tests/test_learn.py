"""The issue-code classifier over a few activities. All descriptions are made up for the tests."""

from filingscope.operators.learn import issue_code_classifier


def test_every_activity_without_a_usable_code_is_scored(spark):
    train = [(i, 2020, *(("TAX", "income tax credit") if i % 2 else (" trd", "lumber trade tariff"))) for i in range(20)]
    test = [(20, 2023, "TAX", "tax credit"), (21, 2023, "ZZZ", "lumber tariff"), (22, 2023, "TAX", " ")]
    unusable = [(30, 2020, None, "tax credit"), (31, 2023, " ", "lumber tariff"), (32, 2023, "AB", "income tax"), (33, 2020, "TAX1", "trade tariff"),
                (34, 2023, None, None), (35, 2020, "", " "), (36, None, None, "tax credit")]
    activities = spark.createDataFrame(train + test + unusable, "activity_id long, filing_year int, general_issue_code string, description string")
    predictions, filled = issue_code_classifier(activities)
    assert {tuple(r) for r in predictions.collect()} == {(20, "TAX", "TAX"), (21, "ZZZ", "TRD")}
    got = {r.activity_id: r.predicted for r in filled.collect()}
    assert {i: got.pop(i) for i in (30, 31, 32, 33, 36)} == {30: "TAX", 31: "TRD", 32: "TAX", 33: "TRD", 36: "TAX"}
    assert set(got) == {34, 35} and set(got.values()) <= {"TAX", "TRD"}


def test_training_reads_the_activities_once(spark, tmp_path):
    rows = [(i, 2020 + i % 2 * 5, *(("TAX", "income tax") if i % 3 else ("TRD", "lumber tariff"))) for i in range(30)]
    spark.createDataFrame(rows, "activity_id long, filing_year int, general_issue_code string, description string").write.parquet(str(tmp_path / "a"))
    predictions, _ = issue_code_classifier(spark.read.parquet(str(tmp_path / "a")))
    assert "FileScan" not in predictions._jdf.queryExecution().executedPlan().toString()
