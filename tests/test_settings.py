"""The run settings table: checks, the rule sweep, and running every run."""

from __future__ import annotations

import os

import pytest

from tidyflow.operators import records
from tidyflow.operators.rules import Rules, parse_rule_number
from tidyflow.plans import settings
from tidyflow.sources import SourceSpec

from row_sets import multiset, tables

RUNS = (
    "run_id bigint, source_format string, min_age string, min_salary string, salary_low string, "
    "salary_medium string, detail_format string, detail_mode string, detail_partitions array<string>, "
    "dept_summary_format string, dept_summary_mode string, band_summary_format string, band_summary_mode string"
)


def run(run_id, source="csv", min_age="18", min_salary="1000", low="50000", medium="100000",
        detail="parquet", detail_mode="overwrite", parts=None, dept="parquet", dept_mode="overwrite",
        band="csv", band_mode="overwrite"):
    return (run_id, source, min_age, min_salary, low, medium, detail, detail_mode, parts, dept, dept_mode, band, band_mode)


SETTINGS = [
    run(1),
    run(2, source="JSON", min_age=" 25 ", low="60000.5", medium="120000", detail_mode="Append"),
    run(3, source=" parquet"),
    run(4, source="Parquet", dept="orc"),
    run(5, band_mode="merge"),
    run(6, min_age="18.5", min_salary="1e3"),
    run(7, min_salary="1,000"),
    run(8, low="${SALARY_LOW_THRESHOLD}"),
    run(9, low="120000", medium="30000"),
    run(10, source=None, min_age="adult"),
    run(11, medium=None),
    run(12, band="", detail_mode="default"),
    run(13, source="PARQUET", low="50000", medium="50000", detail_mode="errorifexists", band_mode="error"),
]

EXPECTED = {
    1: None, 2: None, 3: "source_format", 4: "dept_summary_format", 5: "band_summary_mode",
    6: "min_salary", 7: "min_salary", 8: "salary_low", 9: "salary_cuts", 10: "source_format",
    11: "salary_medium", 12: "band_summary_format", 13: None,
}


def test_check_names_the_first_bad_setting(spark):
    checked = settings.check_run_settings(spark.createDataFrame(SETTINGS, RUNS)).collect()
    assert {r.run_id: r.first_failure for r in checked} == EXPECTED
    assert all(r.accepted == (r.first_failure is None) for r in checked)


def test_rule_numbers():
    assert parse_rule_number(" 25 ") == 25 and parse_rule_number("60000.5") == 60000.5
    for bad in ["1e3", "1,000", "adult", "${MIN_AGE}", None, "", "\t18"]:
        assert parse_rule_number(bad) is None
    assert settings.rules_of(dict(zip(settings.RULE_SETTINGS, ["18.5", "0", "-1", "2"]))) == Rules(18.5, 0, -1, 2)


def test_rule_sweep_matches_one_transform_per_run(spark):
    runs = spark.createDataFrame(SETTINGS + [run(14, min_age="-1", min_salary="0", low="40000", medium="150000")], RUNS)
    employees = spark.read.parquet(f"{tables('sf0.001')}/employees.parquet")
    got = settings.rule_sweep_counts(runs, employees).collect()
    expected = []
    for row in settings.accepted_runs(runs).collect():
        valid = records.transform_records(employees, settings.rules_of(row))
        bands = {r.salary_category: r["count"] for r in valid.groupBy("salary_category").count().collect()}
        expected.append((row.run_id, valid.count(), bands.get("Low", 0), bands.get("Medium", 0), bands.get("High", 0)))
    assert multiset(got) == multiset(expected)
    assert len(got) == 4


def test_rule_sweep_of_many_rule_sets_counts_nan_and_missing_pay(spark):
    runs = spark.createDataFrame([run(i, min_age=str(i)) for i in range(100)], RUNS)
    rows = [(f"n{i}", i, "a@b", pay) for i in range(0, 100, 7) for pay in ("2000", "60000", "NaN", None)]
    employees = spark.createDataFrame(rows, "name string, age int, email string, salary string").selectExpr(
        "*", "'D' as department", "'' as hire_date"
    )
    got = {r.run_id: tuple(r)[1:] for r in settings.rule_sweep_counts(runs, employees).collect()}
    for i in range(100):
        old_enough = sum(age >= i for age in range(0, 100, 7))
        assert got[i] == (3 * old_enough, old_enough, old_enough, old_enough)


def test_number_with_a_line_break_is_refused(spark):
    runs = spark.createDataFrame([run(1, min_age="18\n"), run(2)], RUNS)
    checked = {r.run_id: r.accepted for r in settings.check_run_settings(runs).collect()}
    assert checked == {1: False, 2: True}


def test_source_rows_by_format_reads_only_accepted_formats(spark, scratch):
    path = f"{scratch}/employees"
    spark.read.parquet(f"{tables('sf0.001')}/employees.parquet").write.parquet(path)
    runs = spark.createDataFrame([run(1, source="Parquet"), run(2, source="xml"), run(3, source=None)], RUNS)
    sources = {"parquet": SourceSpec(path, "parquet")}
    got = {r.run_id: (r.resolved_format, r.rows_read) for r in settings.source_rows_by_format(runs, sources).collect()}
    assert got == {1: ("parquet", 1900), 2: (None, None), 3: (None, None)}


def test_run_all_runs_accepted_rows_and_reports_the_rest(spark, scratch):
    path = f"{scratch}/employees"
    spark.read.parquet(f"{tables('sf0.001')}/employees.parquet").write.parquet(path)
    runs = spark.createDataFrame(
        [run(1, source="parquet", parts=["Department"]), run(2, source="parquet", dept="json", band="JSON"), run(3, source="xml")],
        RUNS,
    )
    report = {r.run_id: r for r in settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/runs").collect()}
    assert report[3].status == "rejected" and report[3].first_failure == "source_format"
    for run_id in (1, 2):
        assert report[run_id].status == "succeeded" and report[run_id].rows_read == 1900
    valid = records.transform_records(spark.read.parquet(path)).count()
    assert report[1].rows_valid == valid
    assert any(p.startswith("department=") for p in os.listdir(f"{scratch}/runs/run-1/transformed_employees"))


def test_job_of_needs_numbers():
    with pytest.raises(ValueError):
        settings.rules_of(dict(zip(settings.RULE_SETTINGS, ["adult", "0", "1", "2"])))


def test_run_all_reports_a_failed_run_and_goes_on(spark, scratch):
    path = f"{scratch}/employees"
    spark.read.parquet(f"{tables('sf0.001')}/employees.parquet").write.parquet(path)
    runs = spark.createDataFrame([run(1, source="parquet", parts=["office"]), run(2, source="parquet")], RUNS)
    report = {r.run_id: r for r in settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/runs").collect()}
    assert report[1].status == "failed" and "office" in report[1].error
    assert report[2].status == "succeeded"


def test_run_all_in_parallel_reports_the_same(spark, scratch):
    path = f"{scratch}/employees"
    spark.read.parquet(f"{tables('sf0.001')}/employees.parquet").write.parquet(path)
    runs = spark.createDataFrame([run(i, source="parquet", min_age=str(16 + i)) for i in range(4)] + [run(9, source="xml")], RUNS)
    one = settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/serial").collect()
    many = settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/parallel", parallelism=3).collect()

    def strip(rows):
        return [(r.run_id, r.status, r.rows_read, r.rows_valid) for r in rows]

    assert strip(one) == strip(many)


def test_placeholders_are_filled_from_parameters_before_the_check(spark):
    runs = spark.createDataFrame(
        [run(1, min_age="${MIN_AGE}", detail_mode="${DEFAULT_WRITE_MODE}"), run(2, min_salary="${MISSING}")], RUNS
    )
    filled = settings.substitute_parameters(runs, {"MIN_AGE": "21", "DEFAULT_WRITE_MODE": "append"})
    got = {r.run_id: r.first_failure for r in settings.check_run_settings(filled).collect()}
    assert got == {1: None, 2: "min_salary"}
    row = filled.where("run_id = 1").first()
    assert settings.rules_of(row).min_age == 21 and row.detail_mode == "append"
    unchanged = {r.run_id: r.first_failure for r in settings.check_run_settings(settings.substitute_parameters(runs, {})).collect()}
    assert unchanged == {1: "detail_mode", 2: "min_salary"}


def test_run_all_fills_placeholders_when_given_parameters(spark, scratch):
    path = f"{scratch}/employees"
    spark.read.parquet(f"{tables('sf0.001')}/employees.parquet").write.parquet(path)
    runs = spark.createDataFrame([run(1, source="${DEFAULT_INPUT_FORMAT}")], RUNS)
    rejected = settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/a").first()
    assert rejected.status == "rejected" and rejected.first_failure == "source_format"
    filled = settings.run_all(spark, runs, {"parquet": path}, f"{scratch}/b", params={"DEFAULT_INPUT_FORMAT": "parquet"}).first()
    assert filled.status == "succeeded" and filled.rows_read == 1900
