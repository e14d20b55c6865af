"""The employee job described by a YAML settings file and an environment file, all made up for the test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.plans import job, settings_file
from tidyflow.sources.formats import SettingError

pytest.importorskip("yaml")

SETTINGS = """
spark: {app_name: !ENV "${NOT_SET_HERE}"}
sources:
  employee_data:
    path: !ENV ${ROOT}/in
    format: !ENV ${IN_FORMAT}
    options: {header: true, sep: ";"}
transformations:
  filters: {min_age: !ENV "${MIN_AGE}", min_salary: 2000}
  salary_categories: {low: "60000.5", medium: 120000}
targets:
  transformed_data: {path: "${ROOT}/out/detail", format: Parquet, mode: Overwrite, partitions: [department]}
  department_summary: {path: "${ROOT}/out/departments", format: json}
  age_summary: {path: "${ROOT}/out/bands", format: csv, mode: append, options: {header: false}}
"""
ENVIRONMENT = """
# limits
MIN_AGE = 21
export IN_FORMAT="csv"
ROOT=/nowhere
"""


def load(folder, text=SETTINGS, environment=ENVIRONMENT, **values):
    files = Path(folder, "job.yaml"), Path(folder, "job.env")
    for file, content in zip(files, (text, environment)):
        file.write_text(content)
    return settings_file.load_job(*files, values)


def test_every_setting_reaches_the_job(scratch):
    spec = load(scratch, ROOT="/data")
    assert (spec.source.path, spec.source.format, spec.source.options) == ("/data/in", "csv", {"header": "true", "sep": ";"})
    assert spec.rules == Rules(21, 2000, 60000.5, 120000)
    assert (spec.detail.path, spec.detail.resolved_format(), spec.detail.partition_by) == ("/data/out/detail", "parquet", ("department",))
    assert (spec.department_summary.format, spec.department_summary.mode) == ("json", "overwrite")
    assert (spec.band_summary.mode, spec.band_summary.options) == ("append", {"header": "false"})


def test_limits_that_are_not_given_keep_their_defaults(scratch):
    start, end = SETTINGS.index("transformations:"), SETTINGS.index("targets:")
    assert load(scratch, SETTINGS[:start] + SETTINGS[end:]).rules == DEFAULT_RULES


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ("min_salary: 2000", "min_salary: '${PAY}'", "no value for PAY"),
        ("min_salary: 2000", "min_salary: 1e3 or so", "min_salary"),
        ("min_salary: 2000", "min_salary: null", "min_salary"),
        ("medium: 120000", "medium: 10", "salary_low"),
        ("format: json", "format: orc", "department_summary"),
        ("mode: append", "mode: merge", "band_summary"),
        ("partitions: [department]", "partitions: department", "must be a list"),
        ("partitions: [department]", "partitions: [office]", "cannot partition"),
        ("path: !ENV ${ROOT}/in", "path: ''", "employee_data has no path"),
        ("  age_summary:", "  other_summary:", "targets.age_summary"),
        ("sources:", "sources: [", "not a readable settings file"),
    ],
)
def test_bad_settings_are_refused_when_the_file_is_loaded(scratch, old, new, message):
    assert old in SETTINGS
    with pytest.raises(SettingError, match=message):
        load(scratch, SETTINGS.replace(old, new))


def test_environment_lines(scratch):
    with pytest.raises(SettingError, match="line 2"):
        load(scratch, environment="A=1\nno value here")
    file = Path(scratch, "own.env")
    file.write_text("A='x=1 # y'\n\n #B=2\nC=\n")
    assert settings_file.read_environment(file) == {"A": "x=1 # y", "C": ""}


def test_the_described_job_runs(spark, scratch):
    os.mkdir(f"{scratch}/in")
    Path(scratch, "in", "a.csv").write_text(
        "name;age;email;salary;department;hire_date\n"
        "ann;21;a@x.example;$70,000;Sales;2020-01-01\n"
        "ben;20;b@x.example;$70,000;Sales;2020-01-01\n"
        "cem;40;c@x.example;$2,000;;2020-01-01\n"
        "dia;40;d@x.example;$1,999;Sales;2020-01-01\n"
    )
    report = job.run_job(spark, load(scratch, ROOT=scratch))
    assert (report.rows_read, report.rows_valid) == (4, 2)
    detail = spark.read.parquet(f"{scratch}/out/detail")
    assert detail.columns[-1] == "department"
    assert {(r.name, r.salary_category, r.department) for r in detail.collect()} == {("ANN", "Medium", "Sales"), ("CEM", "Low", None)}
    assert spark.read.json(f"{scratch}/out/departments").count() == 2
    assert spark.read.csv(f"{scratch}/out/bands").count() == 2
