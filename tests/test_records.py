"""The record transform, its filters and rejected rows, and the summaries."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidyflow.operators import quality, records, summaries
from tidyflow.operators.rules import Rules

from row_sets import multiset

RAW = "name string, age int, email string, salary string, department string, hire_date string"

# Made up for these tests: a bakery's staff, and three entries that each break one validity rule.
STAFF = [
    ("Ilse Brandt", 19, "ilse@bakery.example", "$1,250.50", "Night shift", None),
    ("Tomasz Gil", 47, "t.gil@bakery.example", "$50,000", "Ovens", "2011-09-01"),
    ("Ana Reyes", 30, "ana @bakery.example", "49999.75", "Ovens", "2016-02-29"),
    ("Noor Haddad", 63, "noor@bakery.example", "$100,000", "Deliveries", "1999-12-31"),
    ("Per Lund", 50, "lund@bakery.example", "$120,250.25", "Deliveries", "not known"),
]
REFUSED = [
    ("Apprentice", 16, "new@bakery.example", "$9,000", "Ovens", None),
    ("Volunteer", 71, "help@bakery.example", "$12", "Deliveries", None),
    ("Offline", 44, "ask at the counter", "$31,000", "Night shift", None),
]


def pay_grid():
    """Made-up rows: every third age from 16 to 67 at each of four sites, which pay one salary each."""
    return [
        (f"{site} {age}", age, f"{site}-{age}@grid.example", str(pay), site, None)
        for site, pay in (("Annex", 500), ("Mill", 20000), ("Shop", 75000), ("Office", 150000))
        for age in range(16, 70, 3)
    ]


def test_transform_schema_and_rows(spark):
    out = records.transform_records(spark.createDataFrame(STAFF + REFUSED, RAW))
    assert out.columns == list(records.DETAIL_COLUMNS)
    types = dict(out.dtypes)
    assert types["salary"] == "double" and types["processed_at"] == "timestamp" and types["age"] == "int"
    assert {r.name for r in out.collect()} == {"ILSE BRANDT", "TOMASZ GIL", "ANA REYES", "NOOR HADDAD", "PER LUND"}


def test_department_and_band_summaries(spark):
    valid = records.transform_records(spark.createDataFrame(STAFF + REFUSED, RAW))
    depts = summaries.sort_by_avg_salary(summaries.department_summary(valid)).collect()
    assert [(r.department, r.employee_count, r.avg_salary, r.total_salary) for r in depts] == [
        ("Deliveries", 2, 110125.125, 220250.25),
        ("Ovens", 2, 49999.875, 99999.75),
        ("Night shift", 1, 1250.5, 1250.5),
    ]
    bands = summaries.sort_by_bands(summaries.band_summary(valid)).collect()
    assert [(r.position, r.age_group, r.salary_category, r["count"]) for r in bands] == [
        (1, "Middle", "Low", 1),
        (2, "Middle", "Medium", 1),
        (3, "Senior", "High", 2),
        (4, "Young", "Low", 1),
    ]


def test_summaries_of_a_grid_of_ages_and_salaries(spark):
    # of 18 ages 17 are old enough: 4 young, 7 middle, 6 senior; the annex pays too little
    valid = records.transform_records(spark.createDataFrame(pay_grid(), RAW))
    depts = summaries.sort_by_avg_salary(summaries.department_summary(valid)).collect()
    assert [(r.department, r.employee_count, r.total_salary) for r in depts] == [
        ("Office", 17, 17 * 150000.0), ("Shop", 17, 17 * 75000.0), ("Mill", 17, 17 * 20000.0)
    ]
    bands = {(r.age_group, r.salary_category): r["count"] for r in summaries.band_summary(valid).collect()}
    ages = {"Young": 4, "Middle": 7, "Senior": 6}
    assert bands == {(age, pay): n for age, n in ages.items() for pay in ("Low", "Medium", "High")}


def test_empty_and_refused_inputs_keep_the_schema(spark):
    for rows in ([], REFUSED):
        out = records.transform_records(spark.createDataFrame(rows, RAW))
        assert out.columns == list(records.DETAIL_COLUMNS) and out.count() == 0
        assert summaries.department_summary(out).count() == 0


def test_age_header_in_another_case(spark):
    raw = spark.createDataFrame([(*STAFF[1][:1], "47", *STAFF[1][2:])], RAW.replace("age int", "Age string"))
    assert [r.age for r in records.transform_records(raw).collect()] == [47]


def test_impossible_batch_day_has_no_lag(spark):
    rows = [(20240230, datetime(2024, 2, 1)), (20240110, datetime(2024, 1, 8, 12))]
    found = quality.late_arrivals(spark.createDataFrame(rows, "batch_id bigint, extracted_at timestamp")).collect()
    assert {r.batch_id: r.max_days_late for r in found} == {20240230: None, 20240110: 2}


def test_missing_column_is_an_error(spark):
    with pytest.raises(AnalysisException):
        records.transform_records(spark.createDataFrame([("x", 1)], "name string, age int"))


def test_projection_drops_extra_columns_and_orders_fields(spark):
    df = spark.createDataFrame([(1, "d", "2020-01-01", "n", 20, "e@x", "$1")],
                               "batch_id bigint, department string, hire_date string, name string, age int, email string, salary string")
    assert records.project_columns(df).columns == list(records.PERSON_COLUMNS)


def test_processed_at_is_one_instant_and_can_be_supplied(spark):
    when = datetime(2024, 5, 1, 12, 30, tzinfo=timezone.utc)
    out = records.transform_records(spark.createDataFrame(STAFF + REFUSED, RAW), processed_at=when)
    stamps = {r.processed_at for r in out.collect()}
    assert stamps == {datetime(2024, 5, 1, 12, 30)}


def test_validity_edges(spark):
    # Made-up rows at each validity boundary.
    rows = [
        ("min age", 18, "a@x", "$1,000", "D", None),       # both bounds inclusive: valid
        ("too young", 17, "a@x", "$5,000", "D", None),
        ("low pay", 40, "a@x", "$999.75", "D", None),
        ("nan pay", 40, "a@x", "NaN", "D", None),           # NaN ranks above every number
        ("bad pay", 40, "a@x", "n/a", "D", None),
        ("lone at", 40, "@", "$5,000", "D", None),
        ("no email", 40, None, "$5,000", "D", None),
        ("blank email", 40, "", "$5,000", "D", None),
        ("spaced", 40, " a @ x ", "$5,000", "D", None),
    ]
    out = records.transform_records(spark.createDataFrame(rows, RAW))
    names = sorted(r.name for r in out.collect())
    assert names == ["LONE AT", "MIN AGE", "NAN PAY", "SPACED"]


def test_nan_salary_makes_its_department_mean_nan(spark):
    rows = [("a", 40, "a@x", "NaN", "D", None), ("b", 40, "b@x", "$5,000", "D", None), ("c", 40, "c@x", "$5,000", "E", None)]
    depts = summaries.sort_by_avg_salary(summaries.department_summary(records.transform_records(spark.createDataFrame(rows, RAW))))
    first, second = depts.collect()
    assert first.department == "D" and math.isnan(first.avg_salary) and math.isnan(first.total_salary)
    assert second.department == "E" and second.position == 2


def test_departments_are_exact_and_null_is_a_group(spark):
    rows = [(f"n{i}", 40, "a@x", "$5,000", d, None) for i, d in enumerate(["Billing", "billing", "Billing ", "", None, None])]
    depts = summaries.department_summary(records.transform_records(spark.createDataFrame(rows, RAW)))
    got = {r.department: r.employee_count for r in depts.collect()}
    assert got == {"Billing": 1, "billing": 1, "Billing ": 1, "": 1, None: 2}


def test_ties_order_by_department_with_null_first(spark):
    rows = [(f"n{i}", 40, "a@x", "$5,000", d, None) for i, d in enumerate(["b", "a", None, "c"])]
    ranked = summaries.sort_by_avg_salary(summaries.department_summary(records.transform_records(spark.createDataFrame(rows, RAW))))
    assert [(r.position, r.department) for r in ranked.collect()] == [(1, None), (2, "a"), (3, "b"), (4, "c")]


def test_top_departments_keeps_the_first_n_in_order(spark):
    rows = [(f"n{i}", 40, "a@x", f"${1000 + 250 * (i % 30)}", f"dept{i % 30:02d}", None) for i in range(120)]
    dept = summaries.department_summary(records.transform_records(spark.createDataFrame(rows, RAW)))
    top = summaries.top_departments_by_avg_salary(dept, 20).collect()
    full = summaries.sort_by_avg_salary(dept).collect()
    assert top == full[:20]
    assert [r.position for r in top] == list(range(1, 21))


def test_cube_rollups_equal_direct_summaries(spark):
    rows = pay_grid() + STAFF + REFUSED
    valid = records.transform_records(spark.createDataFrame(rows, RAW))
    cube = summaries.summary_cube(valid)
    assert multiset(summaries.department_summary_from_cube(cube).collect()) == multiset(summaries.department_summary(valid).collect())
    assert multiset(summaries.band_summary_from_cube(cube).collect()) == multiset(summaries.band_summary(valid).collect())


def test_rejected_and_valid_rows_partition_the_input(spark):
    raw = spark.createDataFrame(STAFF + REFUSED + pay_grid() + [("x", None, None, None, None, None)], RAW)
    valid = records.transform_records(raw)
    rejected = records.rejected_records(raw)
    assert valid.count() + rejected.count() == raw.count()
    flags = rejected.select(F.greatest(*records.FAILURE_FLAGS).alias("any")).collect()
    assert all(r.any for r in flags)
    by_name = {r.name: r for r in rejected.collect()}
    fails = {n: tuple(by_name[n][f] for f in records.FAILURE_FLAGS) for n in ("APPRENTICE", "VOLUNTEER", "OFFLINE", "X")}
    assert set(fails.values()) == {(True, False, False), (False, True, False), (False, False, True), (True, True, True)}


def test_custom_rules_change_bounds_and_cuts(spark):
    rules = Rules(min_age=21, min_salary=30000, salary_low=60000, salary_medium=120000)
    rows = [
        ("a", 20, "a@x", "$50,000", "D", None),
        ("b", 21, "b@x", "$29,999.75", "D", None),
        ("c", 21, "c@x", "$59,999.75", "D", None),
        ("d", 21, "d@x", "$60,000", "D", None),
        ("e", 21, "e@x", "$120,000", "D", None),
    ]
    out = records.transform_records(spark.createDataFrame(rows, RAW), rules)
    assert sorted((r.name, r.salary_category) for r in out.collect()) == [("C", "Low"), ("D", "Medium"), ("E", "High")]


def test_rules_refuse_non_numbers_and_can_check_cut_order():
    with pytest.raises(TypeError):
        Rules(min_age="18")
    with pytest.raises(ValueError):
        Rules(salary_low=60000, salary_medium=30000).check_cut_order()


def test_rule_failure_counts_add_up(spark):
    raw = spark.createDataFrame(STAFF + REFUSED, RAW)
    got = {r.rule: (r.passed, r.failed) for r in quality.rule_failure_counts(raw).collect()}
    assert got == {"min_age": (7, 1), "min_salary": (7, 1), "email": (7, 1)}


def test_unparseable_salaries_counts_exact_texts(spark):
    rows = [("a", 1, "e", s, "d", None) for s in ["n/a", "n/a", "N/A", "", "NaN", None, "$1", "TBD "]]
    got = {r.salary_text: r.occurrences for r in quality.unparseable_salaries(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {"n/a": 2, "N/A": 1, "": 1, "TBD ": 1}


def test_building_a_transform_runs_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    raw = spark.createDataFrame(STAFF + REFUSED, RAW)
    valid = records.transform_records(raw)
    summaries.department_summary(valid)
    summaries.band_summary(valid)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_preview_has_each_section(spark):
    raw = spark.createDataFrame(STAFF + REFUSED, RAW)
    valid = records.transform_records(raw)
    preview = summaries.preview_rows(
        raw, valid,
        summaries.sort_by_avg_salary(summaries.department_summary(valid)),
        summaries.sort_by_bands(summaries.band_summary(valid)),
    )
    counts = {r.section: r["count"] for r in preview.groupBy("section").count().collect()}
    assert counts == {"raw": 5, "cleaned": 5, "department_summary": 3, "band_summary": 4}


def test_late_arrivals_counts_rows_exported_before_their_batch_day(spark):
    rows = [
        (20240105, datetime(2024, 1, 5, 0, 0, 0)),      # on the day
        (20240105, datetime(2024, 1, 4, 23, 59, 59)),   # one day late
        (20240105, datetime(2023, 12, 1, 12, 0, 0)),    # 35 days late
        (20240106, datetime(2024, 1, 6, 8, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "batch_id bigint, extracted_at timestamp")
    got = {r.batch_id: (r.rows, r.late_rows, r.max_days_late) for r in quality.late_arrivals(df).collect()}
    assert got == {20240105: (3, 2, 35), 20240106: (1, 0, None)}


def test_resent_records_span_batches_and_match_nulls(spark):
    # Made-up records delivered in one or several batches.
    base = ("Ada", 40, "a@x", "$1", None, "2020-01-01")
    other = ("Bo", None, None, None, None, None)
    rows = [base + (20240101,), base + (20240101,), base + (20240301,), other + (20240101,), other + (20250101,),
            ("Cy", 30, "c@x", "$2", "D", None, 20240101), ("Cy", 30, "c@x", "$2", "D", None, 20240101)]
    df = spark.createDataFrame(rows, RAW + ", batch_id bigint")
    got = {r.name: (r.batches, r.first_batch, r.last_batch, r.rows) for r in quality.resent_records(df).collect()}
    assert got == {"Ada": (2, 20240101, 20240301, 3), "Bo": (2, 20240101, 20250101, 2)}


def test_department_variants_group_case_and_space_spellings(spark):
    rows = [(f"n{i}", 40, "a@x", "$1", d, None) for i, d in
            enumerate(["Billing", "billing", "Billing ", "Billing", "HR", "", " ", None, "Care"])]
    got = {(r.normalized, r.spelling): r.rows for r in quality.department_variants(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("billing", "Billing"): 2, ("billing", "billing"): 1, ("billing", "Billing "): 1, ("", ""): 1, ("", " "): 1}
