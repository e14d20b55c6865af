"""The employee job end to end on small made-up sources."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from tidyflow.operators import records, summaries
from tidyflow.plans.job import JobSpec, default_job, run_batches, run_job
from tidyflow.sources import SettingError, SourceSpec, TargetSpec
from tidyflow.sources.readers import read_csv, read_parquet

from row_sets import multiset

EXTRACT = "name string, age int, email string, salary string, department string, hire_date string, batch_id bigint"


def extract_rows():
    # Made-up records over three delivery batches, with invalid and repeated rows.
    rows = []
    departments = ["Customer Care", "Billing", "Billing ", None, ""]
    for i in range(60):
        salary = ["$45,000.25", "$65,000", "$120,000", "n/a", "NaN", "$500"][i % 6]
        age = [None, 17, 25, 35, 55][i % 5]
        email = f"p{i}@example.org" if i % 7 else f"p{i}.example.org"
        rows.append((f" person {i} ", age, email, salary, departments[i % 5], "2020-01-01", 20240101 + i % 3))
    rows += rows[:5]
    return rows


@pytest.fixture()
def source(spark, scratch):
    path = f"{scratch}/source"
    spark.createDataFrame(extract_rows(), EXTRACT).write.parquet(path)
    return path


def expected_valid(spark, path, when):
    return records.transform_records(spark.read.parquet(path), processed_at=when)


def test_run_writes_three_targets(spark, scratch, source):
    when = datetime(2024, 6, 1, tzinfo=timezone.utc)
    spec = default_job(source, f"{scratch}/out", "parquet")
    report = run_job(spark, spec, processed_at=when)
    valid = expected_valid(spark, source, when)
    assert report.rows_read == 65 and report.rows_valid == valid.count()
    assert report.written == ("detail", "department_summary", "band_summary")
    detail = read_parquet(spark, spec.detail.path)
    assert detail.columns == list(records.DETAIL_COLUMNS)
    assert multiset(detail.collect()) == multiset(valid.collect())
    depts = read_parquet(spark, spec.department_summary.path)
    assert multiset(depts.collect()) == multiset(summaries.department_summary(valid).collect())
    bands = read_csv(spark, spec.band_summary.path, schema="age_group string, salary_category string, count bigint")
    assert multiset(bands.collect()) == multiset(summaries.band_summary(valid).collect())


def test_rescan_reuse_gives_the_same_outputs(spark, scratch, source):
    when = datetime(2024, 6, 1, tzinfo=timezone.utc)
    a = default_job(source, f"{scratch}/a", "parquet")
    b = default_job(source, f"{scratch}/b", "parquet")
    ra, rb = run_job(spark, a, when, reuse="cache"), run_job(spark, b, when, reuse="rescan")
    assert (ra.rows_read, ra.rows_valid) == (rb.rows_read, rb.rows_valid)
    for x, y in [(a.detail.path, b.detail.path), (a.department_summary.path, b.department_summary.path)]:
        assert multiset(read_parquet(spark, x).collect()) == multiset(read_parquet(spark, y).collect())


def test_text_source_with_a_schema_isnt_cached(spark, scratch, source):
    read_parquet(spark, source).write.option("header", True).csv(f"{scratch}/csv")
    given = SourceSpec(f"{scratch}/csv", "csv", schema=read_parquet(spark, source).schema)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    kept = []
    spec = default_job(given, f"{scratch}/out")
    report = run_job(spark, spec, after_write=lambda name, _: kept.append(len(spark.sparkContext._jsc.getPersistentRDDs())))
    assert kept[0] == before
    assert report.rows_valid == read_parquet(spark, spec.detail.path).count()


def test_bad_target_format_fails_before_any_write(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet")
    bad = JobSpec(spec.source, spec.detail, spec.department_summary, TargetSpec(f"{scratch}/out/bands", "xml"))
    with pytest.raises(SettingError):
        run_job(spark, bad)
    assert not os.path.exists(f"{scratch}/out")


def test_targets_may_not_overlap_the_source_or_each_other(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet")
    onto_source = JobSpec(spec.source, TargetSpec(source), spec.department_summary, spec.band_summary)
    with pytest.raises(SettingError):
        run_job(spark, onto_source)
    nested = JobSpec(spec.source, spec.detail, TargetSpec(f"{spec.detail.path}/sub"), spec.band_summary)
    with pytest.raises(SettingError):
        run_job(spark, nested)


class Stop(Exception):
    pass


def test_rerun_after_a_stop_replaces_every_target(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet")

    def stop(name, _target):
        if name == "detail":
            raise Stop()

    with pytest.raises(Stop):
        run_job(spark, spec, after_write=stop)
    assert os.path.exists(spec.detail.path) and not os.path.exists(spec.department_summary.path)
    report = run_job(spark, spec)
    detail = read_parquet(spark, spec.detail.path)
    assert detail.count() == report.rows_valid
    assert {r.processed_at for r in detail.collect()} == {report.processed_at.replace(tzinfo=None)}


def test_ignore_mode_keeps_targets_and_still_reports_counts(spark, scratch, source):
    first = default_job(source, f"{scratch}/out", "parquet")
    run_job(spark, first)
    again = default_job(source, f"{scratch}/out", "parquet", mode="ignore")
    report = run_job(spark, again)
    assert report.written == () and report.rows_read == 65
    assert read_parquet(spark, first.detail.path).count() == report.rows_valid


def test_csv_source_job(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as out:
        out.write("name,age,email,salary,department,hire_date\n")
        out.write('Ada,40,a@x,"$65,000",D,2020-01-01\nBo,,b@x,$5,D,2020-01-01\nCy,30,c@x,$1,000,D,2020-01-01\n')
    spec = default_job(f"{scratch}/csv", f"{scratch}/out", "csv")
    report = run_job(spark, spec)
    assert (report.rows_read, report.rows_valid) == (3, 1)


def test_batches_equal_one_append_run_per_batch(spark, scratch, source):
    when = datetime(2024, 6, 1, tzinfo=timezone.utc)
    together = default_job(source, f"{scratch}/together", "parquet", mode="append")
    run_batches(spark, together, "batch_id", processed_at=when)
    one_by_one = default_job(f"{scratch}/slice", f"{scratch}/loop", "parquet", mode="append")
    raw = spark.read.parquet(source)
    for (batch,) in sorted(raw.select("batch_id").distinct().collect()):
        raw.where(f"batch_id = {batch}").write.mode("overwrite").parquet(f"{scratch}/slice")
        run_job(spark, one_by_one, processed_at=when)
    for a, b in [(together.detail, one_by_one.detail), (together.department_summary, one_by_one.department_summary)]:
        assert multiset(read_parquet(spark, a.path).collect()) == multiset(read_parquet(spark, b.path).collect())
    schema = "age_group string, salary_category string, count bigint"
    assert multiset(read_csv(spark, together.band_summary.path, schema=schema).collect()) == multiset(
        read_csv(spark, one_by_one.band_summary.path, schema=schema).collect()
    )


def test_batches_need_append_mode(spark, scratch, source):
    with pytest.raises(SettingError):
        run_batches(spark, default_job(source, f"{scratch}/out", "parquet"))


def test_source_spec_format_is_checked(spark):
    with pytest.raises(SettingError):
        SourceSpec("x", "orc").resolved_format()


def test_quarantine_target_takes_every_rejected_row(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet")
    with_quarantine = JobSpec(
        spec.source, spec.detail, spec.department_summary, spec.band_summary,
        rejected=TargetSpec(f"{scratch}/out/rejected"),
    )
    report = run_job(spark, with_quarantine)
    assert report.written == ("detail", "rejected", "department_summary", "band_summary")
    rejected = read_parquet(spark, f"{scratch}/out/rejected")
    assert rejected.count() == report.rows_read - report.rows_valid
    assert multiset(rejected.collect()) == multiset(records.rejected_records(spark.read.parquet(source)).collect())


def test_unknown_partition_column_fails_before_any_write(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet", detail_partitions=("office",))
    with pytest.raises(SettingError):
        run_job(spark, spec)
    assert not os.path.exists(f"{scratch}/out")
    ok = default_job(source, f"{scratch}/ok", "parquet", detail_partitions=("Age_Group",))
    run_job(spark, ok)
    assert any(p.startswith("age_group=") for p in os.listdir(ok.detail.path))


def test_a_target_inside_a_glob_source_is_refused(spark, scratch, source):
    spec = default_job(f"{source}/*.parquet", f"{source}/out", "parquet")
    with pytest.raises(SettingError):
        run_job(spark, spec)


def test_summaries_are_written_sorted(spark, scratch, source):
    spec = default_job(source, f"{scratch}/out", "parquet")
    run_job(spark, spec)
    files = [p for p in os.listdir(spec.department_summary.path) if p.endswith(".parquet")]
    assert len(files) == 1
    rows = read_parquet(spark, spec.department_summary.path).collect()
    ordered = summaries.sort_by_avg_salary(spark.createDataFrame(rows)).collect()
    assert [r.department for r in rows] == [r.department for r in ordered]
    bands = read_csv(spark, spec.band_summary.path, schema="age_group string, salary_category string, count bigint").collect()
    assert [(r.age_group, r.salary_category) for r in bands] == sorted((r.age_group, r.salary_category) for r in bands)


def test_a_text_age_column_does_not_fail_the_job(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as out:
        out.write("name,age,email,salary,department,hire_date\n")
        out.write('Ada,40,a@x,"$65,000",D,2020-01-01\nBo,abc,b@x,$5000,D,2020-01-01\nCy,,c@x,$7000,D,2020-01-01\n')
    spec = default_job(f"{scratch}/csv", f"{scratch}/out", "csv")
    report = run_job(spark, spec)
    assert (report.rows_read, report.rows_valid) == (3, 1)
    detail = read_parquet(spark, spec.detail.path)
    assert dict(detail.dtypes)["age"] == "int" and [r.name for r in detail.collect()] == ["ADA"]


def test_a_text_source_is_parsed_once(spark, scratch):
    rows = [f"person {i},40,p{i}@example.org,5000,A,2020-01-01" for i in range(9)]
    header = "name,age,email,salary,department,hire_date"
    with open(f"{scratch}/source.csv", "w") as out:
        out.write("\n".join([header, *rows, "young,3,y@example.org,5000,A,"]))
    spec = default_job(f"{scratch}/source.csv", f"{scratch}/out")

    def empty_the_source(name, _target):
        if name == "detail":  # the summaries don't need it any more
            with open(f"{scratch}/source.csv", "w") as out:
                out.write(header)

    report = run_job(spark, spec, after_write=empty_the_source)
    assert (report.rows_read, report.rows_valid, report.rows_kept) == (10, 9, 9)
    assert [r.employee_count for r in read_parquet(spark, spec.department_summary.path).collect()] == [9]


@pytest.mark.parametrize("reuse", ["detail", "rescan", "cache"])
def test_distinct_run_counts_each_record_once(spark, scratch, reuse):
    # Made-up records: spellings that clean to one value, NULL with NULL and NaN with NaN, and near misses.
    rows = [
        ("ann", 30, "a@b", "$65,000", "A", None, 1), (" ann ", 30, "a @b", "65000", "A", None, 2), ("ann", 30, "A@b", "65000", "A", None, 2),
        ("bob", 30, "b@b", "NaN", None, None, 1), ("BOB", 30, "b@b", "nan", None, None, 3), ("bob", 30, "b@b", "NaN", "", None, 3),
        ("cy", 3, "c@b", "65000", "A", None, 1), ("cy", 3, "c@b", "65000", "A", None, 1),
    ]
    spark.createDataFrame(rows, EXTRACT).write.parquet(f"{scratch}/source")
    spec = default_job(f"{scratch}/source", f"{scratch}/out", "parquet", distinct=True)
    report = run_job(spark, spec, reuse=reuse)
    assert (report.rows_read, report.rows_valid, report.rows_kept) == (8, 6, 4)
    detail = read_parquet(spark, spec.detail.path)
    assert sorted((r.name, r.email, r.department) for r in detail.where("department is not null").collect()) == [("ANN", "A@b", "A"), ("ANN", "a@b", "A"), ("BOB", "b@b", "")]
    assert detail.count() == 4
    depts = read_parquet(spark, spec.department_summary.path)
    assert multiset(depts.collect()) == multiset(summaries.department_summary(detail).collect())
