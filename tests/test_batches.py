"""Loads into targets that earlier loads have filled."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tidyflow.operators import records, summaries
from tidyflow.plans.batches import LoadTargets, load_batches, merge_changes, publish_batches
from tidyflow.sources import SettingError
from tidyflow.sources.readers import read_csv, read_parquet

from row_sets import multiset

EXTRACT = "name string, age int, email string, salary string, department string, hire_date string, batch_id bigint"
FEED = "employee_id bigint, changed_at timestamp, batch_id bigint, removed boolean, name string, age int, email string, salary string, department string, hire_date string"


def person(name: str, batch: int | None, salary: str | None = "$5,000", age: int | None = 40, department: str | None = "A"):
    """A made-up record; an age under 18 makes it invalid."""
    return (name, age, f"{name}@example.org", salary, department, None, batch)


def rows_of(detail):
    return multiset(detail.drop("processed_at").collect())


def check_summaries(spark, targets, detail):
    found = read_parquet(spark, targets.department_summary.path)
    assert multiset(found.collect()) == multiset(summaries.department_summary(detail).collect())
    bands = read_csv(spark, targets.band_summary.path, schema="age_group string, salary_category string, count bigint")
    assert multiset(bands.collect()) == multiset(summaries.band_summary(detail).collect())


def test_a_batch_delivered_again_replaces_itself(spark, scratch):
    first = [person("ann", 1), person("ann", 1), person("bob", 2, "NaN", department=""), person("cy", 2, department=None), person("di", None), person("ed", 3)]
    targets = LoadTargets(f"{scratch}/out")
    whole = load_batches(spark.createDataFrame(first, EXTRACT), targets)
    expected = records.transform_records(spark.createDataFrame(first, EXTRACT), carry=("batch_id",))
    assert rows_of(whole) == rows_of(expected) and whole.columns[-1] == "batch_id"
    assert whole.select("processed_at").distinct().count() == 1
    # batch 2 comes again without a valid row, batch 3 with other rows, batch 4 is new and has none
    second = [person("bob", 2, age=3), person("eve", 3), person("eve", 3), person("fay", 4, None)]
    left = [r for r in first if r[-1] not in (2, 3)] + [r for r in second if r[-1] == 3]
    for _ in range(2):  # loading a batch once more changes nothing
        whole = load_batches(spark.createDataFrame(second, EXTRACT), targets)
        assert rows_of(whole) == rows_of(records.transform_records(spark.createDataFrame(left, EXTRACT), carry=("batch_id",)))
        check_summaries(spark, targets, whole)


def test_batches_need_a_number_or_a_date(spark, scratch):
    with pytest.raises(SettingError, match="name"):
        load_batches(spark.createDataFrame([person("ann", 1)], EXTRACT), LoadTargets(scratch), batch_column="name")


def test_bad_batches_are_held_back_whole(spark, scratch):
    rows = [person(f"p{i}", 1, age=40 if i < 4 else 2) for i in range(5)]  # 80 % are valid
    rows += [person(f"q{i}", 2, age=40 if i < 7 else 2) for i in range(9)]  # under 78 %
    rows += [person("r", None), person("r", None), person("s", 3, age=1)]
    deliveries, targets = spark.createDataFrame(rows, EXTRACT), LoadTargets(f"{scratch}/out")
    detail = publish_batches(deliveries, targets)
    good = spark.createDataFrame([r for r in rows if r[-1] in (1, None)], EXTRACT)
    assert rows_of(detail) == rows_of(records.transform_records(good, carry=("batch_id",)))
    assert multiset(read_parquet(spark, targets.held).collect()) == multiset([r for r in rows if r[-1] in (2, 3)])
    check_summaries(spark, targets, detail)


def feed_rows() -> list[tuple]:
    """Made-up changes: late, corrected, repeated, removed and returning employees."""
    day = datetime(2024, 1, 1)

    def change(key, days, batch, removed=False, age=40, salary="$5,000"):
        return (key, day + timedelta(days=days), batch, removed, f"n{key}", age, f"{key}@example.org", salary, "A", None)

    return [
        change(1, 1, 1), change(1, 5, 5, salary="$6,000"), change(1, 3, 9, salary="$1"),  # a late change
        change(2, 1, 1), change(2, 1, 2, salary="$7,000"), change(2, 1, 2, salary="$7,000"),  # corrected, then a copy
        change(3, 1, 1), change(3, 4, 4, removed=True), change(3, 2, 9),  # stays removed
        change(4, 1, 1), change(4, 2, 2, removed=True), change(4, 8, 8, salary="NaN"),  # comes back
        change(5, 1, 1), change(5, 6, 6, age=2),  # ends invalid
    ]


@pytest.mark.parametrize("split", [[range(0, 20)], [range(0, 5), range(5, 20)], [range(5, 20), range(0, 5)], [range(0, 20), range(0, 5)]])
def test_merged_changes_leave_each_employee_as_they_are_now(spark, scratch, split):
    targets = LoadTargets(f"{scratch}/out")
    for batches in split:
        detail = merge_changes(spark.createDataFrame([r for r in feed_rows() if r[2] in batches], FEED), targets)
    assert detail.columns == ["employee_id", *records.DETAIL_COLUMNS]
    assert Counter((r.employee_id, str(r.salary)) for r in detail.collect()) == Counter([(1, "6000.0"), (2, "7000.0"), (4, "nan")])
    check_summaries(spark, targets, detail)
