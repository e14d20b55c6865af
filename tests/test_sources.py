"""Readers, writers, save modes and format checks on small files."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidyflow.sources import Format, SettingError, SourceSpec, TargetSpec, read_table, resolve_format, resolve_mode, write_table
from tidyflow.sources.convert import convert
from tidyflow.sources.readers import RAW_EMPLOYEE_SCHEMA, count_rows, order_columns, read_csv, read_json, read_parquet
from tidyflow.sources.writers import resolve_partition_columns

from row_sets import multiset

HEADER = "name,age,email,salary,department,hire_date"

# Made-up CSV export lines with the usual faults.
CSV_LINES = [
    HEADER,
    'Ada Lin,43,ada@example.org,"$50,414",Benefits,1994-12-06',
    "  Bo Ek ,33,bo.example.org,$81310,Payroll,2002-11-15",
    "Cy Do,,cy@example.org,71878.50,Energy Desk,1995-08-07",
    "Di Fo,35,di@example.org,$62,609,Mobile Apps,1986-07-02",
    "",
    "Ed Go,40,ed@example.org",
    'Fa Ho,69,fa@example.org,"$108,239.00",Procurement,2009-07-17,legacy',
    '"Ho, Gi",51,gi@example.org,"$1,000",Claims,2010-01-01',
]
# A line whose age is not an integer: with inference it turns the age column
# into text, with a supplied schema it is malformed.
BAD_AGE_LINE = "Ha Io,abc,ha@example.org,$5000,Claims,2011-01-01"


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = Path(folder) / name
    path.write_text("\n".join(lines))
    return str(path)


def test_format_and_mode_allow_lists():
    assert resolve_format("CSV") == "csv" and resolve_format("Parquet") == "parquet"
    assert resolve_format(Format.JSON) == "json"
    for bad in [" parquet", "", "xml", "orc", "${DEFAULT_INPUT_FORMAT}", None]:
        with pytest.raises(SettingError):
            resolve_format(bad)
    assert resolve_mode("Overwrite") == "overwrite" and resolve_mode("error") == "errorifexists"
    assert resolve_mode("default") == "errorifexists"
    for bad in ["merge", "${DEFAULT_WRITE_MODE}", None, ""]:
        with pytest.raises(SettingError):
            resolve_mode(bad)


def test_read_csv_is_permissive_and_infers_types(spark, scratch):
    folder = f"{scratch}/csv"
    write_lines(folder, "a.csv", CSV_LINES)
    df = read_csv(spark, folder)
    assert df.dtypes[0] == ("name", "string")
    rows = df.collect()
    assert dict(df.dtypes)["age"] == "int"
    assert len(rows) == 7  # the blank line is skipped, every other data line is a row
    by_name = {r.name: r for r in rows}
    assert by_name["  Bo Ek "].age == 33  # whitespace inside fields is kept
    assert by_name["Cy Do"].age is None  # an empty field is NULL
    shifted = by_name["Di Fo"]
    assert (shifted.salary, shifted.department, shifted.hire_date) == ("$62", "609", "Mobile Apps")
    assert by_name["Ed Go"].salary is None
    assert by_name["Ho, Gi"].salary == "$1,000"


def test_read_csv_with_schema_drops_malformed_lines(spark, scratch):
    folder = f"{scratch}/csv"
    write_lines(folder, "a.csv", CSV_LINES + [BAD_AGE_LINE])
    df = read_csv(spark, folder, {"mode": "DROPMALFORMED"}, RAW_EMPLOYEE_SCHEMA)
    names = sorted(r.name for r in df.collect())
    assert names == ["  Bo Ek ", "Ada Lin", "Cy Do", "Ho, Gi"]


def test_read_json_marks_corrupt_lines(spark, scratch):
    # Made-up feed lines: plain, reordered, single-quoted, escaped, extra keys, truncated.
    lines = [
        json.dumps({"name": "Ada", "age": 40, "email": "a@x", "salary": "$1", "department": "D", "hire_date": "2020-01-01"}),
        json.dumps({"hire_date": "2020-01-01", "department": "D", "salary": 65000.25, "email": "b@x", "age": 41, "name": "Bo"}),
        "{'name': 'Cy', 'age': 42, 'email': 'c@x', 'salary': '$2', 'department': 'D', 'hire_date': '2020-01-01'}",
        '{"name": "K\\u00e1d", "age": null, "email": "d@x", "salary": "$3", "department": "D", "hire_date": "2020-01-01",'
        ' "office": "B-1", "manager": {"ref": "M1", "level": 2}}',
        '{"name": "Ed", "age": 43, "email": "e@x", "sal',
    ]
    write_lines(f"{scratch}/json", "a.json", lines)
    df = order_columns(read_json(spark, f"{scratch}/json"), ("name", "age", "email", "salary"), ("corrupt_record",))
    assert df.columns[:4] == ["name", "age", "email", "salary"] and df.columns[-1] == "corrupt_record"
    rows = {r.name: r for r in df.collect()}
    assert rows["Bo"].salary == "65000.25"  # a JSON number keeps its literal text
    assert rows["Cy"].email == "c@x"  # single quotes are accepted
    assert "Kád" in rows and rows["Kád"].manager.ref == "M1"
    corrupt = [r for r in df.collect() if r.corrupt_record is not None]
    assert len(corrupt) == 1 and corrupt[0].name is None and corrupt[0].corrupt_record.startswith('{"name": "Ed"')


def test_order_columns_adds_a_missing_trailing_column(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    out = order_columns(df, ("a",), ("corrupt_record",))
    assert out.columns == ["a", "b", "corrupt_record"] and out.first().corrupt_record is None


def test_read_table_rejects_unknown_format_before_reading(spark):
    with pytest.raises(SettingError):
        read_table(spark, SourceSpec("/nonexistent/path", "xml"))


def test_missing_source_fails(spark):
    with pytest.raises(Exception):
        read_table(spark, SourceSpec("/nonexistent/tidyflow/path.csv", "csv"))


EXTRACT = "name string, age int, email string, salary string, department string, hire_date string, batch_id bigint, extracted_at timestamp"


def extract_rows():
    # Made-up extract rows with padding, tabs, commas, empty text and NULLs.
    return [
        ("  Ada  ", 40, "a@x", "$65,000", "Customer Care", "2020-01-01", 20240101, datetime(2024, 1, 1, 3, 4, 5)),
        ("\tBo", None, "", "n/a", "customer care", None, 20240102, datetime(2024, 1, 2, 0, 0, 0)),
        ("Cy, Do", 30, None, None, "Customer Care ", "2021/07/10", 20250101, datetime(2025, 1, 1, 23, 59, 59)),
        (None, 7, "c@x", " $5 ", None, "2020-01-01", 20250102, datetime(2025, 1, 2, 1, 1, 1)),
        ("Eve", 50, "e@x", "$1", "", "2020-01-01", 20250103, datetime(2025, 1, 3, 1, 1, 1)),
    ]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_parquet_and_json_round_trips_are_exact(spark, scratch, fmt):
    df = spark.createDataFrame(extract_rows(), EXTRACT)
    write_table(df, TargetSpec(f"{scratch}/out", fmt))
    back = read_table(spark, SourceSpec(f"{scratch}/out", fmt, schema=df.schema))
    assert multiset(back.collect()) == multiset(df.collect())


def test_csv_round_trip_trims_text_and_reads_empty_as_null(spark, scratch):
    df = spark.createDataFrame(extract_rows(), EXTRACT)
    write_table(df, TargetSpec(f"{scratch}/out", "csv"))
    files = [p for p in os.listdir(f"{scratch}/out") if p.endswith(".csv")]
    assert files and all(Path(f"{scratch}/out/{p}").read_text().startswith("name,age,") for p in files)
    back = read_csv(spark, f"{scratch}/out", schema=df.schema)

    def law(value):
        if isinstance(value, str):
            trimmed = value.strip(" \t")
            return trimmed or None
        return value

    expected = [tuple(law(v) for v in row) for row in df.collect()]
    assert multiset(back.collect()) == multiset(expected)


def test_save_modes(spark, scratch):
    df = spark.createDataFrame(extract_rows(), EXTRACT)
    first, second = df.where("batch_id < 20250101"), df.where("batch_id >= 20250101")
    path = f"{scratch}/t"
    assert write_table(first, TargetSpec(path))
    assert write_table(second, TargetSpec(path, mode="append"))
    assert read_parquet(spark, path).count() == 5
    assert not write_table(second, TargetSpec(path, mode="ignore"))
    assert read_parquet(spark, path).count() == 5
    with pytest.raises(Exception):
        write_table(second, TargetSpec(path, mode="errorifexists"))
    assert write_table(second, TargetSpec(path, mode="overwrite"))
    assert multiset(read_parquet(spark, path).collect()) == multiset(second.collect())
    with pytest.raises(SettingError):
        write_table(second, TargetSpec(path, mode="merge"))


def test_partitioned_write_keeps_exact_values(spark, scratch):
    df = spark.createDataFrame(extract_rows(), EXTRACT)
    write_table(df, TargetSpec(f"{scratch}/p", partition_by=("Department",)))
    folders = sorted(p for p in os.listdir(f"{scratch}/p") if p.startswith("department="))
    assert "department=Customer Care" in folders and "department=customer care" in folders
    schema = "name string, age int, email string, salary string, hire_date string, batch_id bigint, extracted_at timestamp, department string"
    back = read_parquet(spark, f"{scratch}/p", schema=schema)
    hot = back.where(F.col("department") == "Customer Care").collect()
    assert [r.name for r in hot] == ["  Ada  "]
    # NULL and the empty string share the default partition and read back as NULL.
    assert back.where(F.col("department").isNull()).count() == 2


def test_partition_columns_resolve_case_insensitively(spark):
    df = spark.createDataFrame([(1, "x")], "a int, department string")
    assert resolve_partition_columns(df, ["Department"]) == ["department"]
    with pytest.raises(ValueError):
        resolve_partition_columns(df, ["missing"])


def test_convert_copies_rows_and_counts_them(spark, scratch):
    write_lines(f"{scratch}/csv", "a.csv", CSV_LINES)
    source = SourceSpec(f"{scratch}/csv", "csv")
    n = convert(spark, source, TargetSpec(f"{scratch}/pq", "parquet"))
    assert n == 7
    assert multiset(read_parquet(spark, f"{scratch}/pq").collect()) == multiset(read_table(spark, source).collect())


def test_count_rows_equals_the_typed_read(spark, scratch):
    from tidyflow.sources.readers import count_rows

    write_lines(f"{scratch}/csv", "a.csv", CSV_LINES + [BAD_AGE_LINE])
    # Made-up feed lines, one cut short.
    write_lines(f"{scratch}/json", "a.json", ['{"name": "a", "age": 1}', "", '{"name": "b", "age": "x"}', '{"name": "c'])
    for spec in [SourceSpec(f"{scratch}/csv", "csv"), SourceSpec(f"{scratch}/json", "json"),
                 SourceSpec(f"{scratch}/csv", "csv", {"mode": "DROPMALFORMED"}, RAW_EMPLOYEE_SCHEMA)]:
        assert count_rows(spark, spec) == read_table(spark, spec).count()


def test_dropped_csv_lines_are_the_same_whatever_is_read(spark, scratch):
    # Made-up export: a bad age, a short line and a long one among two good lines.
    lines = ["name,age,pay", "Ada,31,$1", "Bo,old,$2", "Cy,40", "Di,50,$3,x", "Ed,60,$4"]
    (Path(scratch) / "staff.csv").write_text("\n".join(lines) + "\n")
    spec = SourceSpec(scratch, "csv", {"mode": "DROPMALFORMED"}, "name string, age int, pay string")
    df = read_table(spark, spec)
    assert df.count() == len(df.collect()) == len(df.select("name").collect()) == count_rows(spark, spec) == 2


def test_cut_json_line_keeps_no_value(spark, scratch):
    # Made-up feed: one whole line, and the same line cut at every place.
    line = '{"name": "Ada", "age": 31, "manager": {"name": "Bo"}}'
    text = "\n".join([line, *(line[:i] for i in range(1, len(line)))])
    (Path(scratch) / "feed.json").write_text(text + "\n")
    rows = read_json(spark, scratch).collect()
    assert len(rows) == len(line)
    assert [r.name for r in rows if r.corrupt_record is None] == ["Ada"]
    assert all(v is None for r in rows if r.corrupt_record for k, v in r.asDict().items() if k != "corrupt_record")
