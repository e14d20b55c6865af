"""Line checks against a plain Python count and against the file reader."""

from __future__ import annotations

import os

import pytest

from tidyflow.operators.lines import csv_malformed_lines, json_corrupt_lines
from tidyflow.sources.readers import SourceSpec, count_rows, read_json

from row_sets import tables


def python_field_count(line: str) -> int:
    fields, quoted = 1, False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields += 1
    return fields


def test_csv_field_count_matches_a_character_scan(spark):
    lines = [
        ("f", 1, "name,age,email,salary,department,hire_date"),
        ("f", 2, 'a,1,e,"$1,000",d,h'),
        ("f", 3, "a,1,e,$1,000,d,h"),
        ("f", 4, "a,1,e"),
        ("f", 5, ""),
        ("f", 6, '"Last, First",1,e,$5,d,h,legacy'),
        ("f", 7, 'a,1,"unclosed, quote,x,y'),
        ("g", 1, "a,b"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r.field_count for r in csv_malformed_lines(df).collect()}
    expected = {
        (f, n): python_field_count(text)
        for f, n, text in lines
        if n != 1 and text != "" and python_field_count(text) != 6
    }
    assert got == expected


def test_csv_field_count_on_the_export_lines(spark):
    lines = spark.read.parquet(f"{tables('sf0.001')}/employee_csv_lines.parquet")
    got = {(r.file_name, r.line_no): r.field_count for r in csv_malformed_lines(lines).collect()}
    expected = {}
    for r in lines.collect():
        if r.line_no != 1 and r.line != "" and python_field_count(r.line) != 6:
            expected[(r.file_name, r.line_no)] = python_field_count(r.line)
    assert got == expected and got


def test_json_corrupt_lines_are_those_the_reader_marks(spark, scratch):
    lines = spark.read.parquet(f"{tables('sf0.01')}/employee_json_lines.parquet")
    rows = lines.orderBy("file_name", "line_no").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    os.makedirs(f"{scratch}/feed")
    for name, file_rows in by_file.items():
        with open(f"{scratch}/feed/{name}", "w") as out:
            out.write("\n".join(r.line for r in file_rows))
    read = read_json(spark, f"{scratch}/feed").cache()
    marked = sorted(r.corrupt_record for r in read.where("corrupt_record IS NOT NULL").collect())
    found = json_corrupt_lines(lines).collect()
    assert sorted(r.line for r in found) == marked and marked
    assert all(set(r.asDict()) == {"file_name", "line_no", "line"} for r in found)


# Made-up feed lines that are one JSON object each, and others that are not, many of them broken on purpose.
GOOD_LINES = [
    '{"a": 1}', "{'a': 'single'}", '  {"a": {"b": [1, 2]}}  ', "{}", '{"a": null}', '{"a": "] x"}', '{"a": 65000.50}', '{"a": "\\u00e9"}', '\t{"b": "x", "a": "1.50"}',
]
BAD_LINES = [
    '{"a": "cut', '{"a": 1', "not json", '"just a string"', "5", "null", "[]", '[{"a": 1}]', '[{"a": 1}, {"a": 2}]', '{"a": 1} tail', '{"a": 1}{"b": 2}',
    '{"a": 1}, {"a": 2}', '{"a": 1}] x', '{"a": NaN}', '{"a": -Infinity}', '{"a": 1,}', "   ", "\t", '{"a": 01}', "{a: 1}",
]


def test_json_corrupt_lines_are_those_that_are_not_one_object(spark):
    lines = [("f", i, line) for i, line in enumerate([*GOOD_LINES, "", *BAD_LINES])]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    assert [r.line for r in json_corrupt_lines(df).orderBy("line_no").collect()] == BAD_LINES


def test_json_reader_gives_one_row_per_line(spark, scratch):
    with open(f"{scratch}/feed.json", "w") as out:
        out.write("\n".join([*GOOD_LINES, "", *BAD_LINES, ""]))
    read = read_json(spark, f"{scratch}/feed.json")
    rows = read.collect()
    assert len(rows) == len(GOOD_LINES) + len(BAD_LINES)
    assert [r.corrupt_record for r in rows if r.corrupt_record is not None] == BAD_LINES
    assert all(r.a is None and r.b is None for r in rows if r.corrupt_record is not None)
    # numbers keep their spelling in a text column
    assert [r.a for r in rows[: len(GOOD_LINES)]] == ["1", "single", '{"b":[1,2]}', None, None, "] x", "65000.50", "é", "1.50"]
    assert read_json(spark, f"{scratch}/feed.json", {"mode": "DROPMALFORMED"}).count() == len(GOOD_LINES)
    assert count_rows(spark, SourceSpec(f"{scratch}/feed.json", "json")) == len(rows)
    with pytest.raises(Exception, match="not one JSON object"):
        read_json(spark, f"{scratch}/feed.json", {"mode": "FAILFAST"}).collect()


def test_json_reader_with_a_schema(spark, scratch):
    with open(f"{scratch}/feed.json", "w") as out:
        out.write('{"a": 7, "b": "x"}\n{"a": "seven"}\n{"a": 1')
    assert [tuple(r) for r in read_json(spark, f"{scratch}/feed.json", schema="b string, a int").collect()] == [("x", 7), (None, None), (None, None)]
