"""Each ready-made job against its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tidyflow.plans import queries, sql

from row_sets import multiset, tables

TABLE_NAMES = ("employees", "etl_runs", "employee_csv_lines", "employee_json_lines", "employee_changes")

# Reference queries named for what they compute rather than for their job.
JOB_OF = {
    "department_summary_per_batch": "employee_etl_append_batches",
    "transform_records_unstamped": "transform_records",
    "transform_custom_rules_unstamped": "transform_custom_rules",
    "employee_etl_deduplicated_unstamped": "employee_etl_deduplicated",
}

# Queries that only serve others.
PARTS = ("employee_timeline",)

# Columns a job returns that no reference query can state: the run's clock.
UNSTATED = ("processed_at",)


def job(name: str):
    return getattr(queries, f"{JOB_OF.get(name, name)}_query")


def plain(value):
    """DuckDB returns aware timestamps for UTC columns; Spark returns naive UTC ones."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = tables(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", [n for n in sql.names() if n not in PARTS])
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    result = job(name)(spark, folder)
    if name.endswith("_unstamped"):
        result = result.drop(*UNSTATED)
    expected = [tuple(plain(v) for v in row) for row in con.execute(sql.load(name)).fetchall()]
    columns = [d[0] for d in con.description]
    assert result.columns == columns
    assert multiset(result.collect()) == multiset(expected)
