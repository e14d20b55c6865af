"""Streaming ingest and summaries across a stop and a restart."""

from __future__ import annotations

import os

from tidyflow.operators import records, summaries
from tidyflow.sources.readers import read_parquet
from tidyflow.streaming import ingest

from row_sets import multiset

EXTRACT = "name string, age int, email string, salary string, department string, hire_date string, batch_id bigint"


def batch(batch_id, n, offset):
    # Made-up arriving records, some invalid.
    return [
        (f"p{offset + i}", [17, 30, 55, None][i % 4], f"p{i}@x" if i % 5 else "nope", ["$60,000", "$40,000.50", "n/a"][i % 3],
         ["Care", "Billing", None][i % 3], "2020-01-01", batch_id)
        for i in range(n)
    ]


def land(spark, landing, rows):
    spark.createDataFrame(rows, EXTRACT).write.mode("append").parquet(landing)


def run_twice(spark, scratch, start):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    first = batch(20240101, 20, 0) + batch(20240102, 15, 100)
    second = batch(20250101, 25, 200) + first[:3]  # repeats arrive again later
    land(spark, landing, first[:20])
    land(spark, landing, first[20:])
    schema = spark.createDataFrame([], EXTRACT).schema
    ingest.run_until_caught_up(start(ingest.read_arrivals(spark, landing, schema, max_files_per_trigger=1), table, checkpoint))
    land(spark, landing, second)
    # A restart reads only the new files; nothing is lost or counted twice.
    ingest.run_until_caught_up(start(ingest.read_arrivals(spark, landing, schema, max_files_per_trigger=1), table, checkpoint))
    return table, spark.createDataFrame(first + second, EXTRACT)


def test_detail_ingest_survives_a_restart(spark, scratch):
    table, everything = run_twice(spark, scratch, ingest.ingest_detail)
    got = read_parquet(spark, table).drop("processed_at")
    expected = records.transform_records(everything).drop("processed_at")
    assert multiset(got.collect()) == multiset(expected.collect())


def test_department_summary_stays_current(spark, scratch):
    table, everything = run_twice(spark, scratch, ingest.maintain_department_summary)
    expected = summaries.department_summary(records.transform_records(everything))
    assert multiset(ingest.read_summary(spark, table).collect()) == multiset(expected.collect())


def test_band_summary_stays_current(spark, scratch):
    table, everything = run_twice(spark, scratch, ingest.maintain_band_summary)
    expected = summaries.band_summary(records.transform_records(everything))
    assert multiset(ingest.read_summary(spark, table).collect()) == multiset(expected.collect())


def test_a_processing_time_trigger_also_catches_up(spark, scratch):
    landing = f"{scratch}/landing"
    rows = batch(20240101, 12, 0)
    land(spark, landing, rows)
    schema = spark.createDataFrame([], EXTRACT).schema
    arrivals = ingest.read_arrivals(spark, landing, schema)
    query = ingest.maintain_band_summary(arrivals, f"{scratch}/table", f"{scratch}/ckpt", trigger={"processingTime": "1 second"})
    ingest.run_until_caught_up(query)
    assert not query.isActive
    expected = summaries.band_summary(records.transform_records(spark.createDataFrame(rows, EXTRACT)))
    assert multiset(ingest.read_summary(spark, f"{scratch}/table").collect()) == multiset(expected.collect())


def test_detail_rows_carry_their_micro_batch_time(spark, scratch):
    table, _ = run_twice(spark, scratch, ingest.ingest_detail)
    stamps = {r.processed_at for r in read_parquet(spark, table).select("processed_at").distinct().collect()}
    files = [p for p in os.listdir(f"{scratch}/landing") if p.endswith(".parquet")]
    # One file per micro-batch here, so at most one stamp per landed file.
    assert 1 < len(stamps) <= len(files)


def test_quarantine_stream_survives_a_restart(spark, scratch):
    table, everything = run_twice(spark, scratch, ingest.quarantine_rejected)
    expected = records.rejected_records(everything)
    assert multiset(read_parquet(spark, table).collect()) == multiset(expected.collect())


def test_csv_arrivals_are_read_with_their_header(spark, scratch):
    from tidyflow.sources.readers import RAW_EMPLOYEE_SCHEMA

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.csv", "w") as out:
        out.write('name,age,email,salary,department,hire_date\nAda,40,a@x,"$65,000",D,2020-01-01\nBo,17,b@x,$5000,D,2020-01-01\n')
    arrivals = ingest.read_arrivals(spark, f"{scratch}/landing", RAW_EMPLOYEE_SCHEMA, "csv")
    ingest.run_until_caught_up(ingest.ingest_detail(arrivals, f"{scratch}/detail", f"{scratch}/ckpt"))
    assert [r.name for r in read_parquet(spark, f"{scratch}/detail").collect()] == ["ADA"]


def test_summary_state_partitions_do_not_follow_the_session_setting(spark, scratch):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        table, everything = run_twice(spark, scratch, ingest.maintain_band_summary)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    state = f"{scratch}/checkpoint/state/0"
    assert len([p for p in os.listdir(state) if p.isdigit()]) == ingest.SUMMARY_STATE_PARTITIONS
    expected = summaries.band_summary(records.transform_records(everything))
    assert multiset(ingest.read_summary(spark, table).collect()) == multiset(expected.collect())


def test_a_summary_stays_readable_while_the_next_is_written(spark, scratch):
    add = ingest.add_version(f"{scratch}/table")
    add(spark.createDataFrame([("Care", 1), ("Billing", 2)], "department string, n int"), 0)
    seen = ingest.read_summary(spark, f"{scratch}/table")
    add(spark.createDataFrame([("Care", 3)], "department string, n int"), 1)
    os.makedirs(f"{scratch}/table/{ingest.VERSION}=batch-999999999999-{0:020d}/_temporary/0")  # a write that has only begun
    assert sorted(map(tuple, seen.collect())) == [("Billing", 2), ("Care", 1)]
    assert [tuple(r) for r in ingest.read_summary(spark, f"{scratch}/table").collect()] == [("Care", 3)]


def test_the_newest_summary_is_that_of_the_last_micro_batch_whatever_the_clock(spark, scratch, monkeypatch):
    add = ingest.add_version(f"{scratch}/table")
    for epoch, clock, n in [(9, 500, 1), (10, 300, 2), (10, 400, 3)]:  # the clock was set back before batch 10, which ran twice
        monkeypatch.setattr(ingest.time, "time_ns", lambda clock=clock: clock)
        add(spark.createDataFrame([("Care", n)], "department string, n int"), epoch)
    assert [tuple(r) for r in ingest.read_summary(spark, f"{scratch}/table").collect()] == [("Care", 3)]
