"""The employee job as Structured Streaming queries over arriving files.

Arriving employee files are read with Spark's file stream source, which
remembers in its checkpoint which files it has processed. Every output is
written so that a restart from the same checkpoint neither loses nor repeats
a row:

* the detail table and the quarantine of rejected rows use the file sink,
  which records each micro-batch's files in its own log and skips a batch
  it has already committed;
* the summaries are streaming aggregations whose running state lives in the
  checkpoint's state store; each micro-batch adds the complete current result
  to the summary table as a new version, which makes a replayed batch
  harmless. ``read_summary`` reads the newest finished one.

No watermark is set, so rows that arrive late are counted in full. The
aggregation state holds one entry per group (department, or band pair), so
it grows with the number of distinct groups, not with the number of rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidyflow.operators.records import flag_records, rejected_detail, transform_records
from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.operators.summaries import band_summary, department_summary
from tidyflow.sources.formats import resolve_format

# Trigger that processes everything available in bounded micro-batches and
# then stops: the usual way to run a stream as a scheduled job.
AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}

# State partitions of a summary stream. Its state holds one entry per group
# (a department, or a band pair), and the rows shuffled into it are partial
# aggregates, one per group per task, so a few partitions suffice at any
# input size.
SUMMARY_STATE_PARTITIONS = 8

# Names the folders of a summary's versions.
VERSION = "summary_version"


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files that arrive under ``path``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. A schema is required, as for any file stream. CSV files
    are read with a header row unless ``options`` say otherwise.
    """
    fmt = resolve_format(file_format)
    merged = {**({"header": "true"} if fmt == "csv" else {}), **(options or {})}
    reader = spark.readStream.format(fmt).schema(schema).options(**{k: str(v) for k, v in merged.items()})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _append_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping[str, object],
    query_name: str | None,
) -> StreamingQuery:
    """Start appending ``rows`` to Parquet files at ``path`` through the file sink."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def ingest_detail(
    arrivals: DataFrame,
    detail_path: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    query_name: str | None = None,
) -> StreamingQuery:
    """Clean, band and validate arriving rows; append valid ones as Parquet.

    ``processed_at`` is the micro-batch's time: the same for every row of a
    micro-batch, later for later ones.
    """
    valid = transform_records(arrivals, rules, processed_at=F.current_timestamp())
    return _append_files(valid, detail_path, checkpoint, trigger, query_name)


def quarantine_rejected(
    arrivals: DataFrame,
    rejected_path: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the arriving rows that validation drops, with one flag per
    failed rule, to a Parquet quarantine table (exactly once, like the
    detail ingest)."""
    rejected = rejected_detail(flag_records(arrivals, rules), rules)
    return _append_files(rejected, rejected_path, checkpoint, trigger, query_name)


def add_version(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that adds each result to ``path`` as a version of its own.

    A version is one file, which appears when it is complete, and no version
    is changed later, so readers always find a whole summary. Versions are
    ordered by micro-batch, whatever the clocks of the machines that ran them
    say, and by time only where a micro-batch was repeated. A stream that
    starts over with a new checkpoint therefore needs a new ``path``. Old
    versions are kept until their folders are removed from outside.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.repartition(1).write.parquet(f"{path}/{VERSION}=batch-{epoch:012d}-{time.time_ns():020d}")

    return write


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the summary that a stream maintains at ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == newest).drop(VERSION)


def _start_with_partitions(spark: SparkSession, partitions: int, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream whose stateful shuffle uses ``partitions`` partitions.

    Spark fixes a stream's state partitions from the session's shuffle
    setting when the stream first starts (a restart reads them back from
    the checkpoint), and the running stream keeps its own copy of the
    session settings, so the setting is changed only around ``start``.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def _maintain(
    summary: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: Mapping[str, object],
    query_name: str | None,
    state_partitions: int,
) -> StreamingQuery:
    writer = (
        summary.writeStream.outputMode("complete")
        .foreachBatch(add_version(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _start_with_partitions(summary.sparkSession, state_partitions, writer.start)


def maintain_department_summary(
    arrivals: DataFrame,
    table_path: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    query_name: str | None = None,
    state_partitions: int = SUMMARY_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep ``department_summary`` of all valid rows so far at ``table_path``, for ``read_summary``."""
    summary = department_summary(transform_records(arrivals, rules))
    return _maintain(summary, table_path, checkpoint, trigger, query_name, state_partitions)


def maintain_band_summary(
    arrivals: DataFrame,
    table_path: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    query_name: str | None = None,
    state_partitions: int = SUMMARY_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep ``band_summary`` of all valid rows so far at ``table_path``, for ``read_summary``."""
    summary = band_summary(transform_records(arrivals, rules))
    return _maintain(summary, table_path, checkpoint, trigger, query_name, state_partitions)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process all input available now, then stop the query.

    Works for an ``availableNow`` query (which stops by itself) and for a
    query with a processing-time trigger alike; a failure of the query is
    raised here.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
