"""Loads into a detail target that earlier loads have filled.

``load_batches`` replaces whole delivery batches, ``publish_batches`` holds bad
ones back, and ``merge_changes`` keeps one row per employee. After each load
the two summaries are computed from the detail target as it then stands.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from tidyflow.operators.changes import FEED_COLUMNS, latest_states
from tidyflow.operators.records import DETAIL_COLUMNS, VALID_FLAG, flag_records, run_instant, valid_detail
from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.operators.summaries import summary_cube
from tidyflow.plans.job import write_summaries
from tidyflow.sources.formats import Format, SettingError
from tidyflow.sources.readers import read_parquet
from tidyflow.sources.workspace import path_exists
from tidyflow.sources.writers import TargetSpec, write_table

# The folder name that Spark gives to rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LoadTargets:
    """Where loads keep the detail, both summaries, held batches and the employees' states."""

    root: str

    @property
    def detail(self) -> str:
        return f"{self.root}/transformed_employees"

    @property
    def held(self) -> str:
        return f"{self.root}/held_batches"

    @property
    def states(self) -> str:
        return f"{self.root}/employee_states"

    @property
    def department_summary(self) -> TargetSpec:
        return TargetSpec(f"{self.root}/department_summary", Format.PARQUET)

    @property
    def band_summary(self) -> TargetSpec:
        return TargetSpec(f"{self.root}/age_group_summary", Format.CSV)

    def summarise(self, detail: DataFrame) -> None:
        """Bring both summaries up to date with the detail target, which is read once."""
        cube = summary_cube(detail).persist()
        try:
            write_summaries(cube, self.department_summary, self.band_summary)
        finally:
            cube.unpersist()


def load_batches(
    deliveries: DataFrame,
    targets: LoadTargets,
    batch_column: str = "batch_id",
    rules: Rules = DEFAULT_RULES,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Load ``deliveries`` so that each batch in them replaces what the detail target held of it.

    Returns the whole detail target, ``batch_column`` last. It has a folder per
    batch, and only those of delivered batches are rewritten. A batch without a
    valid row in its new delivery ends empty. Loading a batch again, or in
    another order, gives the same rows, so a load that failed is just repeated.
    """
    spark = deliveries.sparkSession
    if not isinstance(deliveries.schema[batch_column].dataType, (IntegralType, DateType)):
        raise SettingError(f"batches are told by a whole number or a date, not by {batch_column!r}")
    flagged = flag_records(deliveries, rules, run_instant(processed_at), carry=(batch_column,))
    valid = valid_detail(flagged, (batch_column,))
    write_table(valid, TargetSpec(targets.detail, partition_by=(batch_column,), options={"partitionOverwriteMode": "dynamic"}))
    # Spark leaves folders alone for which there are no new rows
    without_valid = flagged.groupBy(batch_column).agg(F.count_if(VALID_FLAG).alias("rows")).where("rows = 0")
    nothing = spark.createDataFrame([], StructType([f for f in valid.schema if f.name != batch_column]))
    for (batch,) in without_valid.select(batch_column).collect():
        folder = f"{targets.detail}/{batch_column}={NULL_PARTITION if batch is None else batch}"
        if path_exists(spark, folder):
            write_table(nothing, TargetSpec(folder))
    detail = read_parquet(spark, targets.detail, schema=valid.schema)
    targets.summarise(detail)
    return detail


def publish_batches(
    deliveries: DataFrame,
    targets: LoadTargets,
    least_valid_percent: int = 80,
    batch_column: str = "batch_id",
    rules: Rules = DEFAULT_RULES,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Publish the batches of which at least ``least_valid_percent`` of the rows are valid.

    All other batches go whole and unchanged to ``targets.held``, and nothing
    of them reaches the detail or the summaries. Returns the detail target,
    ``batch_column`` last.
    """
    spark = deliveries.sparkSession
    flagged = flag_records(deliveries, rules, run_instant(processed_at), carry=(batch_column,))
    enough = 100 * F.count_if(VALID_FLAG) >= least_valid_percent * F.count(F.lit(1))
    judged = flagged.groupBy(F.col(batch_column).alias("judged")).agg(enough.alias("released")).persist()

    def those(df: DataFrame, released: bool) -> DataFrame:
        chosen = judged.where(F.col("released") == released)
        return df.join(chosen, F.col(batch_column).eqNullSafe(F.col("judged")), "left_semi")

    try:
        write_table(those(deliveries, False), TargetSpec(targets.held))
        valid = valid_detail(those(flagged, True), (batch_column,))
        write_table(valid, TargetSpec(targets.detail))
    finally:
        judged.unpersist()
    detail = read_parquet(spark, targets.detail, schema=valid.schema)
    targets.summarise(detail)
    return detail


def _version(path: str, number: int) -> str:
    return f"{path}/version={number}"


def _newest_version(spark: SparkSession, path: str) -> int:
    """The number of the last version of a table that was written to its end, 0 if there is none."""
    number = 0
    while path_exists(spark, f"{_version(path, number + 1)}/_SUCCESS"):
        number += 1
    return number


def merge_changes(
    changes: DataFrame,
    targets: LoadTargets,
    rules: Rules = DEFAULT_RULES,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Apply a load of the change feed, so that the detail target holds each employee once, as they are now.

    ``targets.states`` keeps every employee's latest state, also if it is
    removed or invalid, so that a late change can't bring an older one back.
    Each load writes these states as a new version, and then the detail from
    it, so a load that stopped part-way is just repeated. Returns the detail
    target, ``employee_id`` first.
    """
    spark = changes.sparkSession
    version = _newest_version(spark, targets.states)
    feed = changes.select(*FEED_COLUMNS)
    if version:
        feed = feed.unionByName(read_parquet(spark, _version(targets.states, version), schema=feed.schema))
    states = _version(targets.states, version + 1)
    write_table(latest_states(feed), TargetSpec(states))
    current = read_parquet(spark, states, schema=feed.schema).where(~F.col("removed"))
    valid = valid_detail(flag_records(current, rules, run_instant(processed_at), carry=("employee_id",)), ("employee_id",))
    valid = valid.select("employee_id", *DETAIL_COLUMNS)
    write_table(valid, TargetSpec(targets.detail))
    detail = read_parquet(spark, targets.detail, schema=valid.schema)
    targets.summarise(detail)
    return detail
