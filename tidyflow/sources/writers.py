"""Writers for job targets: a path, a format, a save mode and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation

from tidyflow.sources.formats import Format, resolve_format, resolve_mode
from tidyflow.sources.workspace import path_exists

# Options of the CSV writer unless the caller overrides them.
CSV_WRITE_DEFAULTS = {"header": "true"}


@dataclass(frozen=True)
class TargetSpec:
    """Where and how one output is written.

    ``mode`` is one of overwrite (default), append, ignore, error,
    errorifexists or default. ``partition_by`` names columns that get one
    folder per value; names are matched case-insensitively to the frame.
    """

    path: str
    format: Format | str = Format.PARQUET
    mode: str = "overwrite"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def resolved_format(self) -> str:
        return resolve_format(self.format)

    def resolved_mode(self) -> str:
        return resolve_mode(self.mode)


def resolve_partition_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Map partition names to the frame's own spelling; unknown names raise."""
    by_lower = {c.lower(): c for c in df.columns}
    resolved = []
    for name in names or ():
        if not isinstance(name, str) or name.lower() not in by_lower:
            raise ValueError(f"cannot partition by {name!r}: columns are {df.columns}")
        resolved.append(by_lower[name.lower()])
    return resolved


def write_table(
    df: DataFrame,
    spec: TargetSpec,
    observe: tuple[Observation, Column] | None = None,
) -> bool:
    """Write ``df`` to ``spec``; return False when ignore mode left it alone.

    A partitioned write first rebalances the rows on the partition columns:
    each value's rows then come from few tasks, so the target holds few
    files per folder, and adaptive execution splits a value that holds a
    large share of the rows over several tasks instead of one.

    ``observe`` (an ``Observation`` and its metric) is attached after any
    rebalance, in the stage that writes. Spark applies that stage's metric
    updates once per task even when lost executors make it re-run earlier
    stages, so the metric counts each written row exactly once.
    """
    fmt = spec.resolved_format()
    mode = spec.resolved_mode()
    if mode == "ignore" and path_exists(df.sparkSession, spec.path):
        return False
    partition_cols = resolve_partition_columns(df, spec.partition_by)
    options = {**(CSV_WRITE_DEFAULTS if fmt == "csv" else {}), **spec.options}
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    if observe is not None:
        df = df.observe(*observe)
    writer = df.write.format(fmt).mode(mode).options(**{k: str(v) for k, v in options.items()})
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(spec.path)
    return True
