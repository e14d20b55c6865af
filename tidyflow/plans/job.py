"""The employee job: read, clean, band, validate, summarise, write three outputs.

A run:

1. checks every format, save mode and path of the spec, before any I/O;
2. reads the source, or several, and cleans, bands and flags every row, lazily;
3. writes the valid rows to the detail target (and, when asked, the
   invalid ones to a quarantine target), and counts all rows on the way;
4. folds the detail target into a small cube keyed by department and bands,
   so that the source is parsed only once;
5. rolls both summaries up from the cube, sorted, into their own targets.

A detail target that doesn't give back just this run's rows, since it holds
earlier ones, is partitioned or is text, can't serve step 4. The source is
then read again, or its cleaned rows are kept on the executors.

Rows are counted in the stage that writes, whose counts Spark takes once per
task, or else from the data. So they stay exact when lost executors make
Spark re-run tasks.

The writes are not atomic: if the run stops part-way, earlier targets keep
what was written. A rerun in overwrite mode replaces all three.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.records import (
    DETAIL_COLUMNS,
    FAILURE_FLAGS,
    PERSON_COLUMNS,
    VALID_FLAG,
    flag_records,
    rejected_detail,
    run_instant,
    valid_detail,
)
from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.operators.summaries import (
    band_order,
    department_order,
    band_summary_from_cube,
    department_summary_from_cube,
    sorted_small,
    summary_cube,
)
from tidyflow.sources.formats import Format, SettingError
from tidyflow.sources.readers import SourceSpec, read_table
from tidyflow.sources.workspace import qualified
from tidyflow.sources.writers import TargetSpec, write_table

log = logging.getLogger(__name__)

# Names of the three outputs, in the order they are written.
TARGET_NAMES = ("detail", "department_summary", "band_summary")

# Columns of each output, which partition names must come from.
TARGET_COLUMNS = {
    "detail": DETAIL_COLUMNS,
    "department_summary": ("department", "employee_count", "avg_salary", "total_salary"),
    "band_summary": ("age_group", "salary_category", "count"),
    "rejected": PERSON_COLUMNS + ("salary_category", "age_group") + FAILURE_FLAGS,
}

# Where the summary step gets the rows from: the detail target if that holds
# just this run's rows and otherwise the source, always the source again, or
# executor memory and disk.
REUSE_DETAIL = "detail"
REUSE_RESCAN = "rescan"
REUSE_CACHE = "cache"

# How many equal rows a row of a distinct run stands for.
COPIES = "copies"


@dataclass(frozen=True)
class JobSpec:
    """One run's source or sources, rules and three targets.

    ``rejected`` optionally names a fourth target, a quarantine for the rows
    validation drops, each with one flag per failed rule. With ``distinct``,
    rows that agree in all six cleaned columns (NULL with NULL, NaN with NaN)
    are one record, in the detail and in the summaries.
    """

    source: SourceSpec | Sequence[SourceSpec]
    detail: TargetSpec
    department_summary: TargetSpec
    band_summary: TargetSpec
    rules: Rules = DEFAULT_RULES
    rejected: TargetSpec | None = None
    distinct: bool = False

    def sources(self) -> tuple[SourceSpec, ...]:
        return (self.source,) if isinstance(self.source, SourceSpec) else tuple(self.source)

    def detail_is_whole(self) -> bool:
        """Whether the detail target will hold exactly this run's rows, value for value."""
        target = self.detail
        return target.resolved_format() == "parquet" and target.resolved_mode() not in ("append", "ignore") and not target.partition_by

    def targets(self) -> dict[str, TargetSpec]:
        named = dict(zip(TARGET_NAMES, (self.detail, self.department_summary, self.band_summary)))
        if self.rejected is not None:
            named["rejected"] = self.rejected
        return named

    def validate(self, spark: SparkSession | None = None) -> "JobSpec":
        """Refuse the spec before any data moves.

        Every format and save mode must be known, and every partition column
        must be a column of its target. With a session, paths are
        also qualified and compared: no target may equal or contain another
        target or the source, since overwriting a folder that is still being
        read deletes the input.
        """
        if not self.sources():
            raise SettingError("no source is given")
        for source in self.sources():
            source.resolved_format()
        for name, target in self.targets().items():
            try:
                target.resolved_format()
                target.resolved_mode()
            except SettingError as err:
                raise SettingError(f"target {name}: {err}") from None
            known = {c.lower() for c in TARGET_COLUMNS[name]}
            for column in target.partition_by or ():
                if not isinstance(column, str) or column.lower() not in known:
                    raise SettingError(f"target {name}: cannot partition by {column!r}")
        if spark is not None:
            sources = [p for s in self.sources() for p in ([s.path] if isinstance(s.path, str) else s.path)]
            named = [(f"source {p}", qualified(spark, _glob_root(p))) for p in sources]
            named += [(f"target {n}", qualified(spark, t.path)) for n, t in self.targets().items()]
            for i, (name_a, a) in enumerate(named):
                for name_b, b in named[i + 1 :]:
                    if name_a.startswith("source") and name_b.startswith("source"):
                        continue
                    if a == b or a.startswith(b + "/") or b.startswith(a + "/"):
                        raise SettingError(f"{name_a} and {name_b} overlap: {a}, {b}")
        return self


def _glob_root(path: str) -> str:
    """The folder a glob path reads under: the part before its first glob component."""
    parts = path.split("/")
    for i, part in enumerate(parts):
        if any(ch in part for ch in "*?[{"):
            return "/".join(parts[:i]) or "/"
    return path


@dataclass(frozen=True)
class JobReport:
    """What a run did. ``rows_kept`` differs from ``rows_valid`` in a distinct run only."""

    rows_read: int
    rows_valid: int
    processed_at: datetime
    written: tuple[str, ...] = field(default_factory=tuple)
    rows_kept: int = 0


def default_job(
    source: str | Sequence[str] | SourceSpec | Sequence[SourceSpec],
    output_root: str,
    source_format: Format | str = Format.CSV,
    rules: Rules = DEFAULT_RULES,
    mode: str = "overwrite",
    detail_partitions: Sequence[str] = (),
    distinct: bool = False,
) -> JobSpec:
    """The standard layout: detail and department summary as Parquet, the
    band summary as CSV, all under ``output_root``.

    ``source`` is a path or several in ``source_format``, or one ``SourceSpec``
    or several, each with its own format, reader options and schema.
    """
    root = output_root.rstrip("/")
    paths = isinstance(source, str) or (not isinstance(source, SourceSpec) and all(isinstance(s, str) for s in source))
    return JobSpec(
        source=SourceSpec(source, source_format) if paths else source,
        detail=TargetSpec(f"{root}/transformed_employees", Format.PARQUET, mode, tuple(detail_partitions)),
        department_summary=TargetSpec(f"{root}/department_summary", Format.PARQUET, mode),
        band_summary=TargetSpec(f"{root}/age_group_summary", Format.CSV, mode),
        rules=rules,
        distinct=distinct,
    )


def _flagged(spark: SparkSession, spec: JobSpec, instant: datetime, carry: Sequence[str] = ()) -> DataFrame:
    """All rows of all sources, cleaned, banded and flagged."""
    parts = [flag_records(read_table(spark, source), spec.rules, instant, carry) for source in spec.sources()]
    if len(parts) > 1:  # inferred types differ between sources
        parts = [p.withColumns({"age": F.col("age").cast("long"), "hire_date": F.col("hire_date").cast("string")}) for p in parts]
    return reduce(DataFrame.unionByName, parts)


def _merged(flagged: DataFrame) -> DataFrame:
    """Equal rows as one, with their number."""
    return flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias(COPIES))


def _row_counts(copies: Column) -> tuple[Column, Column, Column]:
    """Rows read, valid and kept, where each row stands for ``copies``."""
    return (
        F.sum(copies).alias("rows_read"),
        F.sum(F.when(F.col(VALID_FLAG), copies)).alias("rows_valid"),
        F.count(F.when(F.col(VALID_FLAG), 1)).alias("rows_kept"),
    )


def write_summaries(
    cube: DataFrame,
    department_summary: TargetSpec,
    band_summary: TargetSpec,
    done: Callable[[str, bool], None] = lambda name, wrote: None,
) -> None:
    """Both summaries from a cube of the valid rows, to their targets; ``done`` is told of each."""
    depts = sorted_small(department_summary_from_cube(cube), department_order())
    done("department_summary", write_table(depts, department_summary))
    bands = sorted_small(band_summary_from_cube(cube), band_order())
    done("band_summary", write_table(bands, band_summary))


def _counts(cube: DataFrame) -> tuple[int, int]:
    """Rows read and rows valid, summed from a cube keyed by validity."""
    totals = cube.agg(
        F.sum("rows").alias("read"),
        F.sum(F.when(F.col(VALID_FLAG), F.col("rows"))).alias("valid"),
    ).first()
    return int(totals["read"] or 0), int(totals["valid"] or 0)


def _check_reuse(reuse: str) -> None:
    if reuse not in (REUSE_DETAIL, REUSE_RESCAN, REUSE_CACHE):
        raise ValueError(f"reuse must be {REUSE_DETAIL!r}, {REUSE_RESCAN!r} or {REUSE_CACHE!r}")


def run_job(
    spark: SparkSession,
    spec: JobSpec,
    processed_at: datetime | None = None,
    after_write: Callable[[str, TargetSpec], None] | None = None,
    reuse: str = REUSE_DETAIL,
) -> JobReport:
    """Run ``spec`` once and return its counts.

    ``processed_at`` fixes the stamp of every row (default: now). The
    optional ``after_write`` is called with each target's name once that
    target is written; an exception from it stops the run there, leaving
    earlier targets as written.

    ``reuse`` says where the summaries get their rows from. ``"detail"``
    (default) reads the detail target, if it holds exactly this run's rows,
    and else does as ``"rescan"``, which reads the source once more with the
    schema already found. ``"cache"`` keeps the cleaned rows on the executors
    (memory, then local disk), for a small source that is slow to read.
    """
    spec.validate(spark)
    _check_reuse(reuse)
    instant = run_instant(processed_at)
    flagged = _flagged(spark, spec, instant)
    rows = _merged(flagged) if spec.distinct else flagged
    if reuse == REUSE_CACHE:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    counts = _row_counts(F.col(COPIES) if spec.distinct else F.lit(1))
    from_detail = reuse == REUSE_DETAIL and spec.detail_is_whole()
    cube = None
    written: list[str] = []

    def done(name: str, did_write: bool) -> None:
        if did_write:
            written.append(name)
        if after_write is not None:
            after_write(name, spec.targets()[name])

    try:
        if from_detail:
            seen = Observation()
            done("detail", write_table(valid_detail(rows.observe(seen, *counts)), spec.detail))
        else:
            done("detail", write_table(valid_detail(rows), spec.detail))
        if spec.rejected is not None:
            done("rejected", write_table(rejected_detail(flagged, spec.rules), spec.rejected))
        if from_detail:
            totals = seen.get
            detail = read_table(spark, SourceSpec(spec.detail.path, Format.PARQUET, schema=valid_detail(rows).schema))
            cube = summary_cube(detail).persist(StorageLevel.MEMORY_AND_DISK)
            write_summaries(cube, spec.department_summary, spec.band_summary, done)
        else:
            cube = summary_cube(rows, (VALID_FLAG,)).persist(StorageLevel.MEMORY_AND_DISK)
            if spec.distinct:
                totals = rows.agg(*counts).first().asDict()
            else:
                rows_read, rows_valid = _counts(cube)
                totals = {"rows_read": rows_read, "rows_valid": rows_valid, "rows_kept": rows_valid}
            write_summaries(cube.where(F.col(VALID_FLAG)), spec.department_summary, spec.band_summary, done)
    finally:
        if cube is not None:
            cube.unpersist()
        if reuse == REUSE_CACHE:
            rows.unpersist()
    read, valid, kept = (int(totals[c] or 0) for c in ("rows_read", "rows_valid", "rows_kept"))
    log.info("employee job: %d rows read, %d valid, %d kept, wrote %s", read, valid, kept, ", ".join(written) or "nothing")
    return JobReport(read, valid, instant, tuple(written), kept)


def run_batches(
    spark: SparkSession,
    spec: JobSpec,
    batch_column: str = "batch_id",
    processed_at: datetime | None = None,
    reuse: str = REUSE_RESCAN,
) -> JobReport:
    """Append every delivery batch of the source to the three targets at once.

    The targets end exactly as if the job had run once per batch value, in
    ascending order, in append mode: the detail target gains every batch's
    valid rows, and each summary target gains that batch's summary rows
    (so a department has one summary row per batch in which it has valid
    rows). Instead of one scan and four jobs per batch, the batch key is
    carried through the transform and added to the cube's keys, so the
    whole backfill is one pass over the source for the detail and one for
    the cube. Each target is appended once; the batch key is dropped before
    writing. All targets must be in append mode.
    """
    spec.validate(spark)
    for name, target in spec.targets().items():
        if target.resolved_mode() != "append":
            raise SettingError(f"target {name}: a batch backfill appends, mode is {target.mode!r}")
    if spec.distinct:
        raise SettingError("a batch backfill keeps repeated records")
    _check_reuse(reuse)
    instant = run_instant(processed_at)
    flagged = _flagged(spark, spec, instant, carry=(batch_column,))
    if reuse == REUSE_CACHE:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    cube = None
    try:
        write_table(valid_detail(flagged), spec.detail)
        cube = summary_cube(flagged, (batch_column, VALID_FLAG)).persist(StorageLevel.MEMORY_AND_DISK)
        rows_read, rows_valid = _counts(cube)
        valid_cube = cube.where(F.col(VALID_FLAG))
        write_table(department_summary_from_cube(valid_cube, (batch_column,)).drop(batch_column), spec.department_summary)
        write_table(band_summary_from_cube(valid_cube, (batch_column,)).drop(batch_column), spec.band_summary)
    finally:
        if cube is not None:
            cube.unpersist()
        if reuse == REUSE_CACHE:
            flagged.unpersist()
    log.info("batch backfill: %d rows read, %d valid", rows_read, rows_valid)
    return JobReport(rows_read, rows_valid, instant, TARGET_NAMES, rows_valid)
