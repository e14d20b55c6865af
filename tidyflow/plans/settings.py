"""Run settings kept as a table: one row per run, every value as text.

The check is a Spark expression over the whole table, so it runs before any
employee data is read. Turning accepted rows into ``JobSpec`` objects, or
into the thresholds of the rule sweep, needs them on the Spark driver: settings
are control data (one row per configured run), not employee data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.banding import salary_band
from tidyflow.operators.records import clean_records, has_at_sign, meets_min_age, meets_min_salary
from tidyflow.operators.rules import Rules, parse_rule_number
from tidyflow.sources.formats import SAVE_MODES, Format
from tidyflow.sources.readers import SourceSpec, count_rows
from tidyflow.sources.writers import TargetSpec
from tidyflow.plans.job import JobSpec, run_job

FORMAT_SETTINGS = ("source_format", "detail_format", "dept_summary_format", "band_summary_format")
MODE_SETTINGS = ("detail_mode", "dept_summary_mode", "band_summary_mode")
RULE_SETTINGS = ("min_age", "min_salary", "salary_low", "salary_medium")
# Name reported when both cuts are numbers but the low one is above the other.
CUT_ORDER_CHECK = "salary_cuts"

# Order in which settings are checked; the first failure is reported.
CHECK_ORDER = FORMAT_SETTINGS + MODE_SETTINGS + RULE_SETTINGS + (CUT_ORDER_CHECK,)

# Spark regular expression for a plain decimal number (no exponent, no
# separators), the form a rule setting must take once outer spaces go.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def substitute_parameters(runs: DataFrame, params: Mapping[str, str]) -> DataFrame:
    """Replace ``${NAME}`` placeholders in the text settings with ``params``.

    Only names present in ``params`` are replaced (the caller may pass
    ``os.environ``); any other placeholder stays and then fails the check.
    Values are inserted as text and checked like any other setting.
    """
    text_columns = [f.name for f in runs.schema.fields if f.dataType.simpleString() == "string"]
    replaced = {}
    for column in text_columns:
        value = F.col(column)
        for name, text in params.items():
            value = F.replace(value, F.lit("${" + name + "}"), F.lit(str(text)))
        replaced[column] = value
    return runs.withColumns(replaced) if replaced and params else runs


def _lowered_in(column: str, allowed: Sequence[str]) -> Column:
    return F.coalesce(F.lower(F.col(column)).isin(*allowed), F.lit(False))


def _number(column: str) -> Column:
    return F.trim(F.col(column))


def _is_number(column: str) -> Column:
    return F.coalesce(_number(column).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def setting_checks() -> dict[str, Column]:
    """A boolean Column per check, in ``CHECK_ORDER``."""
    formats = [f.value for f in Format]
    checks = {name: _lowered_in(name, formats) for name in FORMAT_SETTINGS}
    checks.update({name: _lowered_in(name, SAVE_MODES) for name in MODE_SETTINGS})
    checks.update({name: _is_number(name) for name in RULE_SETTINGS})
    checks[CUT_ORDER_CHECK] = F.coalesce(
        _number("salary_low").try_cast("double") <= _number("salary_medium").try_cast("double"), F.lit(False)
    )
    return checks


def first_failure() -> Column:
    """The name of the first setting that fails its check, or NULL."""
    return F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in setting_checks().items()])


def with_check(runs: DataFrame) -> DataFrame:
    """Settings rows with ``accepted`` and ``first_failure`` added."""
    checked = runs.withColumn("first_failure", first_failure())
    return checked.withColumn("accepted", F.col("first_failure").isNull())


def check_run_settings(runs: DataFrame) -> DataFrame:
    """``run_id, accepted, first_failure`` for every settings row."""
    return with_check(runs).select("run_id", "accepted", "first_failure")


def accepted_runs(runs: DataFrame) -> DataFrame:
    """The settings rows that pass every check."""
    return runs.where(first_failure().isNull())


def rules_of(row: Row | Mapping) -> Rules:
    """The numeric rules of an accepted settings row."""
    get = row.asDict() if isinstance(row, Row) else row
    values = [parse_rule_number(get[name]) for name in RULE_SETTINGS]
    if any(v is None for v in values):
        raise ValueError(f"run {get.get('run_id')}: rule settings are not all numbers")
    return Rules(*values)


def job_of(row: Row | Mapping, sources: Mapping[str, str | Sequence[str] | SourceSpec], output_root: str) -> JobSpec:
    """The ``JobSpec`` an accepted settings row describes.

    ``sources`` maps each format name to where the source lives in it: a
    path, or a ``SourceSpec`` with reader options and a schema. The targets
    go under ``output_root``.
    """
    get = row.asDict() if isinstance(row, Row) else row
    fmt = get["source_format"].lower()
    source = sources[fmt]
    root = output_root.rstrip("/")
    return JobSpec(
        source=source if isinstance(source, SourceSpec) else SourceSpec(source, fmt),
        detail=TargetSpec(
            f"{root}/transformed_employees",
            get["detail_format"],
            get["detail_mode"],
            tuple(get.get("detail_partitions") or ()),
        ),
        department_summary=TargetSpec(f"{root}/department_summary", get["dept_summary_format"], get["dept_summary_mode"]),
        band_summary=TargetSpec(f"{root}/age_group_summary", get["band_summary_format"], get["band_summary_mode"]),
        rules=rules_of(get),
    )


def _steps_passed(value: Column, steps: Sequence[float]) -> Column:
    """How many of the ascending ``steps`` are at most ``value``; NaN passes all, NULL none.

    Found by halving, in conditions that Spark compiles.
    """

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= float(steps[middle]), between(middle + 1, high)).otherwise(between(low, middle))

    return between(0, len(steps))


def rule_sweep_counts(runs: DataFrame, employees: DataFrame) -> DataFrame:
    """Valid rows and salary band counts under each accepted run's rules.

    The thresholds of all runs cut ages and salaries into intervals. One scan
    counts the employees per pair of intervals, however many runs there are;
    each run's counts are then sums over the intervals its rules admit.
    """
    accepted = accepted_runs(runs).select("run_id", *RULE_SETTINGS).orderBy("run_id").collect()
    plan = [(int(r["run_id"]), rules_of(r)) for r in accepted]
    ages = sorted({float(r.min_age) for _, r in plan})
    salaries = sorted({float(v) for _, r in plan for v in (r.min_salary, r.salary_low, r.salary_medium)})
    rows = [
        (run_id, ages.index(r.min_age) + 1, *(salaries.index(v) + 1 for v in (r.min_salary, r.salary_low, r.salary_medium)))
        for run_id, r in plan
    ]
    admits = employees.sparkSession.createDataFrame(
        rows, "run_id bigint, from_age int, from_salary int, from_medium int, from_high int"
    )
    if not plan:
        zero = F.lit(0).cast("bigint")
        return admits.select("run_id", *(zero.alias(c) for c in ("rows_valid", "low_count", "medium_count", "high_count")))
    cells = (
        clean_records(employees)
        .where(has_at_sign() & F.col("salary").isNotNull())
        .groupBy(_steps_passed(F.col("age"), ages).alias("age_step"), _steps_passed(F.col("salary"), salaries).alias("salary_step"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    admitted = (F.col("age_step") >= F.col("from_age")) & (F.col("salary_step") >= F.col("from_salary"))
    low, high = F.col("salary_step") < F.col("from_medium"), F.col("salary_step") >= F.col("from_high")

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name)

    return (
        admits.join(cells, admitted, "left")
        .groupBy("run_id")
        .agg(
            total(F.lit(True), "rows_valid"),
            total(low, "low_count"),
            total(~low & ~high, "medium_count"),
            total(~low & high, "high_count"),
        )
    )


def source_rows_by_format(runs: DataFrame, sources: Mapping[str, SourceSpec]) -> DataFrame:
    """Each run's source format checked, and the rows read from that source.

    ``sources`` maps csv, json and parquet to where the employee source
    lives in each. A rejected name reads nothing and gets NULL. Each
    accepted format is read once (at most three reads), and runs naming the
    same format share its count through a join with the tiny count table.
    Counting needs no schema inference, so each read is a single pass.
    """
    spark = runs.sparkSession
    checked = runs.select(
        "run_id",
        "source_format",
        F.when(setting_checks()["source_format"], F.lower("source_format")).alias("resolved_format"),
    )
    wanted = sorted(r[0] for r in checked.select("resolved_format").distinct().collect() if r[0] is not None)
    counts = [(fmt, count_rows(spark, sources[fmt])) for fmt in wanted]
    table = spark.createDataFrame(counts, "resolved_format string, rows_read bigint")
    return checked.join(F.broadcast(table), "resolved_format", "left").select(
        "run_id", "source_format", "resolved_format", "rows_read"
    )


RUN_REPORT_SCHEMA = (
    "run_id bigint, accepted boolean, first_failure string, status string, "
    "rows_read bigint, rows_valid bigint, targets_written string, error string"
)


def run_all(
    spark: SparkSession,
    runs: DataFrame,
    sources: Mapping[str, str | Sequence[str] | SourceSpec],
    output_root: str,
    parallelism: int = 1,
    params: Mapping[str, str] | None = None,
) -> DataFrame:
    """Execute every settings row as its own run.

    Placeholders are first filled from ``params`` when given (see
    ``substitute_parameters``). Every row is checked before any data is read. Accepted rows run
    the employee job with their own source format, rules, target formats,
    modes and detail partitioning, into ``output_root/run-<run_id>``;
    rejected rows are reported with the first failing setting. A run that
    fails is reported and does not stop the others. Runs are independent,
    so up to ``parallelism`` of them are submitted at once from separate
    threads, letting Spark interleave their jobs on the cluster. Returns
    one report row per settings row, in ``run_id`` order.
    """
    if params:
        runs = substitute_parameters(runs, params)
    checked = with_check(runs).orderBy("run_id").collect()
    root = output_root.rstrip("/")

    def execute(row: Row) -> tuple:
        run_id = int(row["run_id"])
        if not row["accepted"]:
            return (run_id, False, row["first_failure"], "rejected", None, None, None, None)
        try:
            result = run_job(spark, job_of(row, sources, f"{root}/run-{run_id}"))
        except Exception as err:  # a failed run is reported, and the others still run
            return (run_id, True, None, "failed", None, None, None, str(err))
        return (run_id, True, None, "succeeded", result.rows_read, result.rows_valid, ",".join(result.written), None)

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            report = list(pool.map(execute, checked))
    else:
        report = [execute(row) for row in checked]
    return spark.createDataFrame(report, RUN_REPORT_SCHEMA)
