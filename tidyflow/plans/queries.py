"""Ready-made jobs over a folder of employee tables.

Each function takes a session and the folder that holds the tables
(``employees``, ``etl_runs``, ``employee_csv_lines``, ``employee_json_lines``,
one Parquet file each) and returns a DataFrame. Jobs that write a target put
it in a new folder under the session's shared checkpoint folder and return
the target read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyflow.functions import age_band, fill_missing_age, normalize_name, parse_currency, salary_band
from tidyflow.functions.cleaning import strip_email_whitespace
from tidyflow.operators import lines as line_checks
from tidyflow.operators import changes, person_keys, quality, records, summaries
from tidyflow.operators.rules import Rules
from tidyflow.plans import batches, job, settings
from tidyflow.sources import catalog
from tidyflow.sources.formats import Format
from tidyflow.sources.readers import SourceSpec, read_csv, read_json, read_parquet
from tidyflow.sources.workspace import run_folder
from tidyflow.sources.writers import TargetSpec, write_table

# The rules used by the custom-rules example: stricter minimums, higher cuts.
CUSTOM_RULES = Rules(min_age=21, min_salary=30000, salary_low=60000, salary_medium=120000)

# The department whose rows the partitioned-extract example reads back.
HOT_DEPARTMENT = "Customer Care"


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.table(spark, tables_dir, "employees")


def etl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.table(spark, tables_dir, "etl_runs")


def _valid(spark: SparkSession, tables_dir: str, rules: Rules = records.DEFAULT_RULES) -> DataFrame:
    return records.transform_records(employees(spark, tables_dir), rules)


# -- column operators, shown next to their input ---------------------------


def normalize_name_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name next to its normalised form."""
    return employees(spark, tables_dir).select(
        F.col("name").alias("raw_name"), normalize_name(F.col("name")).alias("name")
    )


def fill_missing_age_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each age next to its filled form."""
    return employees(spark, tables_dir).select(
        F.col("age").alias("raw_age"), fill_missing_age(F.col("age")).alias("age")
    )


def strip_email_whitespace_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each email next to its whitespace-free form."""
    return employees(spark, tables_dir).select(
        F.col("email").alias("raw_email"), strip_email_whitespace(F.col("email")).alias("email")
    )


def parse_currency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salary text next to the amount read from it."""
    return employees(spark, tables_dir).select(
        F.col("salary").alias("raw_salary"), parse_currency(F.col("salary")).alias("salary")
    )


def project_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.project_columns(employees(spark, tables_dir))


def stamp_processed_at_query(
    spark: SparkSession, tables_dir: str, processed_at: datetime | None = None
) -> DataFrame:
    return records.stamp_processed_at(records.project_columns(employees(spark, tables_dir)), processed_at)


def salary_band_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    salary = parse_currency(F.col("salary"))
    return employees(spark, tables_dir).select(
        salary.alias("salary"), salary_band(salary).alias("salary_category")
    )


def age_band_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    age = fill_missing_age(F.col("age"))
    return employees(spark, tables_dir).select(age.alias("age"), age_band(age).alias("age_group"))


# -- filters and the transform --------------------------------------------


def filter_min_age_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_min_age(records.clean_records(employees(spark, tables_dir)))


def filter_min_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_min_salary(records.clean_records(employees(spark, tables_dir)))


def filter_email_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_email(records.clean_records(employees(spark, tables_dir)))


def filter_valid_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that pass all three validity rules, without bands or stamp."""
    return records.filter_valid_records(records.clean_records(employees(spark, tables_dir)))


def transform_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir)


def transform_custom_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir, CUSTOM_RULES)


# -- summaries -------------------------------------------------------------


def department_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.department_summary(_valid(spark, tables_dir))


def department_summary_by_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department summary of each delivery batch, keyed by batch_id."""
    valid = records.transform_records(employees(spark, tables_dir), carry=("batch_id",))
    return summaries.department_summary_by(valid, ("batch_id",))


def band_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.band_summary(_valid(spark, tables_dir))


def department_salary_bands_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.department_salary_bands(_valid(spark, tables_dir))


def count_extracted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.count_rows(employees(spark, tables_dir), "rows_read")


def count_valid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.count_rows(_valid(spark, tables_dir), "rows_valid")


def sort_by_avg_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sort_by_avg_salary(department_summary_query(spark, tables_dir))


def sort_by_bands_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sort_by_bands(band_summary_query(spark, tables_dir))


def top_departments_by_avg_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_departments_by_avg_salary(department_summary_query(spark, tables_dir))


def preview_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = employees(spark, tables_dir)
    valid = records.transform_records(raw)
    return summaries.preview_rows(
        raw,
        valid,
        summaries.sort_by_avg_salary(summaries.department_summary(valid)),
        summaries.sort_by_bands(summaries.band_summary(valid)),
    )


# -- data quality ----------------------------------------------------------


def rejected_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected rows to their own Parquet target and read it back."""
    target = TargetSpec(run_folder(spark, "rejected_records"), Format.PARQUET)
    rejected = records.rejected_records(employees(spark, tables_dir))
    write_table(rejected, target)
    return read_parquet(spark, target.path, schema=rejected.schema)


def rule_failure_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_failure_counts(employees(spark, tables_dir))


def unparseable_salaries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparseable_salaries(employees(spark, tables_dir))


def late_arrivals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch, how many rows were exported before the batch day."""
    return quality.late_arrivals(employees(spark, tables_dir))


def resent_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered again in later batches, with their batch span."""
    return quality.resent_records(employees(spark, tables_dir))


def department_variants_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department spellings that differ only in case or outer spaces, with row counts."""
    return quality.department_variants(employees(spark, tables_dir))


def csv_malformed_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_checks.csv_malformed_lines(catalog.table(spark, tables_dir, "employee_csv_lines"))


def json_corrupt_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_checks.json_corrupt_lines(catalog.table(spark, tables_dir, "employee_json_lines"))


# -- run settings ----------------------------------------------------------


def run_config_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings.check_run_settings(etl_runs(spark, tables_dir))


def rule_sweep_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings.rule_sweep_counts(etl_runs(spark, tables_dir), employees(spark, tables_dir))


# -- sinks -----------------------------------------------------------------


def _read_back(spark: SparkSession, fmt: str, path: str, schema: StructType) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema=schema)
    if fmt == "json":
        return read_json(spark, path, schema=schema)
    return read_parquet(spark, path, schema=schema)


def sink_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table written as Parquet and read back."""
    valid = _valid(spark, tables_dir)
    target = TargetSpec(run_folder(spark, "sink_parquet"), Format.PARQUET)
    write_table(valid, target)
    return read_parquet(spark, target.path)


def sink_csv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee extract written as CSV with headers, read back typed."""
    extract = employees(spark, tables_dir)
    target = TargetSpec(run_folder(spark, "sink_csv"), Format.CSV)
    write_table(extract, target)
    return _read_back(spark, "csv", target.path, extract.schema)


def sink_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee extract written as JSON lines, read back typed."""
    extract = employees(spark, tables_dir)
    target = TargetSpec(run_folder(spark, "sink_json"), Format.JSON)
    write_table(extract, target)
    return _read_back(spark, "json", target.path, extract.schema)


def _partitioned_schema(schema: StructType, column: str) -> StructType:
    fields = [f for f in schema.fields if f.name != column]
    return StructType(fields + [schema[column]])


def sink_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract written with one folder per department; one read back.

    The filter on the partition column prunes the read to that one folder.
    """
    extract = employees(spark, tables_dir)
    target = TargetSpec(run_folder(spark, "sink_partitioned"), Format.PARQUET, partition_by=("department",))
    write_table(extract, target)
    back = read_parquet(spark, target.path, schema=_partitioned_schema(extract.schema, "department"))
    return back.where(F.col("department") == F.lit(HOT_DEPARTMENT))


def sink_by_format_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's detail format checked, and the detail written in it.

    The detail is written once per distinct accepted format (at most three)
    and counted back; runs naming the same format share that count.
    """
    checked = etl_runs(spark, tables_dir).select(
        "run_id",
        "detail_format",
        F.when(settings.setting_checks()["detail_format"], F.lower("detail_format")).alias("resolved_format"),
    )
    formats = sorted(r[0] for r in checked.select("resolved_format").distinct().collect() if r[0] is not None)
    valid = _valid(spark, tables_dir)
    root = run_folder(spark, "sink_by_format")
    counts = []
    for fmt in formats:
        target = TargetSpec(f"{root}/{fmt}", fmt)
        write_table(valid, target)
        n = _read_back(spark, fmt, target.path, valid.schema).count()
        counts.append((fmt, n))
    written = spark.createDataFrame(counts, "resolved_format string, rows_written bigint")
    return checked.join(F.broadcast(written), "resolved_format", "left").select(
        "run_id", "detail_format", "resolved_format", "rows_written"
    )


# -- the employee job over the Parquet extract -----------------------------


def _detail_back(spark: SparkSession, spec: job.JobSpec, detail_schema: StructType) -> DataFrame:
    partitions = spec.detail.partition_by
    schema = detail_schema
    for column in partitions:
        schema = _partitioned_schema(schema, column)
    return _read_back(spark, spec.detail.resolved_format(), spec.detail.path, schema)


def _detail_schema(spark: SparkSession, tables_dir: str) -> StructType:
    return _valid(spark, tables_dir).schema


def employee_etl_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee job on the Parquet extract; the detail target read back."""
    spec = job.default_job(catalog.table_path(tables_dir, "employees"), run_folder(spark, "etl_parquet"), Format.PARQUET)
    job.run_job(spark, spec)
    return _detail_back(spark, spec, _detail_schema(spark, tables_dir))


def employee_etl_partitioned_detail_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee job with one detail folder per department."""
    spec = job.default_job(
        catalog.table_path(tables_dir, "employees"),
        run_folder(spark, "etl_partitioned"),
        Format.PARQUET,
        detail_partitions=("department",),
    )
    job.run_job(spark, spec)
    return _detail_back(spark, spec, _detail_schema(spark, tables_dir))


class RunStopped(RuntimeError):
    """Raised by a write hook to stop a run part-way."""


def employee_etl_rerun_after_stop_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after its detail write, then a full rerun over it."""
    spec = job.default_job(catalog.table_path(tables_dir, "employees"), run_folder(spark, "etl_rerun"), Format.PARQUET)

    def stop_after_detail(name: str, _target: TargetSpec) -> None:
        if name == "detail":
            raise RunStopped("stopped after the detail write")

    try:
        job.run_job(spark, spec, after_write=stop_after_detail)
    except RunStopped:
        pass
    job.run_job(spark, spec)
    return _detail_back(spark, spec, _detail_schema(spark, tables_dir))


def employee_etl_append_batches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery batch appended; the department summary target read back."""
    spec = job.default_job(
        catalog.table_path(tables_dir, "employees"),
        run_folder(spark, "etl_batches"),
        Format.PARQUET,
        mode="append",
    )
    job.run_batches(spark, spec, "batch_id")
    schema = "department string, employee_count bigint, avg_salary double, total_salary double"
    return read_parquet(spark, spec.department_summary.path, schema=schema)


def scan_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, catalog.table_path(tables_dir, "employees"))


def department_salary_quartiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.department_salary_quartiles(_valid(spark, tables_dir))


def hire_year_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hire_year_summary(_valid(spark, tables_dir))


def source_column_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(employees(spark, tables_dir))


def delivery_file_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    csv_lines, json_lines = (catalog.table(spark, tables_dir, f"employee_{kind}_lines") for kind in ("csv", "json"))
    return line_checks.delivery_file_report(csv_lines, json_lines)


def employee_etl_deduplicated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee job with repeated records counted once; the detail target read back."""
    source = SourceSpec(catalog.table_path(tables_dir, "employees"), Format.PARQUET)
    spec = job.default_job(source, run_folder(spark, "etl_distinct"), distinct=True)
    job.run_job(spark, spec)
    return _detail_back(spark, spec, _detail_schema(spark, tables_dir))


# -- loads into targets that earlier loads have filled ---------------------


def employee_etl_reload_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivery batches loaded, then the last one once more in place of itself."""
    deliveries = employees(spark, tables_dir)
    targets = batches.LoadTargets(run_folder(spark, "etl_reload"))
    batches.load_batches(deliveries, targets)
    last = deliveries.agg(F.max("batch_id")).first()[0]
    return batches.load_batches(deliveries.where(F.col("batch_id") == F.lit(last)), targets)


def employee_etl_hold_batches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid rows of all batches of which at least 80 % of the rows are valid."""
    return batches.publish_batches(employees(spark, tables_dir), batches.LoadTargets(run_folder(spark, "etl_hold")))


def employee_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.table(spark, tables_dir, "employee_changes")


def employee_etl_merge_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed merged in two loads, the second from 2025 on."""
    feed, targets = employee_changes(spark, tables_dir), batches.LoadTargets(run_folder(spark, "etl_merge"))
    batches.merge_changes(feed.where(F.col("batch_id") < 20250101), targets)
    return batches.merge_changes(feed.where(F.col("batch_id") >= 20250101), targets)


def employee_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.employee_history(employee_changes(spark, tables_dir))


def department_headcount_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.department_headcount_by_month(employee_changes(spark, tables_dir))


def employee_key_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_keys.employee_key_groups(employee_changes(spark, tables_dir))
