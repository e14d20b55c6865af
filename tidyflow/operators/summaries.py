"""Grouped summaries, row counts, orderings and previews of the detail table.

Every aggregate here is a partial + final hash aggregate: each task folds its
rows into one row per group before the shuffle, so a hot department (one that
holds a large share of all rows) costs one row per task on the wire, not its
row count.

Ordered outputs carry a 1-based ``position``. They are numbered with a window
over the whole result, which Spark evaluates in one task; that is only used on
summaries, whose size is the number of groups, never on the detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of each sorted summary shown by ``preview_rows``.
PREVIEW_SUMMARY_ROWS = 20
# Raw and cleaned rows shown by ``preview_rows``.
PREVIEW_DETAIL_ROWS = 5


def department_summary(valid: DataFrame) -> DataFrame:
    """Headcount, mean and total salary per exact department value.

    NULL is a group of its own; case and spaces distinguish values. A group
    holding a NaN salary has NaN mean and total.
    """
    return department_summary_by(valid, ())


def department_summary_by(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``department_summary`` per value of ``keys`` (for example a batch key)."""
    return valid.groupBy(*keys, "department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
        F.sum("salary").alias("total_salary"),
    )


def band_summary(valid: DataFrame) -> DataFrame:
    """Row count per occurring (age_group, salary_category) pair."""
    return valid.groupBy("age_group", "salary_category").agg(F.count(F.lit(1)).alias("count"))


def department_salary_quartiles(valid: DataFrame) -> DataFrame:
    """Lower quartile, median and upper quartile of pay per exact department value.

    Each is the smallest salary that at least 25, 50 or 75 % of the
    department's rows don't exceed, so it occurs there; NaN ranks highest.
    Rows are first counted per department and salary, so a large department
    costs its different salaries, not its rows.
    """
    paid = valid.groupBy("department", "salary").agg(F.count(F.lit(1)).alias("rows"))
    department = Window.partitionBy("department")
    up_to = F.sum("rows").over(department.orderBy("salary").rowsBetween(Window.unboundedPreceding, 0))
    ranked = paid.select("department", "salary", up_to.alias("up_to"), F.sum("rows").over(department).alias("total"))

    def quartile(n: int) -> Column:
        return F.min(F.when(4 * F.col("up_to") >= n * F.col("total"), F.col("salary")))

    return ranked.groupBy("department").agg(
        quartile(1).alias("lower_quartile"), quartile(2).alias("median_salary"), quartile(3).alias("upper_quartile")
    )


def hire_year(hire_date: Column) -> Column:
    """The year of a text that is exactly a real day as yyyy-MM-dd, else NULL."""
    text = hire_date.cast("string")
    day = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    return F.when(F.year(day) >= 1, F.year(day))


def hire_year_summary(valid: DataFrame) -> DataFrame:
    """Headcount and mean salary per year of hire; unusable dates share the NULL row."""
    return valid.groupBy(hire_year(F.col("hire_date")).alias("hire_year")).agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg("salary").alias("avg_salary")
    )


def department_salary_bands(valid: DataFrame) -> DataFrame:
    """Row count per occurring (department, salary_category) pair."""
    return valid.groupBy("department", "salary_category").agg(F.count(F.lit(1)).alias("count"))


def summary_cube(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row count and salary total per (*keys, department, age_group, salary_category).

    Both published summaries roll up from this table, so a job that writes
    both reads the detail rows once. ``keys`` adds leading grouping columns,
    such as a validity flag or a batch key. Its size is bounded by the
    number of key values times departments times nine.
    """
    return rows.groupBy(*keys, "department", "age_group", "salary_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("salary").alias("salary_total"),
    )


def department_summary_from_cube(cube: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``department_summary`` rolled up from ``summary_cube``, per ``keys``.

    The mean is total / count, which is what Spark's ``avg`` computes.
    """
    rolled = cube.groupBy(*keys, "department").agg(
        F.sum("rows").alias("employee_count"),
        F.sum("salary_total").alias("total_salary"),
    )
    return rolled.select(
        *keys,
        "department",
        "employee_count",
        (F.col("total_salary") / F.col("employee_count")).alias("avg_salary"),
        "total_salary",
    )


def band_summary_from_cube(cube: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``band_summary`` rolled up from ``summary_cube``, per ``keys``."""
    return cube.groupBy(*keys, "age_group", "salary_category").agg(F.sum("rows").alias("count"))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row, one bigint column ``name``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def department_order() -> tuple[Column, ...]:
    """Highest mean salary first (NaN ranks highest), then department
    ascending with NULL first."""
    return (F.desc("avg_salary"), F.asc_nulls_first("department"))


def band_order() -> tuple[Column, ...]:
    """Both band labels ascending as plain text."""
    return (F.asc("age_group"), F.asc("salary_category"))


def with_position(summary: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    """Prefix a 1-based ``position`` in ``order`` and sort by it.

    The numbering window already gathers the summary into one partition, so
    a local sort orders the result without another exchange.
    """
    numbered = summary.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *summary.columns
    )
    return numbered.sortWithinPartitions("position")


def sorted_small(summary: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    """A summary in one sorted partition, ready to be written as one file.

    Only for tables bounded by their number of groups: one task sorts it,
    and no sampling job is needed to plan a range exchange.
    """
    return summary.coalesce(1).sortWithinPartitions(*order)


def sort_by_avg_salary(dept_summary: DataFrame) -> DataFrame:
    """The department summary with positions, highest mean salary first."""
    return with_position(dept_summary, department_order())


def sort_by_bands(bands: DataFrame) -> DataFrame:
    """The band summary with positions, ordered by both labels."""
    return with_position(bands, band_order())


def top_departments_by_avg_salary(dept_summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``sort_by_avg_salary``.

    Filtering on the row number lets Spark keep only the top ``n`` of each
    task before the single-task numbering step.
    """
    ranked = dept_summary.select(
        F.row_number().over(Window.orderBy(*department_order())).alias("position"),
        *dept_summary.columns,
    )
    return ranked.where(F.col("position") <= n).sortWithinPartitions("position")


def _as_records(df: DataFrame, section: str, n: int) -> DataFrame:
    """``n`` rows of ``df`` as JSON text, numbered in a stable order."""
    text = df.limit(n).select(F.to_json(F.struct(*df.columns)).alias("record"))
    return text.select(
        F.lit(section).alias("section"),
        F.row_number().over(Window.orderBy("record")).alias("position"),
        "record",
    )


def preview_rows(
    raw: DataFrame,
    cleaned: DataFrame,
    sorted_departments: DataFrame,
    sorted_bands: DataFrame,
    detail_rows: int = PREVIEW_DETAIL_ROWS,
    summary_rows: int = PREVIEW_SUMMARY_ROWS,
) -> DataFrame:
    """A small table of what a run looks like, one JSON record per row.

    Sections: ``raw`` (any ``detail_rows`` input rows), ``cleaned`` (any
    ``detail_rows`` output rows), and the first ``summary_rows`` of each
    sorted summary in order. Columns: section, position, record.
    """

    def head(sorted_summary: DataFrame, section: str) -> DataFrame:
        body = [c for c in sorted_summary.columns if c != "position"]
        return sorted_summary.where(F.col("position") <= summary_rows).select(
            F.lit(section).alias("section"),
            "position",
            F.to_json(F.struct(*body)).alias("record"),
        )

    return (
        _as_records(raw, "raw", detail_rows)
        .unionByName(_as_records(cleaned, "cleaned", detail_rows))
        .unionByName(head(sorted_departments, "department_summary"))
        .unionByName(head(sorted_bands, "band_summary"))
    )
