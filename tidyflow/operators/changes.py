"""The change feed of employee records: current states, histories and month ends.

Each row of the feed gives an employee's whole record as it stood from
``changed_at`` on. Of rows for one moment, the one of the latest batch counts;
rows that agree in employee, moment and batch are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.operators.records import PERSON_COLUMNS, clean_records, is_valid
from tidyflow.operators.rules import DEFAULT_RULES, Rules

FEED_COLUMNS = ("employee_id", "changed_at", "batch_id", "removed", *PERSON_COLUMNS)


def latest_states(changes: DataFrame, keys: Sequence[str] = ("employee_id",)) -> DataFrame:
    """For each value of ``keys``, the feed row with the latest moment, and of those with the latest batch."""
    row = F.struct(*(F.col(c) for c in FEED_COLUMNS))
    latest = changes.groupBy(*(F.col(k).alias(f"key_{k}") for k in keys)).agg(F.max_by(row, F.struct("changed_at", "batch_id")).alias("row"))
    return latest.select("row.*")


def _timeline(changes: DataFrame, rules: Rules) -> DataFrame:
    """Each state of each employee, cleaned, with the moment it ends and whether the employee counts."""
    states = latest_states(changes, ("employee_id", "changed_at"))
    cleaned = clean_records(states, carry=("employee_id", "changed_at", "removed"))
    until = F.lead("changed_at").over(Window.partitionBy("employee_id").orderBy("changed_at"))
    return cleaned.withColumns({"until": until, "counts": ~F.col("removed") & is_valid(rules)})


def employee_history(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The periods in which an employee's cleaned details stayed the same.

    ``valid_to`` is the start of what follows, or NULL. A removed or invalid
    state leaves a gap. States that follow each other without a gap and agree
    in all six columns are one period.
    """
    employee = Window.partitionBy("employee_id").orderBy("changed_at")
    details = F.struct(*PERSON_COLUMNS)
    states = _timeline(changes, rules).where("counts").withColumn("details", details)
    goes_on = (F.lag("until").over(employee) == F.col("changed_at")) & F.lag("details").over(employee).eqNullSafe(F.col("details"))
    numbered = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(employee))
    periods = numbered.groupBy("employee_id", "period").agg(
        F.min("changed_at").alias("valid_from"), F.max_by("until", "changed_at").alias("valid_to"), F.max_by("details", "changed_at").alias("details")
    )
    return periods.select("employee_id", "valid_from", "valid_to", "details.*")


def department_headcount_by_month(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Employees and their total salary per department at the end of each month.

    Months run from that of the feed's first change to that of its last. States
    are summed per department and span of months before the spans are
    spread over their months, so the rows don't multiply.
    """
    last = changes.agg(F.trunc(F.max("changed_at"), "month").alias("last_month"))
    begin = F.trunc("changed_at", "month")
    # the state at a month's end is the one that holds just before the next month
    end = F.coalesce(F.add_months(F.trunc("until", "month"), -1), F.col("last_month"))
    spans = (
        _timeline(changes, rules)
        .where("counts")
        .join(F.broadcast(last))  # a single row
        .select("department", "salary", begin.alias("begin"), end.alias("end"))
        .where("begin <= end")
        .groupBy("department", "begin", "end")
        .agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("salaries"))
    )
    months = F.explode(F.sequence("begin", "end", F.expr("interval 1 month"))).alias("month")
    return spans.select("department", "employees", "salaries", months).groupBy("month", "department").agg(
        F.sum("employees").alias("employee_count"), F.sum("salaries").alias("total_salary")
    )
