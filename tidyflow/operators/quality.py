"""Data-quality reports on the raw and cleaned employee records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.functions.cleaning import parse_currency
from tidyflow.operators.records import (
    PERSON_COLUMNS,
    clean_records,
    has_at_sign,
    meets_min_age,
    meets_min_salary,
)
from tidyflow.operators.rules import DEFAULT_RULES, Rules


def rule_failure_counts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows passing and failing each validity rule on its own.

    One scan and one global aggregate (partial per task), unpivoted to three
    rows: ``min_age``, ``min_salary`` and ``email``. In every row passed +
    failed is the number of input rows.
    """
    cleaned = clean_records(df)
    flags = {
        "min_age": meets_min_age(rules),
        "min_salary": meets_min_salary(rules),
        "email": has_at_sign(),
    }
    totals = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    per_rule = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("passed")) for name in flags])
    ).alias("r")
    return totals.select("rows", per_rule).select(
        F.col("r.rule").alias("rule"),
        F.col("r.passed").alias("passed"),
        (F.col("rows") - F.col("r.passed")).alias("failed"),
    )


def unparseable_salaries(df: DataFrame) -> DataFrame:
    """Each distinct non-NULL salary text that does not parse, with its count.

    Texts are compared exactly. Rows are filtered before the aggregate, and
    the aggregate is partial per task, so the shuffle carries one row per
    distinct bad text per task.
    """
    bad = df.where(F.col("salary").isNotNull() & parse_currency(F.col("salary")).isNull())
    return bad.groupBy(F.col("salary").alias("salary_text")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def _epoch_day_of_batch(batch_id: str) -> Column:
    """Days since 1970-01-01 of a yyyyMMdd batch day; NULL for a day that doesn't exist."""
    day = F.try_to_timestamp(F.col(batch_id).cast("string"), F.lit("yyyyMMdd"))
    return F.unix_date(day.cast("date"))


def _epoch_day_of_instant(ts: str) -> Column:
    """Days since 1970-01-01 (UTC) of an instant, whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int")


def late_arrivals(df: DataFrame, batch_id: str = "batch_id", extracted_at: str = "extracted_at") -> DataFrame:
    """Per delivery batch: rows, rows exported before the batch day, and the
    largest lag in days.

    A row is late when the UTC day of ``extracted_at`` is before the batch
    day; ``max_days_late`` is NULL for a batch without late rows. One scan
    and one partial + final aggregate keyed by batch.
    """
    lag = _epoch_day_of_batch(batch_id) - _epoch_day_of_instant(extracted_at)
    return (
        df.select(F.col(batch_id).alias("batch_id"), lag.alias("lag"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > 0).alias("late_rows"),
            F.max(F.when(F.col("lag") > 0, F.col("lag"))).alias("max_days_late"),
        )
    )


def resent_records(df: DataFrame, batch_id: str = "batch_id") -> DataFrame:
    """Records whose six person fields arrive in more than one delivery batch.

    Fields are compared exactly, NULL equal to NULL. One row per such
    record: the fields, ``batches`` (distinct batches holding it),
    ``first_batch``, ``last_batch`` and ``rows`` (all its copies).

    Records are first told apart by a hash, so that the first step shuffles
    two numbers a row at most. Only rows whose hash occurs in several batches
    are then grouped by all their fields. Copies of one batch are folded
    inside each task before they are shuffled, so a record that makes up a
    large share of the rows doesn't burden one task.
    """
    hashed = df.select(*PERSON_COLUMNS, F.col(batch_id).alias("batch_id"), F.xxhash64(*PERSON_COLUMNS).alias("record"))
    spread = (
        hashed.groupBy("record")
        .agg(
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
            F.count("batch_id").alias("dated"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("first < last or dated between 1 and rows - 1")  # no batch counts as a batch of its own
    )
    resent = hashed.join(spread.select("record"), "record", "left_semi")
    per_batch = resent.groupBy(*PERSON_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("copies"))
    per_record = per_batch.groupBy(*PERSON_COLUMNS).agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.sum("copies").alias("rows"),
    )
    return per_record.where(F.col("batches") > 1)


def department_variants(df: DataFrame) -> DataFrame:
    """Department spellings that differ only in case or outer spaces.

    Departments are grouped by their lower-cased, space-trimmed form; every
    form written in more than one way is listed with each spelling and its
    row count. NULL departments are left out. Rows are counted per spelling
    first (partial aggregates), so the window that counts spellings per form
    sees one row per distinct department value.
    """
    spellings = (
        df.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lower(F.trim(F.col("department"))).alias("normalized"), F.col("department").alias("spelling"), "rows")
    )
    per_form = Window.partitionBy("normalized")
    return spellings.withColumn("spellings", F.count(F.lit(1)).over(per_form)).where(F.col("spellings") > 1).drop("spellings")


def column_profile(df: DataFrame, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Missing, blank and distinct values and the longest value of each column, exactly.

    One row per column, also for an empty table. Values are taken as they
    are; blank ones are empty or hold only spaces, tabs and line breaks. One
    scan counts each different value of each column, so neither many
    columns nor a frequent value cost more passes or a larger task.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    values = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    value, rows = F.col("value"), F.col("rows")
    profile = values.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), rows)).alias("null_count"),
        F.sum(F.when(F.trim(value, F.lit(" \t\r\n")) == "", rows)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("null_count", "blank_count", "distinct_count")), "max_length"
    )
