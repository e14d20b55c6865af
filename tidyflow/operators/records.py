"""Record-level operators: projection, stamping, cleaning, banding, validation.

All of them are narrow transformations (no shuffle), so Spark fuses the
whole chain into one whole-stage-codegen stage over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyflow.functions.banding import age_band, salary_band
from tidyflow.functions.cleaning import (
    fill_missing_age,
    normalize_name,
    parse_currency,
    strip_email_whitespace,
)
from tidyflow.operators.rules import DEFAULT_RULES, Rules

# The employee record's six input fields, in the order every output keeps.
PERSON_COLUMNS = ("name", "age", "email", "salary", "department", "hire_date")

# The nine columns of the cleaned, banded and validated detail table.
DETAIL_COLUMNS = PERSON_COLUMNS + ("processed_at", "salary_category", "age_group")

# Name of the validity flag that ``flag_records`` adds.
VALID_FLAG = "is_valid"

# Validity flags of a rejected row, one per rule.
FAILURE_FLAGS = ("fails_min_age", "fails_min_salary", "fails_email")


def run_instant(when: datetime | None = None) -> datetime:
    """The instant to stamp on every row of one run (now, unless given)."""
    if when is None:
        return datetime.now(timezone.utc)
    if when.tzinfo is None:
        return when.replace(tzinfo=timezone.utc)
    return when


def project_columns(df: DataFrame) -> DataFrame:
    """Keep the six person fields in fixed order; drop every other column.

    A missing field raises Spark's ``AnalysisException`` at once.
    """
    return df.select(*PERSON_COLUMNS)


def stamp_processed_at(df: DataFrame, processed_at: datetime | Column | None = None) -> DataFrame:
    """Add ``processed_at``: one instant shared by every row of a run.

    By default the instant is taken once, now, and added as a literal (rather
    than ``current_timestamp()``), which keeps the value equal in every query
    and every output of a run. A ``Column`` is used as given; a stream passes
    ``current_timestamp()``, which Spark fixes once per micro-batch.
    """
    stamp = processed_at if isinstance(processed_at, Column) else F.lit(run_instant(processed_at))
    return df.withColumn("processed_at", stamp)


def clean_records(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project the six person fields and clean four of them.

    ``department`` and ``hire_date`` pass through unchanged. ``carry``
    names extra input columns kept unchanged after the six (for example a
    batch key that a later grouping needs); all other columns are dropped.
    """
    age = F.col("age")
    if isinstance(df.select("age").schema[0].dataType, StringType):
        # A text age (one bad value makes a CSV reader infer text) is read
        # as a whole number; text that is not one counts as missing.
        age = age.try_cast("int")
    return df.select(
        normalize_name(F.col("name")).alias("name"),
        fill_missing_age(age).alias("age"),
        strip_email_whitespace(F.col("email")).alias("email"),
        parse_currency(F.col("salary")).alias("salary"),
        F.col("department"),
        F.col("hire_date"),
        *[F.col(c) for c in carry],
    )


def band_records(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``salary_category`` (from the rules' cuts) and ``age_group``."""
    return df.withColumns(
        {
            "salary_category": salary_band(F.col("salary"), rules.salary_low, rules.salary_medium),
            "age_group": age_band(F.col("age")),
        }
    )


def meets_min_age(rules: Rules = DEFAULT_RULES) -> Column:
    """Cleaned age at least the minimum (a missing age was filled with 0)."""
    return F.col("age") >= F.lit(rules.min_age)


def meets_min_salary(rules: Rules = DEFAULT_RULES) -> Column:
    """Parsed salary at least the minimum; NULL fails and NaN passes."""
    return F.coalesce(F.col("salary") >= F.lit(rules.min_salary), F.lit(False))


def has_at_sign(column: str = "email") -> Column:
    """The cleaned email contains an ``@`` anywhere; NULL fails."""
    return F.coalesce(F.col(column).contains("@"), F.lit(False))


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """All three validity rules hold."""
    return meets_min_age(rules) & meets_min_salary(rules) & has_at_sign()


def filter_min_age(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(meets_min_age(rules))


def filter_min_salary(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(meets_min_salary(rules))


def filter_email(df: DataFrame) -> DataFrame:
    return df.where(has_at_sign())


def filter_valid_records(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the cleaned rows for which all three rules hold."""
    return df.where(is_valid(rules))


def transform_records(
    df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    processed_at: datetime | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean, stamp, band and validate raw employee rows.

    Returns the nine-column detail table, followed by any ``carry``
    columns. Nothing runs until an action; an empty input gives an empty
    table with the same schema.
    """
    return valid_detail(flag_records(df, rules, processed_at, carry), carry)


def flag_records(
    df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    processed_at: datetime | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every input row cleaned, stamped and banded, with ``is_valid``.

    ``transform_records`` is this table's valid rows; jobs that also need
    the invalid rows (to count what was read, or to quarantine) start here.
    """
    cleaned = stamp_processed_at(clean_records(df, carry), processed_at)
    return band_records(cleaned, rules).withColumn(VALID_FLAG, is_valid(rules))


def valid_detail(flagged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The detail table (plus ``carry`` columns) from ``flag_records`` output."""
    return flagged.where(F.col(VALID_FLAG)).select(*DETAIL_COLUMNS, *carry)


def rejected_detail(flagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The invalid rows of ``flag_records`` output, with one flag per failed rule."""
    failures = {
        "fails_min_age": ~meets_min_age(rules),
        "fails_min_salary": ~meets_min_salary(rules),
        "fails_email": ~has_at_sign(),
    }
    return flagged.where(~F.col(VALID_FLAG)).select(
        *PERSON_COLUMNS, "salary_category", "age_group", *[flag.alias(name) for name, flag in failures.items()]
    )


def rejected_records(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cleaned and banded rows that validation drops, with a flag per rule.

    Together with ``transform_records`` this partitions the input: every
    row lands in exactly one of the two, and each row here fails at least
    one rule.
    """
    return rejected_detail(flag_records(df, rules), rules)
