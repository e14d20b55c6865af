"""Checks on the raw text lines of CSV and JSON-lines export files.

Both take a table of (file_name, line_no, line), which is how line-oriented
landing zones are commonly kept, and run entirely on Spark built-ins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyflow.operators.records import PERSON_COLUMNS, VALID_FLAG, flag_records
from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.sources.json_lines import is_one_object, object_fields, parsed_line

# A double-quoted span: from a quote to the next quote, or to the end of
# the line when the closing quote is missing.
QUOTED_SPAN = r'"[^"]*("|$)'

# Fields in an employee CSV record.
EXPECTED_FIELDS = 6


def csv_field_count(line: str = "line"):
    """One more than the number of commas outside double-quoted spans."""
    unquoted = F.regexp_replace(F.col(line), QUOTED_SPAN, "")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    return (commas + 1).cast("int")


def csv_malformed_lines(lines: DataFrame, expected_fields: int = EXPECTED_FIELDS) -> DataFrame:
    """Data lines (not line 1, not empty) whose field count is not ``expected_fields``."""
    counted = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "file_name", "line_no", csv_field_count().alias("field_count")
    )
    return counted.where(F.col("field_count") != expected_fields)


def json_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor exactly one JSON object, as ``read_json`` judges them.

    So a line cut short is listed, and also an array, a bare value, spaces, an
    object with more text behind it, and one that holds NaN. Single quotes are
    accepted.
    """
    parsed = lines.where(F.col("line") != "").withColumn("parsed", parsed_line(F.col("line")))
    return parsed.where(~is_one_object(F.col("parsed"))).select("file_name", "line_no", "line")


def _file_counts(rows: DataFrame, source_format: str, rules: Rules) -> DataFrame:
    """Counts per file from its raw records, each with the flags ``is_row`` and ``is_broken``."""
    flagged = flag_records(rows, rules, carry=("file_name", "is_row", "is_broken"))

    def count(*flags: str) -> Column:
        return F.count_if(reduce(Column.__and__, map(F.col, flags)))

    return flagged.groupBy(F.lit(source_format).alias("source_format"), "file_name").agg(
        count("is_row").alias("rows_read"),
        count("is_row", "is_broken").alias("rows_broken"),
        count("is_row", VALID_FLAG).alias("rows_valid"),
    )


def delivery_file_report(csv_lines: DataFrame, json_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivered file the rows read, broken and valid, to decide which to request again.

    A CSV row is broken if it doesn't have exactly six fields; it can still be
    valid, as the CSV reader fills or drops fields. A JSON line that isn't
    exactly one object is broken and never valid. Line 1 of a CSV file is its
    header, and blank lines are no rows. A file without rows has three zeros.
    """
    text = StructType([StructField(c, StringType()) for c in PERSON_COLUMNS])
    record = F.from_csv(F.col("line"), text.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "))
    is_row = (F.col("line_no") != 1) & (F.trim(F.col("line"), F.lit(" \t")) != "")
    csv_rows = csv_lines.select("file_name", is_row.alias("is_row"), (csv_field_count() != EXPECTED_FIELDS).alias("is_broken"), record.alias("record"))
    parsed = json_lines.withColumn("parsed", parsed_line(F.col("line"), text))
    good = is_one_object(F.col("parsed"))
    values = F.when(good, F.struct(*object_fields(F.col("line"), F.col("parsed"), text)))
    json_rows = parsed.select("file_name", (F.col("line") != "").alias("is_row"), (~good).alias("is_broken"), values.alias("record"))
    expanded = [df.select("file_name", "is_row", "is_broken", "record.*") for df in (csv_rows, json_rows)]
    return _file_counts(expanded[0], "csv", rules).unionByName(_file_counts(expanded[1], "json", rules))
