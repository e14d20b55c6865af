"""Readers for employee sources in CSV, JSON-lines and Parquet.

Defaults follow the common extract step: CSV with a header row and inferred
types, JSON with an inferred schema, Parquet with its stored schema. Every
reader accepts extra options and an optional schema; a supplied schema
skips inference, which saves a full pass over CSV and JSON sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyflow.sources import json_lines
from tidyflow.sources.formats import Format, resolve_format

# Options of the CSV reader unless the caller overrides them.
CSV_DEFAULTS = {"header": "true", "inferSchema": "true"}

# The six person fields as an export delivers them, all text but the age:
# the schema to supply when a reader must not infer types.
RAW_EMPLOYEE_SCHEMA = (
    "name string, age int, email string, salary string, department string, hire_date string"
)

# Name of the column that holds the text of a JSON line that does not parse.
CORRUPT_RECORD = "corrupt_record"
JSON_DEFAULTS = {"columnNameOfCorruptRecord": CORRUPT_RECORD}


@dataclass(frozen=True)
class SourceSpec:
    """Where a source lives, its format, reader options and optional schema."""

    path: str | Sequence[str]
    format: Format | str = Format.CSV
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None

    def resolved_format(self) -> str:
        return resolve_format(self.format)


def _reader(spark: SparkSession, options: Mapping[str, str], schema: StructType | str | None):
    reader = spark.read.options(**{k: str(v) for k, v in options.items()})
    return reader.schema(schema) if schema is not None else reader


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """CSV files with a header row; types inferred unless a schema is given.

    Permissive by default: a line with too few fields gets NULLs, extra
    fields are ignored. Pass ``{"mode": "DROPMALFORMED"}`` and a schema to
    drop lines whose field count or types do not fit. Such a line is dropped
    whichever columns are used afterwards.
    """
    merged = {**CSV_DEFAULTS, **(options or {})}
    if schema is not None:
        merged.pop("inferSchema", None)
    df = _reader(spark, merged, schema).csv(_paths(path))
    if str(merged.get("mode", "")).upper() == "DROPMALFORMED" and df.columns:
        # Spark judges only the columns it reads; this condition is always true and needs them all
        df = df.where(F.hash(*df.columns) % 1 == 0)
    return df


def _read_json_files(spark: SparkSession, paths: list[str], options: Mapping[str, str], schema: StructType | str | None) -> DataFrame:
    """Spark's own JSON reader; a bad record fills the corrupt-record column alone."""
    df = _reader(spark, options, schema).json(paths)
    corrupt = options["columnNameOfCorruptRecord"]
    if corrupt not in df.columns:
        return df
    # the parser keeps the values that it read before the fault
    return df.select(*(F.col(c) if c == corrupt else F.when(F.col(corrupt).isNull(), F.col(c)).alias(c) for c in df.columns))


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """JSON-lines files: one row per line that isn't empty.

    A line that is not exactly one JSON object fills ``corrupt_record`` alone,
    be it cut short, an array, a blank line or an object with more text behind
    it. With a schema, that column is there only if the schema names it, and a
    value that doesn't fit its type is NULL. ``{"mode": "DROPMALFORMED"}``
    drops such lines and ``"FAILFAST"`` stops at the first. Records that span
    lines (``multiLine``) and other encodings are left to Spark's own reader,
    which is less strict.
    """
    merged = {**JSON_DEFAULTS, **(options or {})}
    named = {k.lower(): str(v) for k, v in merged.items()}
    if named.get("multiline", "").lower() == "true" or "encoding" in named or "charset" in named:
        return _read_json_files(spark, _paths(path), merged, schema)
    corrupt, mode = merged["columnNameOfCorruptRecord"], named.get("mode", "PERMISSIVE").upper()
    if schema is None:
        found = _reader(spark, {**merged, "mode": "PERMISSIVE"}, None).json(_paths(path)).schema
        schema = StructType([f for f in found if f.name != corrupt]).add(corrupt, "string")
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = _reader(spark, merged, None).text(_paths(path))
    folders = [c for c in lines.columns if c != "value"]  # partition columns of the path
    fields = StructType([f for f in schema if f.name not in (corrupt, *folders)])
    parser = {k: str(v) for k, v in merged.items() if k.lower() != "mode"}
    lines = lines.where(F.col("value") != "").withColumn("parsed", json_lines.parsed_line(F.col("value"), fields, parser))
    good, line = json_lines.is_one_object(F.col("parsed")), F.col("value")
    if mode == "FAILFAST":
        good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit("not one JSON object: "), line)).cast("boolean"))
    record = F.when(good, F.struct(*json_lines.object_fields(line, F.col("parsed"), fields))) if fields.fields else F.lit(None)
    # an exploded row is computed once, whatever is filtered or selected from it later
    rows = lines.select(*folders, F.explode(F.array(F.struct(good.alias("good"), record.alias("record"), F.when(~good, line).alias("line")))).alias("row"))
    if mode == "DROPMALFORMED":
        rows = rows.where("row.good")
    columns = {f.name: F.col("row.record").getField(f.name) for f in fields} | {corrupt: F.col("row.line")} | {c: F.col(c) for c in folders}
    names = [f.name for f in schema] + [c for c in folders if c not in schema.names]
    return rows.select(*(columns[name].alias(name) for name in names))


def read_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Parquet files with their stored schema."""
    return _reader(spark, options or {}, schema).parquet(*_paths(path))


_READERS = {"csv": read_csv, "json": read_json, "parquet": read_parquet}


def read_table(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read ``spec`` in its format; an unknown format fails before any I/O."""
    return _READERS[spec.resolved_format()](spark, spec.path, spec.options, spec.schema)


def order_columns(df: DataFrame, leading: Sequence[str], trailing: Sequence[str] = ()) -> DataFrame:
    """Put ``leading`` columns first and ``trailing`` last, others between.

    ``trailing`` columns missing from ``df`` are added as NULL text, so a
    JSON source with no bad lines still has its ``corrupt_record`` column.
    """
    present = set(df.columns)
    middle = [c for c in df.columns if c not in leading and c not in trailing]
    cols = [F.col(c) for c in leading if c in present] + [F.col(c) for c in middle]
    cols += [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in trailing]
    return df.select(*cols)


def count_rows(spark: SparkSession, spec: SourceSpec) -> int:
    """The number of rows ``read_table(spark, spec)`` yields, in one pass.

    A permissive CSV or JSON reader yields one row per non-blank record
    whatever the column types, so when no schema is given the count skips
    the inference pass: CSV is read untyped, and JSON lines are counted
    as text. Readers that drop malformed records keep their full schema,
    since types then decide which rows survive.
    """
    fmt = spec.resolved_format()
    mode = str(spec.options.get("mode", "PERMISSIVE")).upper()
    if spec.schema is not None or fmt == "parquet" or mode != "PERMISSIVE":
        return read_table(spark, spec).count()
    if fmt == "csv":
        return read_csv(spark, spec.path, {**spec.options, "inferSchema": "false"}).count()
    return read_json(spark, spec.path, spec.options, schema=f"{CORRUPT_RECORD} string").count()
