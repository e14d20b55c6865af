"""Saved intermediate tables, size-checked joins and document columns, shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.sources.workspace import run_folder

BROADCAST_ROWS = 200_000
#: The folders that ``save`` has made for the innermost ``save_alone`` under way.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and the
    steps before are not run again.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_alone(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Save the table that ``make`` returns, then remove the tables that ``make`` saved on the way."""
    return save_each_alone(lambda: {label: make()})[0]


def save_each_alone(make: Callable[[], dict[str, DataFrame]]) -> list[DataFrame]:
    """Save the tables that ``make`` returns by label, then remove the tables that ``make`` saved on the way.

    Long jobs would otherwise fill the shared folder with tables that nothing
    reads again. Only the returned tables may be used after that. If a step
    fails, its tables stay.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        made = make()
    finally:
        _steps.reset(outer)
    saved = [save(df, label) for label, df in made.items()]
    context = saved[0].sparkSession.sparkContext
    for path in steps:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return saved


def narrow_lookup(saved: DataFrame) -> DataFrame:
    """``saved`` marked for broadcast if it has few rows, else left to a shuffled join.

    For saved tables of a few numbers a row; counting them reads only the
    files' footers.
    """
    return F.broadcast(saved) if saved.count() <= BROADCAST_ROWS else saved


def documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of every document, whatever other columns ``df`` has; null text as empty."""
    return df.select(
        df[id_col].alias("doc_id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text")
    )


def join_by_id(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id`` with null ids equal; ``right`` keeps no id column of its own."""
    keyed = right.withColumnRenamed("doc_id", "_right_id")
    return left.join(keyed, F.col("doc_id").eqNullSafe(F.col("_right_id")), how).drop("_right_id")


def bucket_of(column: Column, buckets: int) -> Column:
    """crc32 of the value's text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(column.cast("string").cast("binary")) % buckets


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
