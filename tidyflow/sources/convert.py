"""Format conversion: read a source and write it unchanged to a target."""

from __future__ import annotations

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tidyflow.sources.readers import SourceSpec, read_table
from tidyflow.sources.writers import TargetSpec, write_table

log = logging.getLogger(__name__)


def convert(spark: SparkSession, source: SourceSpec, target: TargetSpec) -> int:
    """Copy ``source`` to ``target`` in one scan-and-write job; return rows read.

    Both formats are checked before anything is read. The row count is an
    observed metric of the writing stage itself, so it costs no extra pass.
    Returns 0 when ignore mode left an existing target alone.
    """
    source.resolved_format()
    target.resolved_format()
    target.resolved_mode()
    metric = Observation("rows_read")
    rows = read_table(spark, source)
    if not write_table(rows, target, observe=(metric, F.count(F.lit(1)).alias("n"))):
        log.info("convert: %s exists and mode is ignore; nothing written", target.path)
        return 0
    count = int(metric.get["n"])
    log.info("convert: %d rows from %s (%s) to %s (%s)", count, source.path, source.resolved_format(), target.path, target.resolved_format())
    return count
