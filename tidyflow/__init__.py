"""tidyflow: batch cleaning and summarising of employee records on Spark.

The building blocks are lazy functions over Spark ``Column`` and
``DataFrame`` objects; the employee job (``tidyflow.plans.job``) is one
composition of them. The caller owns the ``SparkSession``.
"""

from tidyflow.operators.records import transform_records
from tidyflow.operators.rules import DEFAULT_RULES, Rules
from tidyflow.plans.job import JobReport, JobSpec, default_job, run_batches, run_job
from tidyflow.sources.formats import Format
from tidyflow.sources.readers import SourceSpec, read_table
from tidyflow.sources.writers import TargetSpec, write_table

__all__ = [
    "DEFAULT_RULES",
    "Format",
    "JobReport",
    "JobSpec",
    "Rules",
    "SourceSpec",
    "TargetSpec",
    "default_job",
    "read_table",
    "run_batches",
    "run_job",
    "transform_records",
    "write_table",
]
