"""Sources and sinks: format allow-lists, readers, writers and scratch folders."""

from tidyflow.sources.formats import Format, SettingError, resolve_format, resolve_mode
from tidyflow.sources.readers import SourceSpec, read_csv, read_json, read_parquet, read_table
from tidyflow.sources.writers import TargetSpec, write_table

__all__ = [
    "Format",
    "SettingError",
    "SourceSpec",
    "TargetSpec",
    "read_csv",
    "read_json",
    "read_parquet",
    "read_table",
    "resolve_format",
    "resolve_mode",
    "write_table",
]
