"""Allow-lists for file formats and save modes, checked before any I/O."""

from __future__ import annotations

from enum import Enum


class Format(str, Enum):
    """File formats the readers and writers accept."""

    CSV = "csv"
    JSON = "json"
    PARQUET = "parquet"

    def __str__(self) -> str:
        return self.value


# Save modes Spark's file writers accept; "default" means "errorifexists".
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists", "default")


class SettingError(ValueError):
    """A format, mode or rule setting that cannot be used."""


def resolve_format(name: "Format | str | None") -> str:
    """Lower-case ``name`` and require it to be exactly csv, json or parquet.

    Padded names, empty text, unresolved ``${VAR}`` placeholders and NULL
    are refused, so a bad setting fails before anything is read or written.
    """
    if isinstance(name, Format):
        return name.value
    if isinstance(name, str):
        lowered = name.lower()
        for fmt in Format:
            if fmt.value == lowered:
                return lowered
    raise SettingError(f"unsupported format: {name!r}")


def resolve_mode(name: str | None) -> str:
    """Lower-case a save mode and require it to be one Spark accepts."""
    if isinstance(name, str) and name.lower() in SAVE_MODES:
        lowered = name.lower()
        return "errorifexists" if lowered in ("error", "default") else lowered
    raise SettingError(f"unsupported save mode: {name!r}")
