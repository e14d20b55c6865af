"""Run settings kept as a YAML file, whose ``${NAME}`` placeholders an environment file fills.

Three sections describe a run; others, such as the session's own settings,
are left to whoever starts the session and aren't looked at::

    sources:
      employee_data: {path, format, options}
    transformations:
      filters: {min_age, min_salary}
      salary_categories: {low, medium}
    targets:
      transformed_data: {path, format, mode, partitions, options}
      department_summary: ...
      age_summary: ...

The files lie beside the program that starts the job, so they are read there
and not by Spark. Reading YAML needs the PyYAML package.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from tidyflow.operators.rules import DEFAULT_RULES, Rules, parse_rule_number
from tidyflow.plans.job import JobSpec
from tidyflow.sources.formats import SettingError
from tidyflow.sources.readers import SourceSpec
from tidyflow.sources.writers import TargetSpec

SECTIONS = ("sources", "transformations", "targets")
PLACEHOLDER = re.compile(r"\$\{([^}]*)\}")


def read_environment(path: str | Path) -> dict[str, str]:
    """The ``NAME=value`` lines of an environment file; blank lines and those that start with # don't count.

    Outer spaces, one pair of quotes around a value and ``export`` before a name are dropped.
    """
    values = {}
    for number, line in enumerate(Path(path).read_text(encoding="utf-8").splitlines(), 1):
        line = line.strip()
        if not line or line.startswith("#"):
            continue
        name, equals, value = line.removeprefix("export ").partition("=")
        if not equals or not name.strip():
            raise SettingError(f"{path}, line {number}: not NAME=value")
        value = value.strip()
        if len(value) > 1 and value[0] == value[-1] and value[0] in "\"'":
            value = value[1:-1]
        values[name.strip()] = value
    return values


def _parse(text: str) -> Any:
    import yaml  # an optional dependency: only settings files need it

    class Loader(yaml.SafeLoader):
        """Reads values marked ``!ENV`` as text, placeholders included."""

    Loader.add_constructor("!ENV", lambda loader, node: loader.construct_scalar(node))
    try:
        return yaml.load(text, Loader)
    except yaml.YAMLError as err:
        raise SettingError(f"not a readable settings file: {err}") from err


def _fill(value: Any, values: Mapping[str, str], missing: set[str]) -> Any:
    """``value`` with all placeholders in its texts filled; names without a value are added to ``missing``."""
    if isinstance(value, dict):
        return {k: _fill(v, values, missing) for k, v in value.items()}
    if isinstance(value, list):
        return [_fill(v, values, missing) for v in value]
    if not isinstance(value, str):
        return value
    missing.update(name for name in PLACEHOLDER.findall(value) if name not in values)
    return PLACEHOLDER.sub(lambda found: str(values.get(found[1], found[0])), value)


def _section(settings: Any, *names: str, required: bool = True) -> dict:
    for i, name in enumerate(names, 1):
        settings = settings.get(name)
        if settings is None and not required:
            return {}
        if not isinstance(settings, dict):
            raise SettingError(f"settings: {'.'.join(names[:i])} must hold named settings")
    return settings


def _path(entry: Mapping, where: str) -> str:
    path = entry.get("path")
    if not isinstance(path, str) or not path.strip():
        raise SettingError(f"settings: {where} has no path")
    return path


def _options(entry: Mapping, where: str) -> dict[str, str]:
    """Reader or writer options as Spark takes them; YAML's true and false become text."""
    options = entry.get("options") or {}
    if not isinstance(options, dict):
        raise SettingError(f"settings: {where} must name its options")
    return {str(k): str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items()}


def _target(settings: dict, name: str) -> TargetSpec:
    where = f"targets.{name}"
    entry = _section(settings, "targets", name)
    partitions = entry.get("partitions") or ()
    if isinstance(partitions, str):
        raise SettingError(f"settings: the partitions of {where} must be a list")
    return TargetSpec(
        _path(entry, where), entry.get("format"), entry.get("mode", "overwrite"), tuple(partitions), _options(entry, where)
    )


def _rules(settings: dict) -> Rules:
    """Limits may be numbers or text; one that isn't given keeps its default."""
    filters = _section(settings, "transformations", "filters", required=False)
    cuts = _section(settings, "transformations", "salary_categories", required=False)
    given = {
        "min_age": filters.get("min_age", DEFAULT_RULES.min_age),
        "min_salary": filters.get("min_salary", DEFAULT_RULES.min_salary),
        "salary_low": cuts.get("low", DEFAULT_RULES.salary_low),
        "salary_medium": cuts.get("medium", DEFAULT_RULES.salary_medium),
    }
    numbers = {name: parse_rule_number(str(value)) for name, value in given.items()}
    for name, number in numbers.items():
        if number is None:
            raise SettingError(f"settings: {name} is not a number: {given[name]!r}")
    try:
        return Rules(**numbers).check_cut_order()
    except ValueError as err:
        raise SettingError(f"settings: {err}") from None


def load_job(path: str | Path, env_path: str | Path | None = None, values: Mapping[str, str] | None = None) -> JobSpec:
    """The job that the settings file at ``path`` describes, checked before any data is read.

    Placeholders are filled from the environment file, if given, and from
    ``values`` (such as ``os.environ``), which come first. A placeholder
    without a value, an unknown format or mode, and a limit that isn't a
    number raise ``SettingError``.
    """
    settings = _parse(Path(path).read_text(encoding="utf-8"))
    if not isinstance(settings, dict):
        raise SettingError(f"{path} holds no settings")
    missing: set[str] = set()
    known = (read_environment(env_path) if env_path else {}) | dict(values or {})
    settings = _fill({name: settings.get(name) for name in SECTIONS}, known, missing)
    if missing:
        raise SettingError(f"{path}: no value for {', '.join(sorted(missing))}")
    source = _section(settings, "sources", "employee_data")
    return JobSpec(
        source=SourceSpec(_path(source, "sources.employee_data"), source.get("format"), _options(source, "sources.employee_data")),
        detail=_target(settings, "transformed_data"),
        department_summary=_target(settings, "department_summary"),
        band_summary=_target(settings, "age_summary"),
        rules=_rules(settings),
    ).validate()
