"""Validity minimums and salary cut points for the employee transform."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Plain decimal number with optional sign and fraction: what a numeric rule
# setting must look like once outer spaces are removed.
PLAIN_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


@dataclass(frozen=True)
class Rules:
    """The four numbers the transform depends on.

    ``min_age`` and ``min_salary`` are inclusive lower bounds; rows below
    either are invalid. ``salary_low`` and ``salary_medium`` are the salary
    band cuts. Their order is not checked here: with ``salary_low`` above
    ``salary_medium`` no row is ``Medium``. Use ``check_cut_order`` (or the
    run settings check) to refuse that case up front.
    """

    min_age: float = 18
    min_salary: float = 1000
    salary_low: float = 50000
    salary_medium: float = 100000

    def __post_init__(self) -> None:
        for name in ("min_age", "min_salary", "salary_low", "salary_medium"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                raise TypeError(f"rule {name} must be a number, got {value!r}")

    def check_cut_order(self) -> "Rules":
        """Return self, or raise if the low cut lies above the medium cut."""
        if self.salary_low > self.salary_medium:
            raise ValueError(
                f"salary_low {self.salary_low} is above salary_medium {self.salary_medium}"
            )
        return self


DEFAULT_RULES = Rules()


def parse_rule_number(text: str | None) -> int | float | None:
    """Read a rule setting as a number, or return None if it is not one.

    Outer spaces are ignored; exponents, thousands separators and
    unresolved ``${VAR}`` placeholders are refused.
    """
    if text is None:
        return None
    stripped = text.strip(" ")
    if not PLAIN_NUMBER.fullmatch(stripped):
        return None
    value = float(stripped)
    return int(value) if value.is_integer() and "." not in stripped else value
