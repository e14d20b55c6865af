"""Label numeric values with named bands.

A band list is a sequence of cut points and one more label than cuts. A
value goes to the first band whose cut it is below; a value equal to a cut
goes to the band above it. Anything that is below no cut, including NULL
and NaN (which Spark ranks above every number), gets the last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary band labels, lowest first.
SALARY_LABELS = ("Low", "Medium", "High")
# Default salary cut points.
SALARY_CUTS = (50000.0, 100000.0)

# Age band labels, youngest first, and their fixed cut points.
AGE_LABELS = ("Young", "Middle", "Senior")
AGE_CUTS = (30, 50)


def band(value: Column, cuts: Sequence, labels: Sequence[str]) -> Column:
    """Map ``value`` to ``labels`` by the ascending ``cuts`` (see module doc)."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("a band list needs exactly one more label than cut points")
    if not cuts:
        return F.lit(labels[0])
    expr = F.when(value < F.lit(cuts[0]), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def salary_band(salary: Column, low: float = SALARY_CUTS[0], medium: float = SALARY_CUTS[1]) -> Column:
    """``Low`` below ``low``, ``Medium`` below ``medium``, otherwise ``High``.

    The cuts are not reordered: with ``low`` above ``medium`` no value is
    ``Medium``.
    """
    return band(salary, (float(low), float(medium)), SALARY_LABELS)


def age_band(age: Column) -> Column:
    """``Young`` below 30, ``Middle`` below 50, otherwise ``Senior``."""
    return band(age, AGE_CUTS, AGE_LABELS)
