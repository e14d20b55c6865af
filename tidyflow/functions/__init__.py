"""Column-level functions: cleaners and band labels."""

from tidyflow.functions.banding import (
    AGE_CUTS,
    AGE_LABELS,
    SALARY_CUTS,
    SALARY_LABELS,
    age_band,
    band,
    salary_band,
)
from tidyflow.functions.cleaning import (
    fill_missing_age,
    normalize_name,
    parse_currency,
    strip_email_whitespace,
)

__all__ = [
    "AGE_CUTS",
    "AGE_LABELS",
    "SALARY_CUTS",
    "SALARY_LABELS",
    "age_band",
    "band",
    "fill_missing_age",
    "normalize_name",
    "parse_currency",
    "salary_band",
    "strip_email_whitespace",
]
