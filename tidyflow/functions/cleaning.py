"""Column cleaners for raw employee fields.

Every function maps a ``Column`` to a ``Column`` built only from Spark
built-ins, so the expressions stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = " \t\n\u000b\f\r"

# Characters removed from an amount before it is read as a number.
CURRENCY_NOISE = "$,"

# What an amount must look like once the noise is gone and outer whitespace
# is ignored: a decimal number with optional sign, fraction and exponent,
# or NaN / Infinity with an optional sign.
AMOUNT_PATTERN = (
    r"^[ \t\n\x0B\f\r]*[+-]?"
    r"((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity))"
    r"[ \t\n\x0B\f\r]*$"
)


def normalize_name(name: Column) -> Column:
    """Upper-case with full Unicode mapping, then drop outer U+0020 spaces.

    Tabs, no-break spaces and inner spaces are kept; NULL stays NULL. Upper-
    casing first means a name such as ``"straße "`` becomes ``"STRASSE"``.
    """
    return F.trim(F.upper(name))


def fill_missing_age(age: Column) -> Column:
    """Replace a missing age with 0 and keep every other value as it is."""
    return F.coalesce(age, F.lit(0).cast("int"))


def strip_email_whitespace(email: Column) -> Column:
    """Delete every ASCII whitespace character wherever it stands; keep case."""
    return F.translate(email, ASCII_WHITESPACE, "")


def parse_currency(salary: Column, strict: bool = False) -> Column:
    """Read amount text such as ``$65,000.25`` as a double.

    Every ``$`` and ``,`` is deleted first, without checking where commas
    stand, so ``-$1,500`` gives -1500 and ``65.000,00`` gives 65.0. Text that
    is not then a number (see ``AMOUNT_PATTERN``) becomes NULL instead of
    failing the job; with ``strict=True`` it fails the job instead, naming
    the text. NULL stays NULL either way. The input may be text or already
    numeric: a numeric column is converted to its text first, so both
    arrive at the same value.
    """
    text = F.translate(salary.cast("string"), CURRENCY_NOISE, "")
    readable = text.rlike(AMOUNT_PATTERN)
    parsed = F.when(readable, text.try_cast("double"))
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(F.lit("unreadable amount: "), salary.cast("string")))
    return F.when(text.isNull() | readable, parsed).otherwise(failure.cast("double"))
