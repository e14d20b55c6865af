"""One JSON object per line, judged strictly.

Spark's JSON parser stops at the end of the first value, so it accepts a line
with more text after its object, and it takes an array of objects for several
records. Here a line is one record if it is exactly one object, and otherwise
none.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Stands behind each line, so that the parser must get past the whole line to find it.
END = "_end_of_line_"

# Standard JSON, but for single quotes, which the parser accepts by default too.
STRICT_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# How the parser writes a number with a fraction or an exponent as text.
REWRITTEN_NUMBER = r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def parsed_line(line: Column, schema: StructType | None = None, options: Mapping[str, str] | None = None) -> Column:
    """An array that holds the line's object and ``END``, if the line is one object.

    Turn it into a column of its own before use in ``is_one_object`` and
    ``object_fields``, so that each line is parsed once.
    """
    fields = schema.fields if schema is not None else []
    element = StructType([*fields, StructField(END, IntegerType())])
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{END}":1}}]'))
    return F.from_json(wrapped, ArrayType(element), {**STRICT_OPTIONS, **(options or {})})


def is_one_object(parsed: Column) -> Column:
    """True if the line of ``parsed_line`` was exactly one JSON object."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[END] == 1)
    return F.coalesce(whole, F.lit(False))


def object_fields(line: Column, parsed: Column, schema: StructType) -> list[Column]:
    """The object's values; a number in a text column keeps its own spelling.

    The parser gives text columns a number such as 65000.50 as 65000.5. Where
    the line has a number of the same value under that key, its text is taken.
    """
    record, columns = F.get(parsed, F.lit(0)), []
    for field in schema.fields:
        value = record.getField(field.name)
        if isinstance(field.dataType, StringType):
            key = re.escape(field.name)
            spelled = F.regexp_extract(line, rf"""["']{key}["']\s*:\s*(-?[0-9][-+.0-9eE]*)""", 1)
            same = value.rlike(REWRITTEN_NUMBER) & (spelled.try_cast("double") == value.try_cast("double"))
            value = F.when(same, spelled).otherwise(value)
        columns.append(value.alias(field.name))
    return columns
