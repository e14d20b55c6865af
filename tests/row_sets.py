"""Where the test tables lie, and rows as multisets for comparisons without order."""

from __future__ import annotations

import math
import os
from pathlib import Path


def tables(scale: str) -> str:
    """Folder of the shared test tables at ``scale`` (sf0.001, sf0.01, odd ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


def normalise(value):
    if value is None:
        return ("~",)
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, dict):
        return ("row", tuple(normalise(v) for v in value.values()))
    if hasattr(value, "asDict"):
        return ("row", tuple(normalise(v) for v in value))
    return (type(value).__name__, value)


def multiset(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted(tuple(normalise(v) for v in row) for row in rows)
