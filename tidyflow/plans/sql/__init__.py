"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside this module computes the result of the job
of that name from the raw tables, registered as views under their own names
(``employees``, ``etl_runs``, ``employee_csv_lines``, ...). The tests run
them in DuckDB and compare with the Spark jobs: an independent statement of
the same semantics in another engine.

A file whose first line is ``-- needs: <cte>`` is given the chain of common
table expressions up to ``<cte>`` (``parsed``, ``cleaned``, ``banded`` or
``valid``), defined in ``employees_cleaned.sql``, or with ``-- needs: <cte>
from <table>`` the same chain over another table. ``{{other}}`` inside a file
stands for the full query of ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
CTE_FILE = "employees_cleaned.sql"
CTE_CHAIN = ("parsed", "cleaned", "banded", "valid")


@cache
def _ctes() -> dict[str, str]:
    blocks: dict[str, str] = {}
    current = None
    for line in (HERE / CTE_FILE).read_text().splitlines():
        if line.startswith("-- cte: "):
            current = line.removeprefix("-- cte: ").strip()
            blocks[current] = ""
        elif current is not None and not line.startswith("--"):
            blocks[current] += line + "\n"
    return blocks


def names() -> list[str]:
    """Every job with a reference query."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.name != CTE_FILE)


def load(name: str) -> str:
    """The full reference query for job ``name``."""
    body = (HERE / f"{name}.sql").read_text()
    body = re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), body)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- needs: "):
        return body
    need, _, table = first.removeprefix("-- needs: ").strip().partition(" from ")
    chain = CTE_CHAIN[: CTE_CHAIN.index(need) + 1]
    ctes = _ctes()
    prefix = "WITH " + ",\n".join(f"{c} AS (\n{ctes[c]})" for c in chain)
    if table:
        prefix = prefix.replace("FROM employees\n", f"FROM {table}\n")
    rest = "\n".join(body.splitlines()[1:]).lstrip()
    if rest.upper().startswith("WITH "):
        return prefix + ",\n" + rest[5:]
    return prefix + "\n" + rest
