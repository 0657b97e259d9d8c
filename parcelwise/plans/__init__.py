"""Business jobs, one module per domain.

Each query that can be stated in SQL ships its reference SQL as a ``.sql``
file beside this package, named after the query; :func:`reference_sql`
returns it. Queries on the same steps share their beginning, a file in
``shared/`` that their second line names. The SQL is written for DuckDB over the raw tables registered as
views under their own names and is used to test the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of a query, by query name."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    begins = re.search(r"^-- Begins with (shared/\w+\.sql)\n", text, re.M)
    if begins:
        return (_HERE / begins[1]).read_text(encoding="utf-8") + text[begins.end():]
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
