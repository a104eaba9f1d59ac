"""Reference SQL implementations of the queries, used by tests to cross-check results.

`sql/NAME.sql` is a DuckDB statement over the input tables and the CTEs defined in `sql/shared`. The
statements favour clarity over performance. A `-- without: FEED` line makes the shared CTEs treat
that insert feed as empty.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
# Shared CTE file -> CTE name prefix. A file is included when the statement contains its prefix.
_SHARED_CTE_PREFIXES = {
    "bulk_tables": "",
    "fed_tables": "fed_",
    "rebuilt_tables": "rebuilt_",
    "near_names": "near_",
}


def list_statement_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return the reference SQL for the named query, including its shared CTEs."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    excluded_feeds = re.findall(r"^-- without: (\w+)$", query, re.MULTILINE)
    ctes = [f"{feed} AS (SELECT * FROM {feed} WHERE false)" for feed in excluded_feeds]
    ctes += (
        (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8").strip()
        for name, prefix in _SHARED_CTE_PREFIXES.items()
        if prefix in query
    )
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
