"""Reference SQL queries for validating job output against DuckDB.

Each query is stored in a `sql` directory next to its job's code and named after its result. Queries
reference input tables and other queries by name. `({name})` inlines a full query as a subquery, so
it uses any input tables redefined in the enclosing scope. They favour readability over scalability.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    deps = [
        dep
        for ref in references
        if ref in _load_statements()
        for dep in _resolve_dependencies(ref)
    ]
    return [*dict.fromkeys(deps), name]


def crosscheck_names() -> list[str]:
    """Return the names of all statements, including shared intermediate steps."""
    return sorted(_load_statements())


def crosscheck_sql(name: str) -> str:
    """Build a self-contained DuckDB query over the input tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    ctes = re.sub(r"\(\{(\w+)\}\)", lambda match: f"({crosscheck_sql(match[1])})", ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
