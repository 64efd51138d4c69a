"""Reference SQL for the queries, used to validate their results on a second engine.

Each package keeps its statements in ``sql/NAME.sql``, in DuckDB's dialect. They favour
readability over performance. A statement may depend on others, which it lists in a
``-- uses:`` comment.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_spec(name: str) -> str:
    """Return statement ``name`` as a query over the snapshot, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_statements(dependency.strip(), statements)
    statements[name] = sql
