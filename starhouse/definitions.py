"""Reference SQL for the queries, used to cross-check their results against a second engine.

Each package stores its statements in its ``sql`` folder, in the DuckDB dialect. They favour
clarity over performance. Besides the extract tables, a statement can read other statements that it
declares on a ``-- uses:`` line. A ``${name}`` placeholder instead substitutes that statement in
place, so that its table references resolve against the enclosing scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement as self-contained SQL, with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    dependencies = _collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_sql(name: str) -> str:
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}", text)


def _collect_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            body = _read_sql(name)
            dependencies |= _collect_dependencies(body) | {name: body}
    return dependencies
