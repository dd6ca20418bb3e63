"""Reference SQL for each job's expected output, in DuckDB's dialect.

Each package has one ``.sql`` file per result in its ``sql`` directory. These are an independent
implementation of the business rules, and the tests validate the Spark jobs against them. A statement can
select from another by name. Writing ``{name}`` instead inlines that statement, so its source table
names resolve in the enclosing scope. With ``{name original=replacement}``, the inlined statement also
uses ``replacement`` in place of its dependency ``original``.

DuckDB parses JSON numbers as doubles and keeps the first of any duplicate keys, so the specs do
not cover documents with duplicate keys or numbers of more than 15 digits.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_sql_spec(name: str) -> str:
    """Return the named statement as a self-contained query over the source tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str, **overrides: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs, substituting any named in ``overrides``."""
    statements = _load_statements() | {
        original: _load_statements()[replacement]
        for original, replacement in overrides.items()
    }
    dependencies = {}
    pending = _find_referenced_statements(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_referenced_statements(statements[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    if not dependencies:
        return _expand_includes(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{_expand_includes(statements[name])})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_expand_includes(statement)})"


def _find_referenced_statements(statement: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)) & set(_load_statements())
    )


def _expand_includes(statement: str) -> str:
    def render_include(match: re.Match[str]) -> str:
        name, *overrides = match[1].split()
        return inline_dependencies(
            _load_statements()[name],
            **dict(override.split("=") for override in overrides),
        )

    return re.sub(r"\{([a-z_]+(?: [a-z_]+=[a-z_]+)*)\}", render_include, statement)
