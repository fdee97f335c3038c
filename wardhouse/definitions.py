"""Reference SQL definitions of the tables and reports, not optimised for scale.

Every ``sql/<name>.sql`` file in this package is a DuckDB query over the raw tables and other
definitions. The jobs do not use them. They serve as a readable specification for analysts and as
the reference that tests compare job output against.
"""

import re
from functools import cache
from pathlib import Path

RAW_TABLES = (
    "patients",
    "payers",
    "encounters",
    "procedures",
    "encounter_lines",
    "patient_lines",
)

# Substituted for the ``$disallowed`` placeholder; matches one character that cleaning removes.
_DISALLOWED_CHARS_PATTERN = r"""'[^A-Za-z0-9 \t\r\n\f,.''";:!?()_&%$#@]'"""

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# ``{{name}}`` inlines a definition as a subquery, for scopes that may shadow a raw table name.
_INLINE_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> list[str]:
    """Return the sorted names of the tables and reports that have a SQL definition."""
    return sorted(_load_sql_files())


def get_definition_sql(name: str) -> str:
    """Return the SQL for a table or report as a query that depends only on the raw tables."""
    return prepend_dependencies(_load_sql_files()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs and expand placeholders."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table in _TABLE_REFERENCE_PATTERN.findall(sql):
            if table in _load_sql_files() and table not in dependencies:
                collect_dependencies(_load_sql_files()[table])
                dependencies[table] = _load_sql_files()[table]

    collect_dependencies(query)
    if dependencies:
        ctes = ",\n".join(
            f"{table} AS (\n{sql})" for table, sql in dependencies.items()
        )
        query = f"WITH {ctes}\nSELECT * FROM (\n{query})"
    query = _INLINE_REFERENCE_PATTERN.sub(
        lambda match: f"({get_definition_sql(match[1])})", query
    )
    return query.replace("$disallowed", _DISALLOWED_CHARS_PATTERN)
