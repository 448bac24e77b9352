"""Reference SQL definitions of the queries, written for DuckDB.

Each definition is in the ``sql`` directory next to the query's code and is named after its
function. The definitions are not built for scale and share no code with the Spark jobs, so tests
can compare the two. A ``${name}`` placeholder expands to the text of another definition.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return a definition's fully expanded SQL, which reads views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
