"""Load the reference DuckDB statements that define the expected result of each exact query.

They live in the ``sql`` folder next to the query's code and favour clarity over speed. The tests
compare every query with its statement. ``{{name}}`` in a statement includes ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` with the named statement as a subquery."""
    return INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load statement ``name`` with includes expanded. It reads views named after input tables."""
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))
