"""Reference SQL definitions of the queries, stored in `sql/` folders next to their Spark code.

They run on DuckDB against views named after the input tables. Each specifies a query's expected
result for the default date and settings, and is written for clarity rather than scale. The tests
compare the Spark results against them. `{{name}}` includes another definition.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Load a SQL definition and recursively expand its includes."""
    sql = definition_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match.group(1)), sql)
