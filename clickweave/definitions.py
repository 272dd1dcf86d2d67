"""Reference SQL definitions of the queries, to run in DuckDB over the input tables.

Each package stores them in its ``sql`` directory. They favor clarity over scalability, and the tests validate
the Spark jobs against them. ``@name`` in a statement includes the file of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its ``@name`` references."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_sql(match[1])})", sql)
