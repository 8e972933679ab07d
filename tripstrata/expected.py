"""Reference SQL for validating snapshot query results with DuckDB.

Each package stores its statements in its `sql` folder, in files named after the query. Statements
refer to snapshot tables by name, and `${name}` expands to the contents of another SQL file.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates, models and open-ended results do not."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding includes."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8").rstrip())
    return template.substitute(
        {include: load_expected_sql(include) for include in template.get_identifiers()}
    )
