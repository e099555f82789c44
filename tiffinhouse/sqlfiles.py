"""Load the reference SQL for each query from its package's ``sql`` folder.

The statements run in DuckDB over views named after the input tables. Tests compare the Spark output against them.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``${other}`` placeholder with the statement of that name."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the statement of that name."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"\n{load_sql(name)}" for name in template.get_identifiers()}
    )
