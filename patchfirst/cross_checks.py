"""Independent DuckDB SQL implementations of the queries, used to validate Spark's results.

Each is stored in the ``sql`` directory next to the query's code and reads extract tables by name.
A ``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    sql_file.name.removesuffix(".sql"): sql_file
    for package in files(__package__).iterdir()
    if package.joinpath("sql").is_dir()
    for sql_file in package.joinpath("sql").iterdir()
}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template)
