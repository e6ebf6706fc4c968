"""DuckDB reference implementations of the queries that can be expressed in plain SQL.

The statements read from views named after the input tables. Tests compare each query's output with its reference SQL.
"""

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
