"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory, and the tests check the Spark results against them.
A statement references input tables by name and includes other statements with `{{package/name}}`.
"""

import re
from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the statement named `<package>/<name>`, expanding its includes into subqueries."""
    package, statement_name = name.split("/")
    sql = (
        files("breachbook")
        .joinpath(package, "sql", f"{statement_name}.sql")
        .read_text("utf-8")
    )
    return expand_includes(sql)


def expand_includes(statement: str) -> str:
    """Replace each `{{package/name}}` with the referenced statement in parentheses."""
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )
