"""Reference DuckDB SQL for independently validating the results of each Spark query.

Each statement is stored in the `sql` folder next to its query and reads source tables by name.
All statements can use the shared CTEs in `plans/sql/definitions.sql`.
"""

from importlib.resources import files


def load_crosscheck_sql(package: str, name: str) -> str:
    """Load the SQL for query `name` in a subpackage such as "reports", including shared CTEs."""
    return prepend_definitions(_read_sql(package, name))


def prepend_definitions(statement: str) -> str:
    return f"{_read_sql('plans', 'definitions')}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(package: str, name: str) -> str:
    return (files(f"tillhouse.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
