"""DuckDB reference queries over the snapshot tables, defining each exact plan's expected result."""

from importlib.resources import files

_SHARED_CTES_NAME = "terms"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL query."""
    filenames = [file.name for file in files(__name__).iterdir()]
    return sorted(
        {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
        - {_SHARED_CTES_NAME}
    )


def read_query(name: str) -> str:
    """Read a plan's SQL query, without the shared CTEs that it references."""
    return (files(__name__) / f"{name}.sql").read_text()


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to make it executable."""
    return f"WITH\n{read_query(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{query}\n)"


def build_statement(name: str) -> str:
    """Build the executable SQL statement for a plan."""
    return prepend_shared_ctes(read_query(name))
