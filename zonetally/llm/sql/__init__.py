"""DuckDB reference SQL over the corpus tables, defining the expected results of some queries."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()
