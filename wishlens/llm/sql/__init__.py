"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used to verify results in tests."""

from importlib import resources


def build_query(name: str) -> str:
    """Load the SQL statement for the named corpus query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
