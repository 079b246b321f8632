"""Independent reference implementations of each query in plain DuckDB SQL, used by the tests to verify results.

Each file defines one relation and may reference the input tables and other files' relations by name.
"""

import re
from collections.abc import Mapping
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(package: str = __name__) -> dict[str, str]:
    """Return the contents of every SQL file in a package, keyed by relation name."""
    files = (
        file
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def build_query(name: str, extra: Mapping[str, str] | None = None) -> str:
    """Build a query for a relation with its dependencies as CTEs. ``extra`` adds relations or overrides inputs."""
    statements = {**load_statements(), **(extra or {})}
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in statements and relation not in ctes:
            for dependency in _RELATION_PATTERN.findall(statements[relation]):
                add_cte(dependency)
            ctes[relation] = f"{relation} AS (\n{statements[relation]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
