"""Reference DuckDB SQL that defines each query's expected result for the tests.

``<query>.sql`` is a single SELECT over the dataset's tables and the CTEs defined in ``shared/``.
All timestamps in the results are UTC.
"""

import re
from importlib import resources


def build_expected_sql(query_name: str) -> str:
    """Build a query's reference SQL, prepending the shared CTEs it depends on."""
    sql = resources.files(__name__).joinpath(f"{query_name}.sql").read_text("utf-8")
    ctes = ", ".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def queries_with_sql() -> list[str]:
    """Return the names of queries whose exact result is defined by a reference SQL file."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Recursively collect the shared CTEs a statement references, in dependency order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        cte_file = resources.files(__name__) / "shared" / f"{name}.sql"
        if cte_file.is_file():
            cte_sql = cte_file.read_text("utf-8")
            dependencies |= _resolve_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
