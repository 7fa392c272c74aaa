"""Look up queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic package, keyed by name."""
    package_names = [
        module_info.name
        for module_info in pkgutil.iter_modules([str(_FOLDER)])
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{__package__}.{name}") for name in package_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_duckdb_queries() -> dict[str, str]:
    """Return a DuckDB statement over the input tables for each query that has a SQL file."""
    return {
        name: build_sql_statement(name)
        for name in discover_queries()
        if _read_sql_file(name)
    }


def build_sql_statement(name: str, **overrides: str) -> str:
    """Build a SQL file's full statement; `overrides` maps table or CTE names to replacement SQL.

    Dependencies listed in the file's `-- uses:` line become common table expressions (CTEs). An
    entry of the form `a with b as c` includes file `a`, with file `b` substituted for its input `c`.
    """
    ctes = dict(overrides)

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _read_sql_file(cte_name)
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        if uses_match and " with " in uses_match[1]:
            dependency, replacement, target = re.split(" with | as ", uses_match[1])
            subquery = build_sql_statement(
                dependency, **{target: build_sql_statement(replacement)}
            )
            sql = f"WITH {dependency} AS (\n{subquery})\n{sql}"
        elif uses_match:
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"


def _read_sql_file(name: str) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in _FOLDER.glob(f"*/{name}.sql")
    )
