"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import (
    audits,
    batch_jobs,
    conversions,
    learning,
    profiles,
    streams,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        batch_jobs,
        streams,
        visitors,
        profiles,
        audits,
        learning,
        conversions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SQL_DIR = files(__package__) / "sql"


def load_expected_sql(name: str) -> str | None:
    """Load a query's DuckDB reference SQL from `sql/<name>.sql`, or return None if it is absent."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        prepend_shared_steps(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_steps(statement: str) -> str:
    """Prepend the shared CTEs from `sql/steps/` that the statement depends on."""
    cte_files = {
        path.name.removesuffix(".sql"): path for path in (_SQL_DIR / "steps").iterdir()
    }
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in cte_files and token not in ctes:
                add_cte(token, cte_files[token].read_text(encoding="utf-8"))
        ctes[name] = f"{name} AS (\n{sql})"

    add_cte("expected", statement)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM expected"
