"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.chat import queries as chat
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.plans.history import queries as history
from kerbside.plans.network import queries as network
from kerbside.plans.polls import queries as polls
from kerbside.plans.serving import queries as serving
from kerbside.plans.streams import queries as streams
from kerbside.settings import Settings

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (network, polls, serving, history, chat, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# Values for the $name placeholders in the SQL files.
_SQL_CONSTANTS = {
    "as_of": f"TIMESTAMPTZ '{REPLAY_SETTINGS.as_of}'",
    "blanks": r"E' \t\n\x0B\f\r'",
    "integer": r"'^[[:space:]]*([+-]?\d+)(?:\.\d+)?[[:space:]]*$'",
    "number": r"'^[[:space:]]*([+-]?\d+(?:\.\d+)?)[[:space:]]*$'",
}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def run_query(
    name: str, spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    """Run the named query on an extract, passing the settings if the query accepts them."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, folder, settings=settings)
    return query(spark, folder)


def build_check_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the named result from the input tables.

    A SQL file can reference any other by name; these dependencies are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in SQL_FILES and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return Template(f"WITH {definitions}\nSELECT * FROM {name}").safe_substitute(
        _SQL_CONSTANTS
    )
