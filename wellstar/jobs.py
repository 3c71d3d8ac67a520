"""Job registry and the reference SQL that defines each job's expected result.

A job is any public function of the modules in `JOB_MODULES`. If its result can be expressed in SQL,
the query is stored in `sql/<name>.sql` next to its module. These queries are written for DuckDB over
the raw input tables and favour simplicity over scalability; the tests validate each job against them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from wellstar.plans import analyses, checks, ingest, marts, profiles, publish, reports
from wellstar.streaming import jobs as streams

JOB_MODULES = (ingest, marts, publish, profiles, checks, reports, analyses, streams)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = {files(module.__package__) / "sql" for module in JOB_MODULES}
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its transitive dependencies in topological order."""
    statement = _load_sql_statements()[name]
    dependencies = {}
    for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if relation in _load_sql_statements():
            dependencies |= _resolve_sql_dependencies(relation)
    return dependencies | {name: statement}


def build_sql_query(name: str) -> str:
    """Build a self-contained query with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})"
        for relation, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_sql_definitions() -> dict[str, str]:
    """Return the reference query for each job that has one."""
    return {
        name: build_sql_query(name) for name in JOBS if name in _load_sql_statements()
    }
