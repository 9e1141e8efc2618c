"""Named queries over an archive folder: each is a function of ``(spark, tables)``.

They connect the archive's tables to the jobs, streams, reports and models, one package per area.
A query that writes tables takes an ``output`` folder, which defaults to a new one under
``spark.checkpoint.dir``.

Where a query can be expressed in plain SQL, ``<name>.sql`` next to its code is the reference
implementation it is tested against. These files use DuckDB's dialect and are not written to scale.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = (
    "ingest",
    "decoding",
    "measures",
    "detection",
    "event_table",
    "blocklist",
    "streams",
    "tuning",
    "investigation",
    "learning",
)

# A SQL file declares the ``shared/`` views it depends on in a line of this form.
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for area in AREAS:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def plain_sql(query: Query) -> str | None:
    """Return the query's reference SQL for the default settings as one statement, if it has any."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _shared_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _shared_views(statement: str) -> dict[str, str]:
    """Recursively load the shared views a statement uses, in dependency order."""
    views = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql_file = resources.files(__name__) / "shared" / f"{name}.sql"
            body = sql_file.read_text(encoding="utf-8")
            views |= _shared_views(body) | {name: body}
    return views
