"""Reference SQL queries for cross-checking report results against another engine.

Each package stores them in its ``sql`` folder, written for DuckDB over the raw tables. They
favour simplicity over performance and share no logic with the Spark code. A ``${name}``
placeholder references another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("cleaning", "plans", "quality", "streaming", "learning")


def _sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in (files(f"skyetl.{package}") / "sql").iterdir()
    }


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists."""
    return name in _sql_files()


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its subquery placeholders."""
    return expand_subqueries(_sql_files()[name].read_text(encoding="utf-8"))
