"""Straightforward DuckDB SQL reference implementations of selected queries."""

from __future__ import annotations

from importlib.resources import files


def load_statement(query_name: str) -> str:
    """Load the reference SQL for the function named ``query_name`` in ``queries``."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
