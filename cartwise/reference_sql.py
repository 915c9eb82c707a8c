"""Independent SQL statements of what some queries return.

Each ``<name>.sql`` file lies beside the module that implements the query
and states its result in plain SQL over the raw tables (``shop_orders``,
``prior_lines``, ``train_lines``, ``products``, ``aisles``, ``departments``)
with default parameters. The tests run these statements in DuckDB and
compare them with the Spark results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def sql_text(name: str) -> str:
    return _index()[name].read_text()
