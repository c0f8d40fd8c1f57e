"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` beside the jobs reads the input tables as views named
after them.  A statement may read the result of another statement by its
name (``clean_trips``, ``prepared_trips``, ...); ``reference_sql`` supplies
those as common table expressions, dependencies first.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files("cabtrail.plans").joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("cabtrail.plans").iterdir() if p.name.endswith(".sql")
    )


def _uses(name: str, names: list[str]) -> list[str]:
    body = _text(name)
    return [n for n in names if n != name and re.search(rf"\b{n}\b", body)]


def reference_sql(name: str) -> str:
    """The statement for ``name``, self-contained over the input tables."""
    names = available()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n, names):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _text(name)
    if not order:
        return body
    ctes = ", ".join(f"{n} AS ({_text(n)})" for n in order)
    return f"WITH {ctes} SELECT * FROM ({body}) AS q"
