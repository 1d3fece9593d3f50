"""Reference SQL for the queries whose result plain SQL can state.

``plans/star_reference.sql`` states the star build as common table
expressions over the raw tables (registered as views under their own names,
DuckDB dialect); each file in ``sql/`` adds the final SELECT of one query.
They are independent statements of what the Spark jobs compute, used as
test oracles. Queries with an open surrogate-key order, an estimate, or
stored side effects have none.
"""

from __future__ import annotations

from importlib import resources


def _text(*parts: str) -> str:
    return resources.files("starmart").joinpath(*parts).read_text(encoding="utf-8")


def star_ctes() -> str:
    return _text("plans", "star_reference.sql")


def query_sql(name: str) -> str:
    """The full statement for one query: the star CTEs followed by its SELECT."""
    body = _text("sql", f"{name}.sql")
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    return star_ctes() + "\n" + "\n".join(lines)


def reference_sql() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files("starmart").joinpath("sql").iterdir()
                   if p.name.endswith(".sql"))
    return {name: query_sql(name) for name in names}
