"""Reference implementations of the queries in plain DuckDB SQL.

``sql/<query>.sql`` is written for clarity rather than speed, and the tests compare each query against it.
``sql/parts/<name>.sql`` are shared CTEs, which a statement references by name, and
``sql/macros/<name>.sql`` are shared expressions, called with column names that replace ``$1``, ``$2``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_statement(name: str) -> str:
    """Load a query's reference SQL with its shared CTEs and macros expanded."""
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def load_all_statements() -> dict[str, str]:
    """Load all reference SQL statements, keyed by query name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_sql(sql: str) -> str:
    """Make SQL self-contained by prepending the shared CTEs it references and expanding its macros."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_ctes(sql).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    macro_pattern = "|".join(path.stem for path in (_SQL_DIR / "macros").glob("*.sql"))
    return re.sub(rf"\b({macro_pattern})\(([\w., ]+)\)", _expand_macro, statement)


def _expand_macro(call: re.Match) -> str:
    body = (_SQL_DIR / "macros" / f"{call[1]}.sql").read_text(encoding="utf-8")
    arguments = call[2].split(", ")
    return (
        "("
        + re.sub(
            r"\$(\d)", lambda placeholder: arguments[int(placeholder[1]) - 1], body
        )
        + ")"
    )


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively collect the shared CTEs a statement references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if (path := _SQL_DIR / "parts" / f"{name}.sql").exists():
            body = path.read_text(encoding="utf-8")
            ctes |= {**_resolve_ctes(body), name: body}
    return ctes
