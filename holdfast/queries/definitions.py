"""Assemble the queries' reference SQL definitions into statements that DuckDB can run.

A definition can reference other definitions by file name. It can also reference a variant by prefix:
``merged_dim_customer`` is ``dim_customer`` with every input replaced by its ``merged_`` version,
where one exists.
"""

import re
from functools import cache
from pathlib import Path

VARIANT_PREFIXES = ("merged_", "repaired_", "closed_")
TABLE_NAME_PATTERN = re.compile(r"(?:(?<=\bFROM )|(?<=\bJOIN ))[a-z_]+\b")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _get_sql_body(name: str) -> str | None:
    if name in _load_sql_files():
        return _load_sql_files()[name]
    for prefix in VARIANT_PREFIXES:
        base_sql = _load_sql_files().get(name.removeprefix(prefix))
        if base_sql:
            return TABLE_NAME_PATTERN.sub(
                lambda match: (
                    prefix + match[0] if _get_sql_body(prefix + match[0]) else match[0]
                ),
                base_sql,
            )
    return None


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    body = _get_sql_body(name)
    if body and name not in ctes:
        for table in TABLE_NAME_PATTERN.findall(body):
            _collect_ctes(table, ctes)
        ctes[name] = body


def has_sql_definition(name: str) -> bool:
    return _get_sql_body(name) is not None


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes the named query from the exports, with dependencies as CTEs."""
    if not has_sql_definition(name):
        raise KeyError(f"{name!r} has no SQL definition.")
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
