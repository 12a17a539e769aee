"""Reference SQL for the jobs, in the DuckDB dialect.

Each ``<query>.sql`` file sits beside the module that computes the query
and states its result as plain SQL over the six raw inputs registered as
views under their table names. The test suite runs these statements in an
embedded DuckDB and compares them with the Spark jobs. A file whose first
line is ``-- uses: vendor_chain`` continues the shared common table
expressions of ``plans/vendor_chain.sql``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "streaming")
_CHAIN = _ROOT / "plans" / "vendor_chain.sql"
_USES_CHAIN = "-- uses: vendor_chain"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for folder in _FOLDERS:
        names += [p.stem for p in (_ROOT / folder).glob("*.sql") if p != _CHAIN]
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            body = path.read_text()
            if body.startswith(_USES_CHAIN):
                return _CHAIN.read_text() + "\n" + body[len(_USES_CHAIN):].lstrip("\n")
            return body
    raise KeyError(f"no reference SQL for {name}")
