"""Reference SQL for the queries whose result can be stated exactly.

Each statement is a ``.sql`` file beside the code of its query, named for
what it computes, and runs in DuckDB over the input tables registered as
views under their names.  The tests compare each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*/*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
