"""DuckDB SQL stating the results of queries whose output SQL can state exactly.

Each ``<query>.sql`` file runs over the raw input tables registered as views
under their table names, and is used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def read_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
