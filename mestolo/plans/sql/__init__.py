"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the tables as views named after them and
returns the job's rows, written independently of the Spark plan; the tests
compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
