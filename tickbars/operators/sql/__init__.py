"""Reference SQL (DuckDB dialect) stating what several datasets return.

Each ``NAME.sql`` computes the dataset ``NAME`` over views named after the
source tables (``raw_ticks``, ``landed_lines``, ``fetch_responses``). The tests
run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
