"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file reads the tables as views named after them and
returns the query's columns. The SQL is an independent statement of the
result, written for clarity rather than speed.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
