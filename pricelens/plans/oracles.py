"""DuckDB statements that restate what a job returns, for checking the Spark jobs.

Each ``sql/<job>.sql`` file computes the rows of the job of the same name over
DuckDB views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
