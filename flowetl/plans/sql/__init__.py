"""DuckDB SQL stating what some jobs return.

Each ``<job>.sql`` file computes, over the tables registered as views under
their names, the same result as the job of that name. The tests run both and
compare. Shared steps (payload splitting, number rules) are spelled out in
each file so that every file reads on its own.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def result_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
