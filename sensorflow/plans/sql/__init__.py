"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file here computes one job's result over views named after
the input tables. The SQL is an independent statement of the result, not how
the job runs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
