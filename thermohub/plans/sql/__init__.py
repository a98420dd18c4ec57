"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

The SQL reads the tables as views under their own names. It is used by the
tests to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
