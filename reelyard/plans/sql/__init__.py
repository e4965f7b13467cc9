"""Reference SQL (DuckDB dialect) stating what several jobs return, one file per job.

Each file is written straight from the job's definition, independently of the
Spark code, and runs over views named after the stored tables. The test suite
compares every job with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
