"""Reference SQL kept beside the jobs it describes.

Many jobs have a plain SQL statement (DuckDB dialect, tables as views under
their own names, report time 2025-01-01) that states what the job returns.
Each statement lives in ``<job name>.sql`` next to the module that computes
the job; the test suite runs both and compares the rows.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    try:
        return _index()[name].read_text()
    except KeyError:
        raise KeyError(f"no reference SQL for {name!r}") from None


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_index())
