"""Reference SQL for the jobs whose result plain SQL can state.

Each file computes, over the round tables registered as views under their
own names, exactly what one job returns. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (FOLDER / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))
