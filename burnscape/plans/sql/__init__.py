"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is a plain-SQL statement of one job's result over the
study tables registered as views under their own names.  Tests run it in DuckDB
and compare with the Spark job.  A statement may name another job's statement
as ``{{job}}``; it is replaced by that statement's text, so shared inputs such
as the prepared cell table are written once.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for other in names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, load(other))
    return text
