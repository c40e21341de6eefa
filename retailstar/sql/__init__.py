"""Plain-SQL statements of the warehouse's jobs, for checking them.

Each ``<job>.sql`` file states in standard SQL (as run by DuckDB) what the job
of the same name returns, over views named after the three feeds.  They share
the cleaning, enrichment and star-building steps in ``star_prelude.sql``.  The
test-suite runs both and compares the results; the library never executes
them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "star_prelude"


def prelude() -> str:
    """The shared steps: common table expressions that a statement continues."""
    return resources.files(__package__).joinpath(f"{PRELUDE}.sql").read_text().rstrip() + "\n"


def statement(name: str) -> str:
    """The SQL statement that states the result of job ``name``."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return prelude() + body


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PRELUDE
    )
